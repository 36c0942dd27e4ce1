"""Compare a Spark result with a DuckDB reference query, row by row on a key."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["networks", "status_snapshots", "info_snapshots", "forecast_points", "feed_docs",
          "status_history", "holidays"]


def data_dir(name: str) -> str:
    """A test data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except (AttributeError, ValueError):
            return v
    return v


def spark_rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [{n: _norm(v) for n, v in zip(names, row)} for row in cur.fetchall()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(1.0, abs(float(b)))
    return a == b


def diff(left: list[dict], right: list[dict], key: list[str] | None,
         tolerance: dict[str, float] | None = None, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when equal.

    With a key, rows are matched on it; without one they are compared as
    sorted multisets.
    """
    tolerance = tolerance or {}
    problems: list[str] = []
    if left and right and set(left[0]) != set(right[0]):
        return [f"columns differ: {sorted(left[0])} vs {sorted(right[0])}"]
    if key is None:
        def sortable(r):
            return tuple((v is None, str(type(v)), v if v is not None else 0)
                         for v in (r[k] for k in sorted(r)))
        left_s = sorted(left, key=sortable)
        right_s = sorted(right, key=sortable)
        if len(left_s) != len(right_s):
            problems.append(f"row count {len(left_s)} vs {len(right_s)}")
        for a, b in zip(left_s, right_s):
            for c in a:
                if not _close(a[c], b.get(c), tolerance.get(c, 0.0)):
                    problems.append(f"{c}: {a[c]!r} vs {b.get(c)!r} in {a}")
                    break
            if len(problems) >= limit:
                break
        return problems
    lk = {tuple(r[k] for k in key): r for r in left}
    rk = {tuple(r[k] for k in key): r for r in right}
    if len(lk) != len(left):
        problems.append(f"left key not unique: {len(left) - len(lk)} repeats")
    if len(rk) != len(right):
        problems.append(f"right key not unique: {len(right) - len(rk)} repeats")
    missing = [k for k in rk if k not in lk]
    extra = [k for k in lk if k not in rk]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys extra, e.g. {extra[:3]}")
    for k, a in lk.items():
        b = rk.get(k)
        if b is None:
            continue
        for c in a:
            if not _close(a[c], b.get(c), tolerance.get(c, 0.0)):
                problems.append(f"key {k} column {c}: {a[c]!r} vs {b.get(c)!r}")
                break
        if len(problems) >= limit:
            break
    return problems
