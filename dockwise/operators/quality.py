"""Data quality checks and the gate that runs them.

A check is a named per-network count with an expected value; its result
rows are ``network_id, check_name, value, expected, ok``, one per network
in ``networks`` (value 0 when the network has no offending rows).  Checks
read only; they change no data.  Each check is one aggregate over its input,
so the five together cost a few scans, not a join per check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwise.operators.sqlparts import FACT_CTES

NULL_STATION = "raw status has no null station_id"
NEGATIVE_COUNTS = "raw status has no negative counts"
CAPACITY = "fact snapshots do not exceed capacity"
WEATHER_PRESENT = "weather is present in fact table"
FRESHNESS = "freshness, latest snapshot within 15 minutes"

REPORT_COLUMNS = ["network_id", "check_name", "value", "expected", "ok"]


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when a check does not hold."""


def count_check(df: DataFrame, networks: DataFrame, name: str, predicate: Column,
                expected: int = 0) -> DataFrame:
    """Per network, the number of rows where ``predicate`` is true (NULL is not true)."""
    counts = df.groupBy("network_id").agg(F.count_if(F.coalesce(predicate, F.lit(False)))
                                          .alias("value"))
    return _report(networks, counts, name, expected)


def _report(networks: DataFrame, values: DataFrame, name: str, expected: int,
            missing_value: int = 0) -> DataFrame:
    value = F.coalesce(F.col("value"), F.lit(missing_value)).cast("long")
    return (networks.select("network_id").join(values, "network_id", "left")
            .select("network_id", F.lit(name).alias("check_name"), value.alias("value"),
                    F.lit(expected).cast("long").alias("expected"))
            .withColumn("ok", F.col("value") == F.col("expected")))


def check_null_station(status: DataFrame, networks: DataFrame) -> DataFrame:
    return count_check(status, networks, NULL_STATION, F.col("station_id").isNull())


def check_negative_counts(status: DataFrame, networks: DataFrame) -> DataFrame:
    pred = (F.col("num_bikes_available") < 0) | (F.col("num_docks_available") < 0)
    return count_check(status, networks, NEGATIVE_COUNTS, pred)


def capacity_exceeded() -> Column:
    """True when capacity is known and bikes, docks or their sum exceed it.

    Each term is made false when it is NULL, so a NULL count still lets the
    other count be checked.
    """
    cap = F.col("capacity")
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    terms = [F.coalesce(b > cap, F.lit(False)), F.coalesce(d > cap, F.lit(False)),
             F.coalesce((b + d) > cap, F.lit(False))]
    return cap.isNotNull() & (terms[0] | terms[1] | terms[2])


def check_capacity(fact: DataFrame, networks: DataFrame) -> DataFrame:
    return count_check(fact, networks, CAPACITY, capacity_exceeded())


def check_weather_present(fact: DataFrame, networks: DataFrame) -> DataFrame:
    return count_check(fact, networks, WEATHER_PRESENT, F.col("temperature_c").isNull())


def check_freshness(status: DataFrame, networks: DataFrame, as_of: dt.datetime | None = None,
                    max_age_s: int = 900) -> DataFrame:
    """1 when the network has no status rows or its newest row is more than max_age_s old."""
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    newest = status.groupBy("network_id").agg(F.max("snapshot_ts").alias("newest"))
    age_us = F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))
    stale = F.when(age_us > F.lit(max_age_s * 1_000_000), 1).otherwise(0)
    values = newest.select("network_id", stale.alias("value"))
    return _report(networks, values, FRESHNESS, 0, missing_value=1)


@dataclass(frozen=True)
class GateInputs:
    status: DataFrame
    fact: DataFrame
    networks: DataFrame


def quality_report(inputs: GateInputs, as_of: dt.datetime | None = None,
                   extra: list[DataFrame] | None = None, max_age_s: int = 900) -> DataFrame:
    """All checks for every network, none skipped when another fails.

    The checks share scans: one aggregate over the raw status (NULL ids,
    negative counts, newest snapshot) and one over the fact (capacity,
    missing weather), joined to the networks and unpivoted into one row per
    (network, check).  Values equal the single-check functions above.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    b, d = F.col("num_bikes_available"), F.col("num_docks_available")
    raw = inputs.status.groupBy("network_id").agg(
        F.count_if(F.col("station_id").isNull()).alias("_null_ids"),
        F.count_if(F.coalesce((b < 0) | (d < 0), F.lit(False))).alias("_negative"),
        F.max("snapshot_ts").alias("_newest"))
    facts = inputs.fact.groupBy("network_id").agg(
        F.count_if(F.coalesce(capacity_exceeded(), F.lit(False))).alias("_capacity"),
        F.count_if(F.col("temperature_c").isNull()).alias("_no_weather"))
    per = (inputs.networks.select("network_id").join(raw, "network_id", "left")
           .join(facts, "network_id", "left"))
    age_us = F.unix_micros(as_of_col) - F.unix_micros(F.col("_newest"))
    stale = F.when(F.col("_newest").isNull() | (age_us > F.lit(max_age_s * 1_000_000)), 1) \
        .otherwise(0)
    zero = F.lit(0)
    checks = F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(v, zero).cast("long").alias("value"))
        for name, v in ((NULL_STATION, F.col("_null_ids")),
                        (NEGATIVE_COUNTS, F.col("_negative")),
                        (CAPACITY, F.col("_capacity")),
                        (WEATHER_PRESENT, F.col("_no_weather")),
                        (FRESHNESS, stale))])
    report = (per.select("network_id", F.inline(checks))
              .withColumn("expected", F.lit(0).cast("long"))
              .withColumn("ok", F.col("value") == F.col("expected"))
              .select(*REPORT_COLUMNS))
    for p in extra or []:
        report = report.unionByName(p.select(*REPORT_COLUMNS))
    return report


def enforce(report_rows: list) -> None:
    """Raise ``QualityGateFailed`` listing the failed checks of a collected report."""
    failed = [r for r in report_rows if not r["ok"]]
    if failed:
        listing = "; ".join(f"{r['network_id']}: {r['check_name']} = {r['value']}, "
                            f"expected {r['expected']}" for r in failed)
        raise QualityGateFailed(f"{len(failed)} failed checks: {listing}")


def duplicate_key_audit(status: DataFrame, networks: DataFrame) -> DataFrame:
    """Per network: raw rows, NULL ids, distinct keys, exact repeats and conflicting keys.

    Whole rows are counted first, then keys over the distinct rows, then networks.
    Neither collects a group into memory.  A payload counts by its SHA-256, and one
    shuffle by key serves both counts.
    """
    key = ["network_id", "station_id", "snapshot_ts"]
    rows = status.withColumn("payload", F.unhex(F.sha2("payload", 256))).repartition(*key)
    keys = (rows.groupBy(*status.columns).agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_variants")))
    named = F.col("station_id").isNotNull()
    per_net = keys.groupBy("network_id").agg(
        F.sum("_rows").alias("raw_rows"), F.sum("_variants").alias("_distinct_rows"),
        F.sum(F.when(named, 0).otherwise(F.col("_rows"))).alias("null_id_rows"),
        F.count_if(named).alias("distinct_keys"),
        F.count_if(named & (F.col("_variants") >= 2)).alias("conflicting_keys"))
    out = networks.select("network_id").join(per_net, "network_id", "left")
    z = F.lit(0)
    return out.select(
        "network_id",
        F.coalesce("raw_rows", z).cast("long").alias("raw_rows"),
        F.coalesce("null_id_rows", z).cast("long").alias("null_id_rows"),
        F.coalesce("distinct_keys", z).cast("long").alias("distinct_keys"),
        (F.coalesce("raw_rows", z) - F.coalesce("_distinct_rows", z)).cast("long")
        .alias("exact_repeat_rows"),
        F.coalesce("conflicting_keys", z).cast("long").alias("conflicting_keys"))


def _check_sql(source: str, name: str, predicate: str) -> str:
    return f"""
select n.network_id, '{name}' as check_name, cast(coalesce(v.value, 0) as bigint) as value,
       cast(0 as bigint) as expected, coalesce(v.value, 0) = 0 as ok
from networks n left join (
  select network_id, count(*) filter (where {predicate}) as value from {source} group by 1) v
  using (network_id)"""


CHECK_NULL_STATION_SQL = _check_sql("status_snapshots", NULL_STATION, "station_id is null")
CHECK_NEGATIVE_COUNTS_SQL = _check_sql(
    "status_snapshots", NEGATIVE_COUNTS, "num_bikes_available < 0 or num_docks_available < 0")
CHECK_CAPACITY_SQL = FACT_CTES + _check_sql(
    "fact", CAPACITY,
    "capacity is not null and (coalesce(num_bikes_available > capacity, false)"
    " or coalesce(num_docks_available > capacity, false)"
    " or coalesce(num_bikes_available + num_docks_available > capacity, false))")
CHECK_WEATHER_PRESENT_SQL = FACT_CTES + _check_sql("fact", WEATHER_PRESENT,
                                                   "temperature_c is null")

DUPLICATE_KEY_AUDIT_SQL = """
with whole as (select *, count(*) as copies_ from status_snapshots group by all),
r as (select network_id, sum(copies_) as raw_rows, count(*) as distinct_rows,
             sum(case when station_id is null then copies_ else 0 end) as null_id_rows
      from whole group by 1),
k as (select network_id, count(*) as distinct_keys,
             count(*) filter (where variants_ >= 2) as conflicting_keys
      from (select network_id, station_id, snapshot_ts, count(*) as variants_ from whole
            where station_id is not null group by all) t group by 1)
select n.network_id, cast(coalesce(raw_rows, 0) as bigint) as raw_rows,
       cast(coalesce(null_id_rows, 0) as bigint) as null_id_rows,
       cast(coalesce(distinct_keys, 0) as bigint) as distinct_keys,
       cast(coalesce(raw_rows, 0) - coalesce(distinct_rows, 0) as bigint) as exact_repeat_rows,
       cast(coalesce(conflicting_keys, 0) as bigint) as conflicting_keys
from networks n left join r using (network_id) left join k using (network_id)"""

CHECK_FRESHNESS_SQL = f"""
select n.network_id, '{FRESHNESS}' as check_name,
       cast(case when m.newest is null or epoch_us(now()) - epoch_us(m.newest) > 900000000
            then 1 else 0 end as bigint) as value,
       cast(0 as bigint) as expected,
       not (m.newest is null or epoch_us(now()) - epoch_us(m.newest) > 900000000) as ok
from networks n left join (select network_id, max(snapshot_ts) as newest from status_snapshots
                           group by 1) m using (network_id)"""

QUALITY_GATE_SQL = FACT_CTES + "\n" + "\nunion all\n".join(
    s.replace(FACT_CTES, "") for s in [CHECK_NULL_STATION_SQL, CHECK_NEGATIVE_COUNTS_SQL,
                                      CHECK_CAPACITY_SQL, CHECK_WEATHER_PRESENT_SQL,
                                      CHECK_FRESHNESS_SQL])
