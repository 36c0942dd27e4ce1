"""Local calendar fields from UTC instants and per-row IANA zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_clock(ts: Column, tz: Column) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of instant ``ts`` in zone ``tz``.

    The session zone must be UTC (see ``dockwise.session.prepare_session``): the
    instant is first read as its UTC wall clock, then moved to ``tz``.
    """
    return F.convert_timezone(F.lit("UTC"), tz, ts.cast("timestamp_ntz"))


def hour_bucket(local_ts: Column) -> Column:
    """Local wall clock truncated to the hour.

    Truncating the wall clock (not the instant) keeps half- and
    quarter-hour zones right, and makes the repeated autumn hour a single
    bucket.
    """
    return F.date_trunc("hour", local_ts).cast("timestamp_ntz")


def calendar_columns(ts: Column, tz: Column) -> dict[str, Column]:
    """The six local calendar columns, keyed by output name."""
    local = local_wall_clock(ts, tz)
    return {
        "snapshot_local_ts": local,
        "snapshot_hour_local": hour_bucket(local),
        "snapshot_local_date": F.to_date(local),
        "iso_dow": (F.weekday(local) + 1).cast("int"),
        "hour_of_day": F.hour(local).cast("int"),
        "month_of_year": F.month(local).cast("int"),
    }


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant, cut toward zero."""
    return F.unix_seconds(ts)


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Elapsed time between two instants in seconds, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
