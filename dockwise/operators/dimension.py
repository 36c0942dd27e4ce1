"""Station dimension and its versioned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.sqlparts import (
    CONFORMED_INFO_CTE,
    DIM_STATION_CTE,
    with_ctes,
)
from dockwise.operators.timeline import with_previous, with_run_ids

DIM_COLUMNS = ["network_id", "station_id", "effective_ts", "name", "lat", "lon", "capacity"]


def dim_station(conformed_info: DataFrame) -> DataFrame:
    """Newest information row of every station ever seen.

    ``effective_ts`` is when the station was last seen, not when its
    attributes changed; retired stations stay.  NULLs in the newest row stay
    NULL.  Expressed as an aggregate (``max_by``) rather than a ranking
    window, so partial aggregation runs before the shuffle and Catalyst can
    drop the dimension from plans that read none of its columns.
    """
    newest = F.max_by(
        F.struct("snapshot_ts", "name", "lat", "lon", "capacity"), F.col("snapshot_ts"))
    return (conformed_info.groupBy("network_id", "station_id")
            .agg(newest.alias("d"))
            .select("network_id", "station_id", F.col("d.snapshot_ts").alias("effective_ts"),
                    "d.name", "d.lat", "d.lon", "d.capacity"))


def station_history_scd(conformed_info: DataFrame) -> DataFrame:
    """One row per unbroken run of identical (name, lat, lon, capacity) per station.

    Runs are cut and numbered on each station's timeline and collapsed with one
    aggregate.  ``valid_to`` is the start of the next run.
    """
    attrs = ["name", "lat", "lon", "capacity"]
    stepped = with_previous(conformed_info.select("network_id", "station_id", "snapshot_ts", *attrs), attrs)
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"prev_{c}").eqNullSafe(F.col(c))
    starts = stepped.withColumn("_new", F.col("prev_snapshot_ts").isNull() | ~same)
    grouped = (with_run_ids(starts, {"_new": "_run"}).groupBy("network_id", "station_id", "_run")
               .agg(F.min("snapshot_ts").alias("valid_from"),
                    F.max("snapshot_ts").alias("last_seen"), *[F.first(c).alias(c) for c in attrs]))
    w2 = Window.partitionBy("network_id", "station_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w2)
    return (grouped.withColumn("valid_to", nxt)
            .withColumn("is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0))
            .select("network_id", "station_id", "valid_from", "valid_to", "last_seen",
                    "name", "lat", "lon", "capacity", "is_current"))


DIM_STATION_SQL = with_ctes(CONFORMED_INFO_CTE, DIM_STATION_CTE) + "select * from dim_station"

STATION_HISTORY_SCD_SQL = with_ctes(CONFORMED_INFO_CTE, """marked as (
  select *, case when lag(snapshot_ts) over w is null
                   or lag(name) over w is distinct from name
                   or lag(lat) over w is distinct from lat
                   or lag(lon) over w is distinct from lon
                   or lag(capacity) over w is distinct from capacity then 1 else 0 end as new_
  from conformed_info
  window w as (partition by network_id, station_id order by snapshot_ts))""", """runs as (
  select *, sum(new_) over (partition by network_id, station_id order by snapshot_ts
                            rows between unbounded preceding and current row) as run_
  from marked)""", """grouped as (
  select network_id, station_id, run_, min(snapshot_ts) as valid_from,
         max(snapshot_ts) as last_seen, first(name) as name, first(lat) as lat,
         first(lon) as lon, first(capacity) as capacity
  from runs group by all)""") + """
select network_id, station_id, valid_from,
       lead(valid_from) over (partition by network_id, station_id order by valid_from) as valid_to,
       last_seen, name, lat, lon, capacity,
       case when lead(valid_from) over (partition by network_id, station_id order by valid_from)
            is null then 1 else 0 end as is_current
from grouped"""
