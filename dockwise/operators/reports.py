"""Summaries and ranked lists for dashboards and operators.

Each "top n" is a ``row_number`` per network, so a result never depends on
partitioning or on how many networks there are.  Every ordering ends with
the station id, so ties are broken the same way on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwise.functions.calendar import elapsed_seconds, local_wall_clock
from dockwise.operators.sqlparts import FACT_CTES

RISK_COLUMNS = ["network_id", "rank", "station_id", "name", "station_state",
                "num_bikes_available", "num_docks_available", "capacity", "lat", "lon"]


def ranked(df: DataFrame, order: list[Column], n: int, by: tuple[str, ...] = ("network_id",)
           ) -> DataFrame:
    """The first ``n`` rows per ``by`` group in ``order``, with ``rank`` 1..n."""
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n))


def empty_risk_order() -> list[Column]:
    return [F.col("num_bikes_available").asc_nulls_last(), F.col("capacity").desc_nulls_last(),
            F.col("station_id").asc()]


def full_risk_order() -> list[Column]:
    return [F.col("num_docks_available").asc_nulls_last(),
            F.col("num_bikes_available").desc_nulls_last(), F.col("station_id").asc()]


def empty_candidates(threshold: int) -> Column:
    """Empty, or at most ``threshold`` bikes (a NULL count does not qualify)."""
    return (F.col("station_state") == "empty") | (F.col("num_bikes_available") <= threshold)


def full_candidates(threshold: int) -> Column:
    """Full, or at most ``threshold`` free docks (a NULL count does not qualify)."""
    return (F.col("station_state") == "full") | (F.col("num_docks_available") <= threshold)


def empty_risk(latest: DataFrame, threshold: int = 2, n: int = 15) -> DataFrame:
    """Per network, up to n empty or nearly empty stations, fewest bikes first."""
    cand = latest.filter(empty_candidates(threshold))
    return ranked(cand, empty_risk_order(), n).select(*RISK_COLUMNS)


def full_risk(latest: DataFrame, threshold: int = 2, n: int = 15) -> DataFrame:
    """Per network, up to n full or nearly full stations, fewest free docks first."""
    cand = latest.filter(full_candidates(threshold))
    return ranked(cand, full_risk_order(), n).select(*RISK_COLUMNS)


def network_summary(latest: DataFrame) -> DataFrame:
    """One row per network's newest poll: station counts by flag and the service level."""
    return (latest.groupBy("network_id")
            .agg(F.max("snapshot_ts").alias("snapshot_ts"),
                 F.count(F.lit(1)).alias("station_count"),
                 F.sum("is_empty").cast("long").alias("empty_stations"),
                 F.sum("is_full").cast("long").alias("full_stations"),
                 F.sum("is_healthy").cast("long").alias("healthy_stations"),
                 F.avg("is_healthy").cast("double").alias("service_level_now")))


def state_distribution(latest: DataFrame) -> DataFrame:
    """Stations per state at each network's newest poll, most common first."""
    return (latest.groupBy("network_id", "station_state")
            .agg(F.count(F.lit(1)).alias("stations"))
            .orderBy("network_id", F.col("stations").desc(), "station_state"))


def snapshot_age(polls: DataFrame, networks: DataFrame, as_of: dt.datetime | None = None
                 ) -> DataFrame:
    """Per network: reference time and the newest snapshot, in UTC and local time.

    ``polls`` are the distinct (network_id, snapshot_ts) of the conformed
    status.  The newest local time is the greatest wall clock over all polls,
    which after the autumn fold can belong to an earlier instant.
    """
    as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    tz = F.broadcast(networks.select("network_id", "timezone"))
    per = (polls.join(tz, "network_id", "left")
           .groupBy("network_id")
           .agg(F.max("snapshot_ts").alias("latest_snapshot_utc"),
                F.max(local_wall_clock(F.col("snapshot_ts"), F.col("timezone")))
                .alias("latest_snapshot_local"),
                F.first("timezone").alias("timezone")))
    return per.select(
        "network_id", as_of_col.alias("as_of_utc"),
        local_wall_clock(as_of_col, F.col("timezone")).alias("as_of_local"),
        "latest_snapshot_utc", "latest_snapshot_local",
        elapsed_seconds(as_of_col, F.col("latest_snapshot_utc")).alias("snapshot_age_seconds"))


def _per_network_counts(networks: DataFrame, parts: list[DataFrame]) -> DataFrame:
    out = networks.select("network_id")
    for p in parts:
        out = out.join(p, "network_id", "left")
    return out


def raw_counts(info: DataFrame, status: DataFrame, networks: DataFrame) -> DataFrame:
    """Per network: stored information and status rows and the newest status snapshot."""
    i = info.groupBy("network_id").agg(F.count(F.lit(1)).alias("info_rows"))
    s = status.groupBy("network_id").agg(F.count(F.lit(1)).alias("status_rows"),
                                         F.max("snapshot_ts").alias("latest_snapshot"))
    return (_per_network_counts(networks, [i, s])
            .select("network_id", F.coalesce("info_rows", F.lit(0)).cast("long").alias("info_rows"),
                    F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"),
                    "latest_snapshot"))


def layer_counts(dim: DataFrame, fact: DataFrame, hourly: DataFrame, city: DataFrame,
                 networks: DataFrame) -> DataFrame:
    """Per network: rows of the dimension, fact, station-hour and network-hour layers."""
    names = ["dim_station_rows", "fact_rows", "station_hourly_rows", "city_hourly_rows"]
    parts = [df.groupBy("network_id").agg(F.count(F.lit(1)).alias(name))
             for df, name in zip([dim, fact, hourly, city], names)]
    return (_per_network_counts(networks, parts)
            .select("network_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                    for c in names]))


def recent_station_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    """Per network, the n most recent station-hours, worst empty rate first within an hour."""
    order = [F.col("snapshot_hour_local").desc(), F.col("empty_rate").desc_nulls_last(),
             F.col("station_id").asc()]
    return (ranked(hourly, order, n)
            .select("network_id", "rank", "station_id", "snapshot_hour_local", "empty_rate",
                    "full_rate", "service_level", "avg_bikes_available", "avg_docks_available"))


def city_health_series(city: DataFrame) -> DataFrame:
    """The hourly rates of each network in time order, for charts."""
    return (city.select("network_id", "snapshot_hour_local", "empty_rate", "full_rate",
                        "service_level")
            .orderBy("network_id", "snapshot_hour_local"))


def negative_rows(status: DataFrame, n: int = 25) -> DataFrame:
    """Per network, the n newest stored rows with a negative count."""
    neg = status.filter((F.col("num_bikes_available") < 0) | (F.col("num_docks_available") < 0))
    order = [F.col("snapshot_ts").desc(), F.col("station_id").asc_nulls_last(),
             F.col("ingested_at").asc(), F.col("payload").asc()]
    return (ranked(neg, order, n)
            .select("network_id", "rank", "snapshot_ts", "station_id", "num_bikes_available",
                    "num_docks_available", "is_installed", "is_renting", "is_returning"))


_LATEST_CTE = FACT_CTES + """,
latest_ts as (select network_id, max(snapshot_ts) as snapshot_ts from conformed_status
              group by network_id),
latest as (
  select f.*, case when num_bikes_available = 0 then 1 else 0 end as is_empty,
         case when num_docks_available = 0 then 1 else 0 end as is_full,
         case when num_bikes_available > 0 and num_docks_available > 0 then 1 else 0 end
           as is_healthy
  from fact f join latest_ts l on l.network_id = f.network_id and l.snapshot_ts = f.snapshot_ts)
"""

NETWORK_SUMMARY_SQL = _LATEST_CTE + """
select network_id, max(snapshot_ts) as snapshot_ts, count(*) as station_count,
       cast(sum(is_empty) as bigint) as empty_stations, cast(sum(is_full) as bigint) as full_stations,
       cast(sum(is_healthy) as bigint) as healthy_stations,
       cast(avg(is_healthy) as double) as service_level_now
from latest group by network_id"""

STATE_DISTRIBUTION_SQL = _LATEST_CTE + """
select network_id, station_state, count(*) as stations from latest
group by all order by network_id, stations desc, station_state"""

EMPTY_RISK_SQL = _LATEST_CTE + """
select network_id, cast(rank as int) as rank, station_id, name, station_state,
       num_bikes_available, num_docks_available, capacity, lat, lon
from (select *, row_number() over (partition by network_id order by num_bikes_available,
        capacity desc nulls last, station_id) as rank
      from latest where station_state = 'empty' or num_bikes_available <= 2) t
where rank <= 15"""

FULL_RISK_SQL = _LATEST_CTE + """
select network_id, cast(rank as int) as rank, station_id, name, station_state,
       num_bikes_available, num_docks_available, capacity, lat, lon
from (select *, row_number() over (partition by network_id order by num_docks_available,
        num_bikes_available desc nulls last, station_id) as rank
      from latest where station_state = 'full' or num_docks_available <= 2) t
where rank <= 15"""

RAW_COUNTS_SQL = """
select n.network_id, cast(coalesce(i.c, 0) as bigint) as info_rows,
       cast(coalesce(s.c, 0) as bigint) as status_rows, s.m as latest_snapshot
from networks n
left join (select network_id, count(*) c from info_snapshots group by 1) i using (network_id)
left join (select network_id, count(*) c, max(snapshot_ts) m from status_snapshots group by 1) s
  using (network_id)"""

RECENT_STATION_HOURS_SQL = """
with h as ({hourly})
select network_id, cast(rank as int) as rank, station_id, snapshot_hour_local, empty_rate,
       full_rate, service_level, avg_bikes_available, avg_docks_available
from (select *, row_number() over (partition by network_id
        order by snapshot_hour_local desc, empty_rate desc, station_id) as rank from h) t
where rank <= 5"""

CITY_HEALTH_SERIES_SQL = """
with c as ({city})
select network_id, snapshot_hour_local, empty_rate, full_rate, service_level from c
order by network_id, snapshot_hour_local"""

NEGATIVE_ROWS_SQL = """
select network_id, cast(rank as int) as rank, snapshot_ts, station_id, num_bikes_available,
       num_docks_available, is_installed, is_renting, is_returning
from (select *, row_number() over (partition by network_id
        order by snapshot_ts desc, station_id nulls last, ingested_at, payload) as rank
      from status_snapshots where num_bikes_available < 0 or num_docks_available < 0) t
where rank <= 25"""

LAYER_COUNTS_SQL = """
with h as ({hourly}), c as ({city}), f as ({fact}), d as ({dim})
select n.network_id,
  cast(coalesce((select count(*) from d where d.network_id = n.network_id), 0) as bigint)
    as dim_station_rows,
  cast(coalesce((select count(*) from f where f.network_id = n.network_id), 0) as bigint)
    as fact_rows,
  cast(coalesce((select count(*) from h where h.network_id = n.network_id), 0) as bigint)
    as station_hourly_rows,
  cast(coalesce((select count(*) from c where c.network_id = n.network_id), 0) as bigint)
    as city_hourly_rows
from networks n"""


def _fill_templates() -> None:
    from dockwise.operators import dimension, fact, marts

    g = globals()
    parts = {"hourly": marts.STATION_HOURLY_SQL, "city": marts.CITY_HOURLY_SQL,
             "fact": fact.FACT_STATION_SNAPSHOT_SQL, "dim": dimension.DIM_STATION_SQL}
    for name in ("RECENT_STATION_HOURS_SQL", "CITY_HEALTH_SERIES_SQL", "LAYER_COUNTS_SQL"):
        g[name] = g[name].format(**parts)


_fill_templates()
