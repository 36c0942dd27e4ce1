"""Forecast versions, the current forecast and the nearest-in-time match.

Forecast points are a version log: every hourly fetch restates about forty
future instants.  The current value of an instant is its newest fetch,
resolved on read, so arrival order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.sqlparts import (
    CONFORMED_STATUS_CTE,
    FORECAST_LATEST_CTE,
    NEAREST_WEATHER_CTE,
    with_ctes,
)

MEASURES = ["temperature_c", "precipitation_mm", "wind_speed", "weather_code"]


def forecast_latest(points: DataFrame) -> DataFrame:
    """One row per (network_id, hour_ts) from its newest fetch, NULL measures included."""
    newest = F.max_by(F.struct("fetched_at", *MEASURES), F.col("fetched_at"))
    return (points.groupBy("network_id", "hour_ts")
            .agg(newest.alias("v"), F.count_distinct("fetched_at").alias("versions"))
            .select("network_id", "hour_ts", "v.fetched_at", *[f"v.{m}" for m in MEASURES],
                    "versions"))


def nearest_weather(polls: DataFrame, latest: DataFrame) -> DataFrame:
    """For each (network_id, snapshot_ts), the current point nearest in time.

    No distance limit; on a tie the earlier ``hour_ts`` wins, and all four
    measures come from the chosen point.  Rather than a correlated
    "order by distance limit 1" (points x polls work), polls and points are
    put on one time line per network and two running ``last(ignorenulls)``
    windows carry the previous and the next point to every poll.  Each
    partition holds one network's distinct poll times and forecast instants,
    which grow with the time span only, never with the number of stations.
    """
    point = F.struct(F.col("hour_ts").alias("hour_ts"), *[F.col(m) for m in MEASURES])
    polls_line = polls.select("network_id", F.col("snapshot_ts").alias("t"),
                              F.lit(1).alias("kind"))
    points_line = latest.select("network_id", F.col("hour_ts").alias("t"),
                                F.lit(0).alias("kind"), point.alias("p"))
    line = polls_line.unionByName(points_line, allowMissingColumns=True)
    up = (Window.partitionBy("network_id").orderBy(F.col("t").asc(), F.col("kind").asc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy("network_id").orderBy(F.col("t").desc(), F.col("kind").asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (line.withColumn("prev", F.last("p", ignorenulls=True).over(up))
               .withColumn("next", F.last("p", ignorenulls=True).over(down))
               .filter(F.col("kind") == 1))
    d_prev = F.unix_micros(F.col("t")) - F.unix_micros(F.col("prev.hour_ts"))
    d_next = F.unix_micros(F.col("next.hour_ts")) - F.unix_micros(F.col("t"))
    chosen = (F.when(F.col("prev").isNull(), F.col("next"))
              .when(F.col("next").isNull(), F.col("prev"))
              .when(d_prev <= d_next, F.col("prev"))
              .otherwise(F.col("next")))
    return (carried.select("network_id", F.col("t").alias("snapshot_ts"), chosen.alias("w"))
            .select("network_id", "snapshot_ts", "w.hour_ts", *[f"w.{m}" for m in MEASURES]))


def forecast_revisions(points: DataFrame) -> DataFrame:
    """Per (network_id, hour_ts) with two or more fetches: versions and temperature spread."""
    versions = points.dropDuplicates(["network_id", "fetched_at", "hour_ts"])
    first = F.min_by(F.struct("fetched_at", "temperature_c"), F.col("fetched_at"))
    last = F.max_by(F.struct("fetched_at", "temperature_c"), F.col("fetched_at"))
    out = (versions.groupBy("network_id", "hour_ts")
           .agg(F.count(F.lit(1)).alias("versions"), first.alias("f"), last.alias("l"),
                (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_range")))
    return (out.filter(F.col("versions") >= 2)
            .select("network_id", "hour_ts", "versions",
                    F.col("f.fetched_at").alias("first_fetched_at"),
                    F.col("l.fetched_at").alias("last_fetched_at"),
                    F.col("f.temperature_c").alias("first_temperature_c"),
                    F.col("l.temperature_c").alias("last_temperature_c"),
                    "temperature_range",
                    ((F.unix_micros("hour_ts") - F.unix_micros(F.col("l.fetched_at")))
                     / F.lit(3_600_000_000.0)).alias("last_lead_hours")))


def weather_span(latest: DataFrame, networks: DataFrame) -> DataFrame:
    """Per network: count of current forecast instants and the first and last of them."""
    span = (latest.groupBy("network_id")
            .agg(F.count(F.lit(1)).alias("weather_rows"), F.min("hour_ts").alias("first_hour"),
                 F.max("hour_ts").alias("latest_hour")))
    return (networks.select("network_id").join(span, "network_id", "left")
            .select("network_id", F.coalesce("weather_rows", F.lit(0)).cast("long")
                    .alias("weather_rows"), "first_hour", "latest_hour"))


FORECAST_LATEST_SQL = with_ctes(FORECAST_LATEST_CTE) + "select * from forecast_latest"

NEAREST_WEATHER_SQL = (with_ctes(CONFORMED_STATUS_CTE, FORECAST_LATEST_CTE, NEAREST_WEATHER_CTE)
                       + "select * from nearest_weather")

FORECAST_REVISIONS_SQL = """with v as (select distinct network_id, fetched_at, hour_ts, temperature_c
                       from forecast_points),
o as (select *, first_value(temperature_c) over (partition by network_id, hour_ts order by fetched_at
                   rows between unbounded preceding and unbounded following) as first_t,
                last_value(temperature_c) over (partition by network_id, hour_ts order by fetched_at
                   rows between unbounded preceding and unbounded following) as last_t
      from v),
g as (select network_id, hour_ts, count(*) as versions,
             min(fetched_at) as first_fetched_at, max(fetched_at) as last_fetched_at,
             any_value(first_t) as first_temperature_c, any_value(last_t) as last_temperature_c,
             max(temperature_c) - min(temperature_c) as temperature_range
      from o group by network_id, hour_ts)
select network_id, hour_ts, versions, first_fetched_at, last_fetched_at,
       first_temperature_c, last_temperature_c, temperature_range,
       (epoch_us(hour_ts) - epoch_us(last_fetched_at)) / 3600000000.0 as last_lead_hours
from g where versions >= 2"""

WEATHER_SPAN_SQL = with_ctes(FORECAST_LATEST_CTE) + """
select n.network_id, cast(count(f.hour_ts) as bigint) as weather_rows,
       min(f.hour_ts) as first_hour, max(f.hour_ts) as latest_hour
from networks n left join forecast_latest f on f.network_id = n.network_id
group by n.network_id"""
