"""Keeping the hourly and daily marts current as documents land.

A watermarked streaming aggregate cannot give the batch result here: late
status rows must still count, a revised forecast point changes facts far
back in time, and the repeated autumn hour must stay one bucket.  So the
state lives in the snapshot tables and the forecast log, and each
micro-batch recomputes only the mart partitions it can have changed:

* the local dates of the status rows the batch added;
* for every forecast point the batch changed, the local dates between its
  current neighbours, the only times whose nearest point can have moved.

A change of capacity touches no mart, but every count of rows above capacity:
the gate joins kept counts by station with the current capacities instead.

Marts are stored partitioned by ``(network_id, snapshot_local_date)`` and
rewritten with dynamic partition overwrite, so the work per batch follows
what changed, not the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwise.functions.calendar import local_wall_clock
from dockwise.operators import conform, dimension, fact, marts, quality
from dockwise.sources import feeds, loads
from dockwise.session import new_run_dir
from dockwise.sources.store import path_exists, remove_own_folder

KEY = ["network_id", "snapshot_local_date"]


class KpiMarts:
    """Station-hour, network-hour and station-day marts over the stores of one deployment."""

    def __init__(self, spark: SparkSession, folder: str, stores: loads.StationStores,
                 log: loads.ForecastLog, networks: DataFrame):
        self.spark = spark
        self.folder = folder
        self.stores = stores
        self.log = log
        self.networks = networks

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _stored(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _fact(self, keys: DataFrame | None, folder: str) -> DataFrame:
        status = self.stores.status.read()
        info = self.stores.info.read()
        points = self.log.read()
        if keys is not None:
            nets = keys.select("network_id").distinct()
            lo, hi = keys.agg(F.min("snapshot_local_date"), F.max("snapshot_local_date")).first()
            since = dt.datetime.combine(lo, dt.time()) - dt.timedelta(days=1)
            until = dt.datetime.combine(hi, dt.time()) + dt.timedelta(days=2)
            status = (status.join(nets, "network_id", "left_semi")
                      .filter(F.col("snapshot_ts").between(F.lit(since), F.lit(until))))
            info = info.join(nets, "network_id", "left_semi")
            points = points.join(nets, "network_id", "left_semi")
        dim = dimension.dim_station(conform.conform_info(info))
        f = fact.fact_station_snapshot(conform.conform_status_light(status), dim,
                                       loads.current_forecast(points), self.networks,
                                       fact.polls(status), lambda weather: self._stored(weather, f"{folder}/weather"))
        if keys is not None:
            f = f.join(keys, KEY, "left_semi")
        return f

    def start(self) -> None:
        """Build everything once; a deployment that has its marts keeps them."""
        if not path_exists(self.spark, f"{self._path('raw_checks')}/_SUCCESS"):
            self.rebuild()
            self.refresh_raw_checks()

    def rebuild(self, keys: DataFrame | None = None) -> None:
        """Recompute the marts for ``keys`` (network, local date), or for everything.

        The affected facts are written once, feed all marts and counts, and are then removed.
        """
        folder = new_run_dir(self.spark, "changed_facts")
        f = self._stored(self._fact(keys, folder), f"{folder}/facts")
        hourly = marts.station_hourly(f).withColumn(
            "snapshot_local_date", F.to_date("snapshot_hour_local"))
        city = marts.city_hourly(f).withColumn(
            "snapshot_local_date", F.to_date("snapshot_hour_local"))
        vol = marts.daily_volatility(f)
        weather = f.groupBy(*KEY).agg(F.count_if(F.col("temperature_c").isNull()).alias("no_weather"))
        b, d = F.col("num_bikes_available"), F.col("num_docks_available")
        places = f.groupBy(*KEY, "station_id", F.greatest(b, d, b + d).alias("places")).count()
        for name, df in (("station_hourly", hourly), ("city_hourly", city),
                         ("daily_volatility", vol), ("weather_checks", weather),
                         ("places_used", places)):
            (df.repartition(*KEY).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(*KEY).parquet(self._path(name)))
        remove_own_folder(self.spark, folder)

    def refresh_raw_checks(self, days: DataFrame | None = None) -> None:
        """Raw-table check counts per (network, UTC date), recomputed for ``days`` or all dates.

        ``days`` holds (network_id, snapshot_date) pairs a batch touched; the
        counts are rebuilt from every stored row of those dates, so replaying
        a batch rewrites the same numbers.
        """
        rows = self.stores.status.read()
        if days is not None:
            lo, hi = days.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
            if lo is None:
                return
            since = dt.datetime.combine(lo, dt.time())
            until = dt.datetime.combine(hi, dt.time()) + dt.timedelta(days=1)
            rows = rows.filter(F.col("snapshot_ts").between(F.lit(since), F.lit(until)))
        b, d = F.col("num_bikes_available"), F.col("num_docks_available")
        counts = (rows.withColumn("snapshot_date", F.to_date("snapshot_ts"))
                  .groupBy("network_id", "snapshot_date")
                  .agg(F.count_if(F.col("station_id").isNull()).alias("null_ids"),
                       F.count_if(F.coalesce((b < 0) | (d < 0), F.lit(False))).alias("negative"),
                       F.min("snapshot_ts").alias("oldest"),
                       F.max("snapshot_ts").alias("newest")))
        if days is not None:
            counts = counts.join(days, ["network_id", "snapshot_date"], "left_semi")
        (counts.repartition("network_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("network_id", "snapshot_date")
         .parquet(self._path("raw_checks")))

    def quality_report(self, as_of: dt.datetime | None = None, max_age_s: int = 900
                       ) -> DataFrame:
        """The five checks from the kept counts: no scan of the status table."""
        as_of_col = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        raw = (self.spark.read.parquet(self._path("raw_checks")).groupBy("network_id")
               .agg(F.sum("null_ids").alias("n"), F.sum("negative").alias("g"),
                    F.max("newest").alias("newest")))
        weather = self.read("weather_checks").groupBy("network_id").agg(F.sum("no_weather").alias("w"))
        station = ["network_id", "station_id"]
        used = self.read("places_used").groupBy(*station, "places").agg(F.sum("count").alias("rows"))
        dim = dimension.dim_station(conform.conform_info(self.stores.info.read()))
        above = (used.join(dim.select(*station, "capacity"), station)
                 .filter(F.col("places") > F.col("capacity"))
                 .groupBy("network_id").agg(F.sum("rows").alias("c")))
        per = (self.networks.select("network_id").join(raw, "network_id", "left")
               .join(weather, "network_id", "left").join(above, "network_id", "left"))
        age = F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))
        stale = F.when(F.col("newest").isNull() | (age > max_age_s * 1_000_000), 1).otherwise(0)
        z = F.lit(0)
        checks = F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.coalesce(v, z).cast("long").alias("value"))
            for n, v in ((quality.NULL_STATION, F.col("n")), (quality.NEGATIVE_COUNTS, F.col("g")),
                         (quality.CAPACITY, F.col("c")), (quality.WEATHER_PRESENT, F.col("w")),
                         (quality.FRESHNESS, stale))])
        return (per.select("network_id", F.inline(checks))
                .withColumn("expected", F.lit(0).cast("long"))
                .withColumn("ok", F.col("value") == F.col("expected"))
                .select(*quality.REPORT_COLUMNS))

    def read(self, name: str) -> DataFrame:
        if not path_exists(self.spark, self._path(name)):
            return None
        return self.spark.read.parquet(self._path(name))

    def affected(self, polls: DataFrame, changed_points: DataFrame) -> DataFrame:
        """(network_id, snapshot_local_date) keys a batch can have changed.

        ``polls`` are the (network_id, snapshot_ts) of the batch's status
        documents and ``changed_points`` the (network_id, hour_ts) of its
        forecast points, whether or not they were new, so a replayed batch
        refreshes the same partitions.
        """
        tz = F.broadcast(self.networks.select("network_id", "timezone"))

        def local_date(ts: str) -> F.Column:
            return F.to_date(local_wall_clock(F.col(ts), F.col("timezone")))

        from_status = (polls.join(tz, "network_id")
                       .select("network_id", local_date("snapshot_ts").alias("snapshot_local_date")))
        # One row per network; a time line holds one network's forecast instants.
        span = (self.read("raw_checks").groupBy("network_id")
                .agg(F.min("oldest").alias("oldest"), F.max("newest").alias("newest")))
        line = Window.partitionBy("network_id").orderBy("hour_ts")
        nets = changed_points.select("network_id").distinct()
        points = (loads.current_forecast(self.log.read().join(nets, "network_id", "left_semi"))
                  .select("network_id", "hour_ts", F.lag("hour_ts").over(line).alias("lo"),
                          F.lead("hour_ts").over(line).alias("hi")))
        moved = (points.join(changed_points.distinct(), ["network_id", "hour_ts"], "left_semi")
                 .join(span, "network_id").join(tz, "network_id")
                 .withColumn("lo", F.greatest("lo", "oldest"))
                 .withColumn("hi", F.least("hi", "newest")).filter("lo <= hi"))
        between = F.explode(F.sequence(local_date("lo"), local_date("hi")))
        from_points = moved.select("network_id", between.alias("snapshot_local_date"))
        return from_status.unionByName(from_points).distinct()


def stream_kpi_refresh(docs: DataFrame, kpis: KpiMarts, checkpoint: str,
                       trigger: dict | None = None, as_of: dt.datetime | None = None
                       ) -> StreamingQuery:
    """Load each batch as the ingest jobs do, refresh the affected mart partitions, run the gate.

    The gate reads counts that are refreshed with the marts.  ``kpis`` must have
    been built with ``start()``.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        loads.load_station_docs(batch, kpis.stores, batch_id=batch_id)
        kpis.log.append_versions(batch, batch_id=batch_id)
        polls = (feeds.parse_station_status(batch)
                 .select("network_id", "snapshot_ts").distinct().persist())
        points = feeds.parse_forecast(batch).select("network_id", "hour_ts")
        kpis.refresh_raw_checks(polls.select(
            "network_id", F.to_date("snapshot_ts").alias("snapshot_date")).distinct())
        keys = kpis.affected(polls, points).persist()
        if keys.take(1):
            kpis.rebuild(keys)
        report = kpis.quality_report(as_of)
        report.write.mode("overwrite").parquet(f"{kpis.folder}/quality/batch={batch_id}")
        for df in (keys, polls, batch):
            df.unpersist()

    writer = docs.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _stream_kpi_sql() -> str:
    from dockwise.operators import sqlparts as q
    from dockwise.sources import feeds

    loaded = feeds._STATUS_ROWS_SQL + ",\n" + feeds._INFO_ROWS_SQL + """,
loadable as (select * from good_status
             where doc_id not in (select doc_id from good_status where station_id is null)),
status_new as (select * from (select *, row_number() over (
                 partition by network_id, station_id, snapshot_ts
                 order by landed_at, doc_id, entry_pos) as rn2_ from loadable) t where rn2_ = 1),
status_all as (
  select network_id, snapshot_ts, last_updated, ttl, station_id, num_bikes_available,
         num_docks_available, is_installed, is_renting, is_returning, last_reported, payload,
         ingested_at from status_snapshots
  union all
  select network_id, snapshot_ts, last_updated, ttl, station_id, num_bikes_available,
         num_docks_available, is_installed, is_renting, is_returning, last_reported, payload,
         timestamptz '2100-01-01 00:00:00+00' from status_new n
  where not exists (select 1 from status_snapshots s where s.network_id = n.network_id
                    and s.station_id = n.station_id and s.snapshot_ts = n.snapshot_ts)),
info_loadable as (select * from info_rows
                  where doc_id not in (select doc_id from info_rows where station_id is null)),
info_new as (select * from (select *, row_number() over (
               partition by network_id, station_id, snapshot_ts
               order by landed_at, doc_id, entry_pos) as rn2_ from info_loadable) t
             where rn2_ = 1),
info_all as (
  select network_id, snapshot_ts, last_updated, ttl, station_id, name, lat, lon, capacity,
         payload, ingested_at from info_snapshots
  union all
  select network_id, snapshot_ts, last_updated, ttl, station_id, name, lat, lon, capacity,
         payload, timestamptz '2100-01-01 00:00:00+00' from info_new n
  where not exists (select 1 from info_snapshots s where s.network_id = n.network_id
                    and s.station_id = n.station_id and s.snapshot_ts = n.snapshot_ts))"""
    forecast = loads.INGEST_FORECAST_SQL
    fl_body = forecast[forecast.index("versions as ("):]
    fl_head = forecast[len("with "):forecast.index(",\nversions as (")]
    fl_cte = fl_body.split("\nselect network_id, hour_ts, fetched_at")[0]
    fl_select = "select network_id, hour_ts, fetched_at" + fl_body.split(
        "\nselect network_id, hour_ts, fetched_at", 1)[1]
    current = f"forecast_latest as ({fl_select})"
    ctes = [
        loaded[len("with "):],
        fl_head,
        fl_cte,
        current,
        q.CONFORMED_STATUS_CTE.replace("from status_snapshots", "from status_all"),
        q.CONFORMED_INFO_CTE.replace("from info_snapshots", "from info_all"),
        q.DIM_STATION_CTE,
        q.NEAREST_WEATHER_CTE,
        q.FACT_CTE,
    ]
    from dockwise.operators.marts import CITY_HOURLY_SQL
    tail = CITY_HOURLY_SQL[CITY_HOURLY_SQL.index("\nselect network_id, snapshot_hour_local"):]
    return "with " + ",\n".join(ctes) + tail


STREAM_KPI_REFRESH_SQL = _stream_kpi_sql()
