"""Streaming jobs of one table root: each runs its stream to the end of the landed documents.

The documents of ``feed_docs`` are read with the file source and processed
with an ``availableNow`` trigger (all landed files, then stop); in
production the same functions run with a processing-time trigger on the
landing folder.

A job's ``folder`` holds its tables next to the checkpoint that says which
documents they contain.  Started again with the same folder, the job goes on
where it stopped, after a failure too; without one it begins a new folder.
``max_files`` bounds the files of one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dockwise.plans.model import Model
from dockwise.session import new_run_dir, prepare_session
from dockwise.sources import loads
from dockwise.sources.store import SnapshotTable
from dockwise.sources.tables import DOCS, FORECAST, INFO, STATUS, table_path
from dockwise.streaming import feeds as sfeeds
from dockwise.streaming import kpis as skpis


def _docs(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    prepare_session(spark)
    return sfeeds.read_docs_stream(spark, table_path(root, DOCS), max_files)


def stream_station_feeds(spark: SparkSession, root: str, folder: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream station documents into the snapshot tables; the status rows the stream added."""
    run = folder or new_run_dir(spark, "stream_station_feeds")
    stores = loads.StationStores.at(spark, run, table_path(root, INFO), table_path(root, STATUS))
    sfeeds.stream_station_feeds(_docs(spark, root, max_files), stores,
                                f"{run}/checkpoint").awaitTermination()
    return stores.status.stored().drop("ingested_at")


def stream_forecast(spark: SparkSession, root: str, folder: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Stream forecast documents into the version log; the current value per instant."""
    run = folder or new_run_dir(spark, "stream_forecast")
    log = loads.ForecastLog(spark, run, table_path(root, FORECAST))
    sfeeds.stream_forecast(_docs(spark, root, max_files), log,
                           f"{run}/checkpoint").awaitTermination()
    return loads.current_forecast(log.read())


def stream_kpi_refresh(spark: SparkSession, root: str, folder: str | None = None,
                       max_files: int | None = None, as_of: dt.datetime | None = None
                       ) -> DataFrame:
    """Build the marts from the stored tables, then keep them current while documents stream in."""
    run = folder or new_run_dir(spark, "stream_kpi_refresh")
    m = Model(spark, root)
    stores = loads.StationStores.at(spark, run, table_path(root, INFO), table_path(root, STATUS))
    log = loads.ForecastLog(spark, run, table_path(root, FORECAST))
    marts_ = skpis.KpiMarts(spark, f"{run}/marts", stores, log, m.networks)
    marts_.start()
    skpis.stream_kpi_refresh(_docs(spark, root, max_files), marts_, f"{run}/checkpoint",
                             as_of=as_of).awaitTermination()
    city = marts_.read("city_hourly")
    return city.select("network_id", "snapshot_hour_local", "station_count", "snapshot_count",
                       "empty_rate", "full_rate", "service_level", "avg_temperature_c",
                       "total_precipitation_mm", "avg_wind_speed")


def stream_latest_state(spark: SparkSession, root: str, folder: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Stream status documents into the newest known state of every station."""
    run = folder or new_run_dir(spark, "stream_latest_state")
    table = f"{run}/latest_state"
    sfeeds.stream_latest_state(_docs(spark, root, max_files), table,
                               f"{run}/checkpoint").awaitTermination()
    return (sfeeds.newest_by_key(spark, table, ["network_id", "station_id"])
            .select(*sfeeds.LATEST_STATE_COLUMNS))


def stream_state_changes(spark: SparkSession, root: str, folder: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Stream status documents into per-poll rows; every change of station state."""
    run = folder or new_run_dir(spark, "stream_state_changes")
    table = SnapshotTable(spark, f"{run}/poll_rows", sfeeds.POLL_ROW_SCHEMA)
    sfeeds.stream_poll_rows(_docs(spark, root, max_files), table,
                            f"{run}/checkpoint").awaitTermination()
    return sfeeds.state_changes(table.read())


def stream_freshness_alerts(spark: SparkSession, root: str, folder: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Stream status documents; polls that first landed over 15 minutes late."""
    run = folder or new_run_dir(spark, "stream_freshness_alerts")
    table = f"{run}/first_landings"
    sfeeds.stream_freshness_alerts(_docs(spark, root, max_files), table,
                                   f"{run}/checkpoint").awaitTermination()
    return sfeeds.freshness_alerts(
        sfeeds.newest_by_key(spark, table, ["network_id", "fetched_at"]))
