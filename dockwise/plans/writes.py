"""Jobs that write: loads, keyed merges, purges, exports, the quality gate and the mart rebuild.

Each job writes under a fresh run folder in the session's shared working
folder (``dockwise.session.new_run_dir``) and returns what it wrote, read
back.  The raw tables under ``root`` are only read: loads layer new rows
over them, and purges write only what is left of the dates they touch.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.operators import conform, dimension, marts, quality, rebalance
from dockwise.plans.model import Model
from dockwise.session import new_run_dir, prepare_session
from dockwise.sources import feeds, loads
from dockwise.sources.exports import export_top_moves
from dockwise.sources.store import SnapshotTable
from dockwise.sources.tables import (
    FORECAST,
    INFO,
    INFO_SCHEMA,
    STATUS,
    STATUS_COLUMNS,
    STATUS_SCHEMA,
    table_path,
)

log = logging.getLogger(__name__)


def _stored(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write a table to a new folder and read it back."""
    path = f"{new_run_dir(spark, job)}/{job}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def conform_status(spark: SparkSession, root: str) -> DataFrame:
    """Conformed status; rows without a station id are written to quarantine with the reason."""
    m = Model(spark, root)
    _stored(spark, conform.quarantine(m.status), "quarantined_status")
    return conform.conform_status(m.status)


def conform_info(spark: SparkSession, root: str) -> DataFrame:
    """Conformed station information; rows without a station id are written to quarantine."""
    m = Model(spark, root)
    _stored(spark, conform.quarantine(m.info), "quarantined_info")
    return m.conformed_info


def feed_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Feed URLs of each network; unusable discovery documents are written down and logged."""
    docs = Model(spark, root).docs
    for r in _stored(spark, feeds.discovery_errors(docs), "discovery_errors").toLocalIterator():
        log.warning("network %s: unusable discovery document %d: %s", r.network_id, r.doc_id, r.reason)
    return feeds.feed_discovery(docs)


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Write the station-hour mart; what was written."""
    return _stored(spark, Model(spark, root).station_hourly, "station_hourly")


def city_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Write the network-hour mart; what was written."""
    return _stored(spark, Model(spark, root).city_hourly, "city_hourly")


def daily_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Write the station-day mart of state changes; what was written."""
    return _stored(spark, Model(spark, root).daily_volatility, "daily_volatility")


def station_history_scd(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of station attributes; what was written."""
    rows = dimension.station_history_scd(Model(spark, root).conformed_info)
    return _stored(spark, rows, "station_history")


def ingest_station_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Load landed station documents over the stored snapshot tables; rows added to status."""
    m = Model(spark, root)
    stores = loads.StationStores.at(spark, new_run_dir(spark, "ingest_station_feeds"),
                                    table_path(root, INFO), table_path(root, STATUS))
    return loads.load_station_docs(m.docs, stores)


def append_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Merge the loadable status entries into the status table; the table after the merge."""
    m = Model(spark, root)
    stores = loads.StationStores.at(spark, new_run_dir(spark, "append_snapshots"),
                                    table_path(root, INFO), table_path(root, STATUS))
    loads.load_station_docs(m.docs, stores)
    return conform.conform_status(stores.status.read()).drop("ingested_at")


def ingest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Append landed forecast versions to the log; the current value per instant."""
    m = Model(spark, root)
    log_ = loads.ForecastLog(spark, new_run_dir(spark, "ingest_forecast"),
                             table_path(root, FORECAST))
    log_.append_versions(m.docs)
    return loads.current_forecast(log_.read())


def _status_store(spark: SparkSession, root: str, job: str) -> SnapshotTable:
    """The status table as this run may change it: deletes lie beside the given rows."""
    prepare_session(spark)
    return SnapshotTable(spark, f"{new_run_dir(spark, job)}/{STATUS}", STATUS_SCHEMA,
                         table_path(root, STATUS))


def purge_negative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Delete stored status rows with a negative count; the table after the delete."""
    store = _status_store(spark, root, "purge_negative_rows")
    store.rewrite(~((F.col("num_bikes_available") < 0) | (F.col("num_docks_available") < 0)))
    return store.read().select(*STATUS_COLUMNS)


def purge_station(spark: SparkSession, root: str, station_id: str = "qa-drill",
                  network_id: str | None = None) -> DataFrame:
    """Delete one station's history (in one network, or in every network when none is given)."""
    store = _status_store(spark, root, "purge_station")
    match = F.col("station_id") == F.lit(station_id)
    if network_id is not None:
        match = match & (F.col("network_id") == F.lit(network_id))
    store.rewrite(~match)
    return store.read().select(*STATUS_COLUMNS)


def purge_expired_snapshots(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                            retention_days: int = 30) -> DataFrame:
    """Remove snapshots older than the retention period from both snapshot tables."""
    prepare_session(spark)
    run = new_run_dir(spark, "purge_expired_snapshots")
    cutoff = (F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp())
    cutoff = cutoff - F.make_dt_interval(F.lit(retention_days))
    status = SnapshotTable(spark, f"{run}/{STATUS}", STATUS_SCHEMA, table_path(root, STATUS))
    info = SnapshotTable(spark, f"{run}/{INFO}", INFO_SCHEMA, table_path(root, INFO))
    for store in (info, status):
        store.rewrite(F.col("snapshot_ts") >= cutoff)
    return status.read().select(*STATUS_COLUMNS)


def export_moves(spark: SparkSession, root: str) -> DataFrame:
    """Write each network's 20 largest moves of its newest poll to a CSV; read it back."""
    from dockwise.plans.jobs import _latest_plan

    moves = _latest_plan(Model(spark, root))["moves"]
    return export_top_moves(moves, new_run_dir(spark, "export_moves"), n=20)


def rebalance_latest(spark: SparkSession, root: str) -> DataFrame:
    """Plan moves at each network's newest poll, write plan, unserved, top 10 and CSV export."""
    from dockwise.plans.jobs import _latest_plan

    run = new_run_dir(spark, "rebalance_latest")
    plan = _latest_plan(Model(spark, root))
    plan["moves"].write.parquet(f"{run}/moves")
    moves = spark.read.parquet(f"{run}/moves")
    rebalance.unserved_receivers(plan["receivers"], moves).write.parquet(f"{run}/unserved")
    rebalance.top_moves(moves, 10).write.parquet(f"{run}/top_moves")
    export_top_moves(moves, f"{run}/exports", n=20)
    return moves


def quality_gate(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                 fail: bool = True) -> DataFrame:
    """Run every check for every network, write the report, then fail if any check fails."""
    m = Model(spark, root)
    report = quality.quality_report(quality.GateInputs(m.status, m.fact, m.networks), as_of)
    return write_report(report, f"{new_run_dir(spark, 'quality_gate')}/quality_report", fail)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of the quality gate alone: failed checks do not fail the run."""
    return quality_gate(spark, root, fail=False)


def write_report(report: DataFrame, path: str, fail: bool) -> DataFrame:
    """Write a quality report and read it back; failed checks are logged, or end the run."""
    report.write.parquet(path)
    written = report.sparkSession.read.parquet(path)
    failed = written.filter(~F.col("ok")).collect()
    if failed:
        log.warning("quality gate: %d failed checks", len(failed))
        if fail:
            quality.enforce([r.asDict() for r in failed])
    return written


def write_marts(m: Model, folder: str) -> DataFrame:
    """Write dimension, fact and every mart of a model to a new folder; returns the stored fact.

    The fact is written once and every mart reads it back, so the joins
    behind it (dimension, nearest weather) run a single time and the marts'
    lineage starts at a stored table.
    """
    m.dim.write.parquet(f"{folder}/dim_station")
    dim = m.spark.read.parquet(f"{folder}/dim_station")
    m.fact.write.partitionBy("network_id").parquet(f"{folder}/fact_station_snapshot")
    fact = m.spark.read.parquet(f"{folder}/fact_station_snapshot")
    hourly = marts.station_hourly(fact)
    hourly.write.partitionBy("network_id").parquet(f"{folder}/station_hourly")
    hourly = m.spark.read.parquet(f"{folder}/station_hourly")
    marts.station_hourly_named(hourly, dim).write.parquet(f"{folder}/station_hourly_named")
    marts.daily_volatility(fact).write.partitionBy("network_id").parquet(
        f"{folder}/daily_volatility")
    m.station_latest.write.parquet(f"{folder}/station_latest")
    marts.city_hourly(fact).write.partitionBy("network_id").parquet(f"{folder}/city_hourly")
    return fact


def refresh_kpi_marts(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                      fail_on_quality: bool = False) -> DataFrame:
    """Rebuild the analytics layer: dimension, fact, marts, latest poll; then the quality gate."""
    run = new_run_dir(spark, "refresh_kpi_marts")
    m = Model(spark, root)
    fact = write_marts(m, run)
    report = quality.quality_report(quality.GateInputs(m.status, fact, m.networks), as_of)
    write_report(report, f"{run}/quality_report", fail_on_quality)
    city = spark.read.parquet(f"{run}/city_hourly")
    return city.select("network_id", *[c for c in city.columns if c != "network_id"])


PURGE_NEGATIVE_ROWS_SQL = """
select * from status_snapshots
where not coalesce(num_bikes_available < 0 or num_docks_available < 0, false)"""

PURGE_STATION_SQL = """
select * from status_snapshots where not coalesce(station_id = 'qa-drill', false)"""

PURGE_EXPIRED_SNAPSHOTS_SQL = """
select * from status_snapshots where snapshot_ts >= now() - interval 720 hour"""
