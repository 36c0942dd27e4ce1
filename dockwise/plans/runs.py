"""Scheduled runs on lasting tables.

A deployment is a shared folder that keeps everything between runs: the rows
loaded on top of the raw tables, the forecast versions, rejected documents, one
folder of marts for each run that changed something, the check reports, and a
ledger of loaded documents.  A run loads the documents that the ledger does not
list and enters them there at its very end, in one file.  If a run breaks off, the
next one takes the same documents again; loads add no key twice, so nothing is lost
or repeated.  One run at a time works on a deployment.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.operators import quality
from dockwise.plans.model import Model
from dockwise.plans.writes import write_marts, write_report
from dockwise.session import cut_lineage, new_run_dir
from dockwise.sources import feeds, loads
from dockwise.sources.store import path_exists
from dockwise.sources.tables import FORECAST, INFO, STATUS, table_path

log = logging.getLogger(__name__)

#: A row for each document loaded, and one without a document for each run.
LEDGER_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])


class Deployment:
    """The lasting tables in ``folder``, which start as the raw tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.model = Model(spark, root)
        self.stores = loads.StationStores.at(spark, self.folder, table_path(root, INFO),
                                             table_path(root, STATUS))
        self.forecasts = loads.ForecastLog(spark, self.folder, table_path(root, FORECAST))

    def ledger(self) -> DataFrame:
        path = f"{self.folder}/ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path)

    def last_run(self) -> str | None:
        """The newest finished run that wrote marts (ids begin with the time)."""
        return self.ledger().agg(F.max("run_id")).first()[0]

    def new_documents(self) -> DataFrame:
        """Landed documents that no finished run has loaded.

        Only ledger rows as recent as the oldest landed document can match.
        """
        docs = self.model.docs
        since = docs.agg(F.min("landed_at")).first()[0]
        known = self.ledger().filter(F.col("landed_at") >= F.lit(since)).select("doc_id")
        return docs.join(known, "doc_id", "left_anti")

    def stored_model(self) -> Model:
        """The analytics layers over the stored tables instead of the raw ones."""
        m = Model(self.spark, self.model.tables.root)
        m.status = self.stores.status.read()
        m.info = self.stores.info.read()
        m.forecast_latest = loads.current_forecast(self.forecasts.read())
        return m

    def marts(self, run_id: str | None = None) -> str:
        """The folder with the marts of a run, by default the newest."""
        return f"{self.folder}/marts/{run_id or self.last_run()}"

    def enter(self, run_id: str, docs: DataFrame) -> None:
        """Finish a run: list its documents in the ledger, in one file, so all or none count."""
        run = self.spark.createDataFrame([(run_id, None, None)], LEDGER_SCHEMA)
        listed = docs.select(F.lit(run_id).alias("run_id"), "doc_id", "landed_at")
        run.unionByName(listed).coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")


def _counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("network_id").agg(F.count(F.lit(1)).alias(name))


def run_once(deployment: Deployment, as_of: dt.datetime | None = None, fail: bool = True
             ) -> DataFrame:
    """Load what has landed, rebuild the marts if anything has, and run the quality gate.

    Returns the run's report, one row per network, as written.  The gate runs
    last; with ``fail`` a failed check ends the run with an error after all
    results and the ledger are written.
    """
    d, spark = deployment, deployment.spark
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    docs = cut_lineage(d.new_documents())
    before = cut_lineage(d.forecasts.read().groupBy("network_id", "hour_ts")
                         .agg(F.max("fetched_at").alias("_before")))
    loaded = loads.load_station_feeds(docs, d.stores, run_id)
    versions = d.forecasts.append_versions(docs, run_id)
    newer = (versions.groupBy("network_id", "hour_ts").agg(F.max("fetched_at").alias("_now"))
             .join(before, ["network_id", "hour_ts"], "left")
             .filter(F.col("_before").isNull() | (F.col("_now") > F.col("_before"))))
    rejected = [spark.read.schema(loads.QUARANTINE_SCHEMA).parquet(f"{q}/batch={run_id}")
                for q in (d.stores.quarantine, d.forecasts.quarantine)]

    errors = f"{d.folder}/discovery_errors/{run_id}"
    feeds.discovery_errors(d.model.docs).write.parquet(errors)
    for r in spark.read.parquet(errors).orderBy("network_id").toLocalIterator():
        log.warning("network %s: unusable discovery document %d: %s", r.network_id, r.doc_id,
                    r.reason)

    m, last = d.stored_model(), d.last_run()
    if last is None or docs.take(1):
        fact = write_marts(m, d.marts(run_id))
        d.enter(run_id, docs)
    else:
        fact = spark.read.parquet(f"{d.marts(last)}/fact_station_snapshot")
    report = quality.quality_report(quality.GateInputs(m.status, fact, m.networks), as_of)
    checks = write_report(report, f"{d.folder}/quality/{run_id}", fail=False)

    summary = m.networks.select("network_id")
    for part in (_counts(loaded.status, "status_rows_added"), _counts(loaded.info, "info_rows_added"),
                 _counts(newer, "forecast_hours_updated"),
                 _counts(rejected[0].unionByName(rejected[1]), "documents_rejected"),
                 m.status.groupBy("network_id").agg(F.max("snapshot_ts").alias("latest_snapshot")),
                 _counts(checks.filter(~F.col("ok")), "checks_failed")):
        summary = summary.join(part, "network_id", "left")
    path = f"{d.folder}/runs/{run_id}"
    summary.fillna(0).write.parquet(path)
    if fail:
        quality.enforce([r.asDict() for r in checks.filter(~F.col("ok")).collect()])
    return spark.read.parquet(path)


def scheduled_run(spark: SparkSession, root: str, folder: str | None = None,
                  as_of: dt.datetime | None = None) -> DataFrame:
    """One scheduled run on the deployment in ``folder``; ends as failed if a check fails."""
    return run_once(Deployment(spark, root, folder or new_run_dir(spark, "deployment")), as_of)


def first_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The report of a first run on a new deployment, whatever its checks say."""
    return run_once(Deployment(spark, root, new_run_dir(spark, "deployment")), fail=False)
