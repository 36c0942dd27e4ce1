"""Session settings and the shared working folder.

All jobs work on UTC instants; local wall-clock time is derived from each
network's IANA zone, never from the session zone.  Casts between
``TIMESTAMP`` and ``TIMESTAMP_NTZ`` follow the session zone, so jobs pin
it to UTC before they build a plan.

Jobs that write (stores, marts, exports, stream checkpoints) need a folder
every executor can reach.  It is taken from the session: ``dockwise.work.dir``
if set, else the cluster's ``spark.checkpoint.dir``.  The library never
invents a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "dockwise.work.dir"


SETTINGS = {
    # Casts between instant and wall clock follow the session zone.
    "spark.sql.session.timeZone": "UTC",
    # Feed documents that repeat a key are valid JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shuffled station rows take about a tenth of their size in memory: 64 MB of them, Spark's default, fill a task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def prepare_session(spark: SparkSession) -> None:
    """Set what all jobs rely on before they build a plan."""
    for name, value in SETTINGS.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value.rstrip("/") if value else None


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write."""
    value = spark.conf.get(WORK_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    base = checkpoint_dir(spark)
    if base:
        return f"{base}/dockwise"
    raise RuntimeError(
        f"no shared folder: set {WORK_DIR_CONF} or spark.checkpoint.dir on the session"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the working folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of ``job`` and read back.

    For large steps: columns take far less disk than the rows of a checkpoint, and
    later joins know the true size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives lost executors)."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        base = checkpoint_dir(spark)
        if base is None:
            raise RuntimeError("no spark.checkpoint.dir on the session")
        spark.sparkContext.setCheckpointDir(base)
    return df.checkpoint(eager=True)
