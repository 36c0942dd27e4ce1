"""Streaming loads and views over landed feed documents.

Documents land as Parquet files of ``feed_docs`` rows.  Every job reads them
with the file source (``readStream``), so progress lives in the query's
checkpoint and a restart resumes after the last committed batch.  Writes in
``foreachBatch`` are idempotent (first write wins on keys, versions logged
once, per-batch folders overwritten), so a batch replayed after a failure
adds nothing.

Files are taken in landing order; within a batch the load rules order
documents by ``landed_at`` then ``doc_id``.  The result therefore equals a
single batch load of every document, however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockwise.functions.health import station_state
from dockwise.sources import feeds, loads
from dockwise.sources.store import SnapshotTable
from dockwise.sources.tables import DOCS_SCHEMA


def read_docs_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Landed documents as a stream.  ``path`` is a landing folder, or one Parquet file."""
    reader = spark.readStream.schema(DOCS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        # The file source lists folders; a single file is read through a one-file glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _run(query_builder, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_station_feeds(docs: DataFrame, stores: loads.StationStores, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Load station documents as they land: information first, then status, first write wins."""
    def load(batch: DataFrame, batch_id: int) -> None:
        loads.load_station_docs(batch, stores, batch_id=batch_id)

    return _run(docs.writeStream.foreachBatch(load), checkpoint, trigger)


def stream_forecast(docs: DataFrame, log: loads.ForecastLog, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append forecast versions as documents land; the current value resolves on read."""
    def load(batch: DataFrame, batch_id: int) -> None:
        log.append_versions(batch, batch_id=batch_id)

    return _run(docs.writeStream.foreachBatch(load), checkpoint, trigger)


POLL_ROW_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("last_reported", T.LongType()),
])

LATEST_STATE_COLUMNS = ["network_id", "station_id", "snapshot_ts", "num_bikes_available",
                        "num_docks_available", "station_state", "last_reported"]


def _status_entries(docs: DataFrame) -> DataFrame:
    """Entries of good status documents (per-row parsing: valid on a stream)."""
    rows = feeds.judge_status_docs(docs)
    rows = rows.filter(F.col("reason").isNull())
    return (rows.select("doc_id", "network_id", "fetched_at", "landed_at",
                        F.posexplode("_entries").alias("entry_pos", "_e"))
            .select("doc_id", "entry_pos", "network_id", "fetched_at", "landed_at",
                    "_e.station_id", "_e.num_bikes_available", "_e.num_docks_available",
                    "_e.last_reported")
            .filter(F.col("station_id").isNotNull()))


def _landing_rank() -> F.Column:
    """Sort key where larger means earlier landed, then smaller doc_id, then earlier entry."""
    return F.struct((-F.unix_micros("landed_at")).alias("l"), (-F.col("doc_id")).alias("d"),
                    (-F.col("entry_pos")).alias("e"))


def latest_state_updates(docs: DataFrame) -> DataFrame:
    """Streaming aggregate: newest entry per station (greatest fetched_at, then landing order)."""
    e = _status_entries(docs)
    value = F.struct(F.col("fetched_at").alias("snapshot_ts"), "num_bikes_available",
                     "num_docks_available", "last_reported")
    order = F.struct(F.col("fetched_at"), _landing_rank().alias("r"))
    return (e.groupBy("network_id", "station_id").agg(F.max_by(value, order).alias("v"))
            .select("network_id", "station_id", "v.*")
            .withColumn("station_state", station_state())
            .select(*LATEST_STATE_COLUMNS))


def log_changes(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write the changed rows of a keyed table as a version of their own.

    Nothing stored is touched, so readers never see a half-written table, and a
    batch processed again after a failure writes the same version again.
    """
    batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest_by_key(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """A table of logged changes: each key's row from the latest batch that changed it."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "batch"]
    newest = F.max_by(F.struct(*[c for c in columns if c not in key]), F.col("batch"))
    return rows.groupBy(*key).agg(newest.alias("_v")).select(*key, "_v.*").select(*columns)


def stream_latest_state(docs: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest known state of every station; older late documents never win.

    The per-station maximum lives in the streaming state store; each batch's
    changed stations are logged in ``table`` (read it with ``newest_by_key``).
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, table, batch_id)

    updates = latest_state_updates(docs)
    return _run(updates.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                trigger)


def stream_poll_rows(docs: DataFrame, table: SnapshotTable, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per (network_id, station_id, snapshot_ts) of good status documents.

    Ties go to the earliest landed document, then the smallest ``doc_id``,
    then the earlier entry; the table feeds ``state_changes``.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        rows = (_status_entries(batch).withColumnRenamed("fetched_at", "snapshot_ts"))
        chosen = loads.first_landed(rows, ["network_id", "station_id", "snapshot_ts"])
        table.append_new(chosen.select(*table.columns))

    return _run(docs.writeStream.foreachBatch(load), checkpoint, trigger)


def state_changes(rows: DataFrame) -> DataFrame:
    """Every change of a station's state between consecutive polls, in poll-time order.

    The previous row comes from day-split timelines stitched at day
    boundaries, so a station's history is never one task.
    """
    from dockwise.operators.timeline import with_previous

    stated = rows.select("network_id", "station_id", "snapshot_ts",
                         station_state().alias("station_state"))
    return (with_previous(stated, ["station_state"])
            .filter(F.col("prev_station_state").isNotNull()
                    & (F.col("prev_station_state") != F.col("station_state")))
            .select("network_id", "station_id", "snapshot_ts", "station_state",
                    F.col("prev_station_state").alias("prev_state"), "prev_snapshot_ts"))


def first_landing_updates(docs: DataFrame) -> DataFrame:
    """Streaming aggregate: earliest landing of every status poll (any document quality)."""
    return (docs.filter(F.col("feed") == feeds.STATUS_FEED)
            .groupBy("network_id", "fetched_at")
            .agg(F.min("landed_at").alias("first_landed_at")))


def stream_freshness_alerts(docs: DataFrame, table: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Track when each status poll first landed; alerts are read with ``freshness_alerts``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, table, batch_id)

    return _run(first_landing_updates(docs).writeStream.outputMode("update").foreachBatch(merge),
                checkpoint, trigger)


def freshness_alerts(first_landings: DataFrame, max_delay_s: int = 900) -> DataFrame:
    """Polls that first landed more than max_delay_s after they were fetched."""
    d = F.unix_micros("first_landed_at") - F.unix_micros("fetched_at")
    secs = ((d - F.pmod(d, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")
    return (first_landings.filter(d > max_delay_s * 1_000_000)
            .select("network_id", "fetched_at", "first_landed_at", secs.alias("delay_seconds")))




def _entries_sql() -> str:
    from dockwise.sources.feeds import _STATUS_ROWS_SQL

    return _STATUS_ROWS_SQL + """,
entries_ok as (select g.*, d.fetched_at from good_status g
               join feed_docs d on d.doc_id = g.doc_id where station_id is not null)"""


STREAM_LATEST_STATE_SQL = _entries_sql() + """
select network_id, station_id, snapshot_ts, num_bikes_available, num_docks_available,
       case when num_bikes_available = 0 then 'empty' when num_docks_available = 0 then 'full'
            else 'healthy' end as station_state, last_reported
from (select *, row_number() over (partition by network_id, station_id
        order by fetched_at desc, landed_at, doc_id, entry_pos) as rn3_ from entries_ok) t
where rn3_ = 1"""

STREAM_STATE_CHANGES_SQL = _entries_sql() + """,
polls_ as (select * from (select *, row_number() over (
             partition by network_id, station_id, snapshot_ts
             order by landed_at, doc_id, entry_pos) as rn3_ from entries_ok) t where rn3_ = 1),
st as (select network_id, station_id, snapshot_ts,
              case when num_bikes_available = 0 then 'empty'
                   when num_docks_available = 0 then 'full' else 'healthy' end as station_state
       from polls_),
l as (select *, lag(station_state) over w as prev_state, lag(snapshot_ts) over w as prev_snapshot_ts
      from st window w as (partition by network_id, station_id order by snapshot_ts))
select network_id, station_id, snapshot_ts, station_state, prev_state, prev_snapshot_ts
from l where prev_state is not null and prev_state <> station_state"""

STREAM_FRESHNESS_ALERTS_SQL = """
select network_id, fetched_at, first_landed_at,
       cast((epoch_us(first_landed_at) - epoch_us(fetched_at)) // 1000000 as bigint)
         as delay_seconds
from (select network_id, fetched_at, min(landed_at) as first_landed_at from feed_docs
      where feed = 'station_status' group by all) t
where epoch_us(first_landed_at) - epoch_us(fetched_at) > 900000000"""
