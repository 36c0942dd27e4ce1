"""Loading landed documents into the snapshot tables and the forecast version log.

Station documents: information is written before status.  Within a load,
when several documents or entries give one key, the earliest ``landed_at``
wins, then the smallest ``doc_id``, then the earlier entry; across loads
the stored row wins (first write wins).  Because documents are loaded in
landing order, both rules pick the same row, so a stream of loads in any
batching equals one load of everything.  Bad documents add nothing and are
quarantined with their reason.

Forecast documents append versions to a log; the current value per
``(network_id, hour_ts)`` is resolved on read, newest ``fetched_at`` first,
then the later landed document, with stored history losing to landed
versions of the same fetch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwise.operators.weather import MEASURES
from dockwise.session import cut_lineage
from dockwise.sources import feeds
from dockwise.sources.store import SnapshotTable, path_exists
from dockwise.sources.tables import (
    FORECAST_SCHEMA,
    INFO_COLUMNS,
    INFO_SCHEMA,
    STATUS_COLUMNS,
    STATUS_SCHEMA,
)

LANDING_ORDER = ["landed_at", "doc_id", "entry_pos"]

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

FORECAST_LOG_SCHEMA = T.StructType(
    [f for f in FORECAST_SCHEMA.fields if f.name != "payload"]
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("doc_id", T.LongType()),
       T.StructField("entry_pos", T.IntegerType())])
FORECAST_LOG_COLUMNS = [f.name for f in FORECAST_LOG_SCHEMA.fields]
FETCH_DATE = "fetch_date"


def first_landed(entries: DataFrame, key: list[str]) -> DataFrame:
    """One entry per key: earliest landed_at, then smallest doc_id, then earlier entry."""
    cols = [c for c in entries.columns if c not in key]
    pick = F.min_by(F.struct(*cols), F.struct(*[F.col(c) for c in LANDING_ORDER]))
    return entries.groupBy(*key).agg(pick.alias("_r")).select(*key, "_r.*")


@dataclass
class StationStores:
    """The two snapshot tables and the quarantine folder a station load writes to."""

    info: SnapshotTable
    status: SnapshotTable
    quarantine: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str, base_info: str | None = None,
           base_status: str | None = None) -> "StationStores":
        return cls(SnapshotTable(spark, f"{folder}/info_snapshots", INFO_SCHEMA, base_info),
                   SnapshotTable(spark, f"{folder}/status_snapshots", STATUS_SCHEMA, base_status),
                   f"{folder}/quarantine/stations")


def quarantine(rejected: DataFrame, path: str, batch_id: int | str | None = None) -> None:
    """Write rejected documents with their reason; a batch's folder is replaced on replay."""
    rows = rejected.select(*[f.name for f in QUARANTINE_SCHEMA.fields])
    if batch_id is None:
        rows.write.mode("append").parquet(path)
    else:
        rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


@dataclass(frozen=True)
class Loaded:
    """The rows that one load of station documents added."""

    info: DataFrame
    status: DataFrame


def load_station_feeds(docs: DataFrame, stores: StationStores,
                       batch_id: int | str | None = None) -> Loaded:
    """Load station documents, information first, then status; set bad ones aside."""
    write_time = F.current_timestamp()
    docs = feeds.spread(docs.filter(F.col("feed").isin(feeds.STATUS_FEED, feeds.INFO_FEED)))
    status_docs = cut_lineage(feeds.judge_status_docs(docs))
    info_docs = cut_lineage(feeds.judge_info_docs(docs))
    quarantine(feeds.rejected_station_docs(status_docs, info_docs), stores.quarantine, batch_id)
    info = first_landed(feeds.loadable_info_entries(info_docs), ["network_id", "station_id",
                                                                 "snapshot_ts"])
    info = stores.info.append_new(
        info.withColumn("ingested_at", write_time).select(*INFO_COLUMNS), write_time)
    status = first_landed(feeds.loadable_status_entries(status_docs),
                          ["network_id", "station_id", "snapshot_ts"])
    status = stores.status.append_new(
        status.withColumn("ingested_at", write_time).select(*STATUS_COLUMNS), write_time)
    return Loaded(info, status)


def load_station_docs(docs: DataFrame, stores: StationStores,
                      batch_id: int | str | None = None) -> DataFrame:
    """Load station documents; returns the status rows added."""
    return load_station_feeds(docs, stores, batch_id).status.drop("ingested_at")


def append_snapshots(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The status table after merging ``batch`` (first write wins), as a DataFrame.

    Stored keys keep the conformed stored row; new keys take the batch row
    chosen by landing order.  Rows without an id are not returned.
    """
    from dockwise.operators.conform import conform_status

    key = ["network_id", "station_id", "snapshot_ts"]
    stored = conform_status(target).drop("ingested_at")
    chosen = first_landed(batch, key).select(*[c for c in STATUS_COLUMNS if c != "ingested_at"])
    fresh = chosen.join(stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh)


class ForecastLog:
    """The forecast version log: stored history plus appended landed versions.

    Versions lie in one partition a fetch date, so a batch is compared with the
    versions fetched on its own dates only, however long the log is.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None):
        self.spark = spark
        self.path = f"{folder}/forecast_versions"
        self.quarantine = f"{folder}/quarantine/forecast"
        self.base = base

    def read(self) -> DataFrame:
        parts = []
        if self.base is not None:
            base = self.spark.read.schema(FORECAST_SCHEMA).parquet(self.base)
            parts.append(base.select(
                *[c for c in FORECAST_LOG_COLUMNS if c in base.columns],
                F.lit(None).cast("timestamp").alias("landed_at"),
                F.lit(None).cast("long").alias("doc_id"),
                F.lit(None).cast("int").alias("entry_pos")))
        if path_exists(self.spark, self.path):
            parts.append(self.logged().select(*FORECAST_LOG_COLUMNS))
        if not parts:
            return self.spark.createDataFrame([], FORECAST_LOG_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*FORECAST_LOG_COLUMNS)

    def logged(self, first=None, last=None) -> DataFrame:
        """Appended versions, optionally of a range of fetch dates."""
        schema = T.StructType([*FORECAST_LOG_SCHEMA.fields, T.StructField(FETCH_DATE, T.DateType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(self.path)
        return rows if first is None else rows.filter(F.col(FETCH_DATE).between(F.lit(first), F.lit(last)))

    def append_versions(self, docs: DataFrame, batch_id: int | str | None = None) -> DataFrame:
        """Append parsed versions of documents not already logged; quarantine bad docs.

        Returns the versions appended.
        """
        quarantine(feeds.rejected_forecast_docs(docs), self.quarantine, batch_id)
        parsed = cut_lineage(feeds.parse_forecast(docs).select(*FORECAST_LOG_COLUMNS))
        day = F.to_date("fetched_at")
        first, last = parsed.agg(F.min(day), F.max(day)).first()
        if first is None:
            return parsed
        known = self.logged(first, last).select("doc_id", "entry_pos")
        fresh = cut_lineage(parsed.join(known, ["doc_id", "entry_pos"], "left_anti"))
        (fresh.withColumn(FETCH_DATE, day).write.mode("append").partitionBy(FETCH_DATE)
         .parquet(self.path))
        return fresh


def current_forecast(versions: DataFrame) -> DataFrame:
    """Current value per (network_id, hour_ts) from a version log with landing columns."""
    order = F.struct("fetched_at", "landed_at", "doc_id", "entry_pos")
    newest = F.max_by(F.struct("fetched_at", *MEASURES), order)
    return (versions.groupBy("network_id", "hour_ts").agg(newest.alias("v"))
            .select("network_id", "hour_ts", "v.fetched_at", *[f"v.{m}" for m in MEASURES]))




def _load_sql() -> dict[str, str]:
    from dockwise.operators.sqlparts import CONFORMED_STATUS_CTE

    status_cols = ("network_id, snapshot_ts, last_updated, ttl, station_id, num_bikes_available, "
                   "num_docks_available, is_installed, is_renting, is_returning, last_reported, "
                   "payload")
    chosen = feeds._STATUS_ROWS_SQL + """,
loadable as (select * from good_status
             where doc_id not in (select doc_id from good_status where station_id is null)),
chosen as (select * from (select *, row_number() over (
             partition by network_id, station_id, snapshot_ts
             order by landed_at, doc_id, entry_pos) as rn2_ from loadable) t where rn2_ = 1),
added as (select """ + status_cols + """ from chosen c
          where not exists (select 1 from status_snapshots s
                            where s.network_id = c.network_id and s.station_id = c.station_id
                              and s.snapshot_ts = c.snapshot_ts))"""
    ingest = chosen + "\nselect * from added"
    append = (chosen.replace("with ", "with " + CONFORMED_STATUS_CTE + ",\n", 1)
              + "\nselect " + status_cols + " from conformed_status union all select * from added")
    forecast = feeds._FORECAST_ROWS_SQL + """,
versions as (
  select network_id, hour_ts, fetched_at, temperature_c, precipitation_mm, wind_speed,
         weather_code, 0 as src_, null::timestamptz as landed_at, null::bigint as doc_id,
         null::int as entry_pos
  from forecast_points
  union all
  select network_id, hour_ts, fetched_at, temperature_c, precipitation_mm, wind_speed,
         weather_code, 1, landed_at, doc_id, entry_pos from points)
select network_id, hour_ts, fetched_at, temperature_c, precipitation_mm, wind_speed, weather_code
from (select *, row_number() over (partition by network_id, hour_ts
        order by fetched_at desc, src_ desc, landed_at desc, doc_id desc, entry_pos desc) as rn_
      from versions) t
where rn_ = 1"""
    return {"ingest_station_feeds": ingest, "append_snapshots": append,
            "ingest_forecast": forecast}


_SQL = _load_sql()
INGEST_STATION_FEEDS_SQL = _SQL["ingest_station_feeds"]
APPEND_SNAPSHOTS_SQL = _SQL["append_snapshots"]
INGEST_FORECAST_SQL = _SQL["ingest_forecast"]
