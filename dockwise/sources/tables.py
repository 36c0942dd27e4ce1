"""Raw tables: names, schemas and readers.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files).  Readers apply no
filter of their own, so Catalyst pushes each query's filters and column
choice into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NETWORKS = "networks"
STATUS = "status_snapshots"
INFO = "info_snapshots"
FORECAST = "forecast_points"
DOCS = "feed_docs"
HISTORY = "status_history"
HOLIDAYS = "holidays"

STATUS_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_docks_available", T.IntegerType()),
    T.StructField("is_installed", T.IntegerType()),
    T.StructField("is_renting", T.IntegerType()),
    T.StructField("is_returning", T.IntegerType()),
    T.StructField("last_reported", T.LongType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

INFO_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("last_updated", T.LongType()),
    T.StructField("ttl", T.IntegerType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("hour_ts", T.TimestampType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("precipitation_mm", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("weather_code", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("network_id", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

NETWORKS_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("center_lat", T.DoubleType()),
    T.StructField("center_lon", T.DoubleType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("discovery_url", T.StringType()),
    T.StructField("poll_interval_s", T.IntegerType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("snapshot_ts", T.TimestampType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("num_bikes_available", T.IntegerType()),
    T.StructField("num_docks_available", T.IntegerType()),
])

HOLIDAYS_SCHEMA = T.StructType([
    T.StructField("network_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    NETWORKS: NETWORKS_SCHEMA,
    STATUS: STATUS_SCHEMA,
    INFO: INFO_SCHEMA,
    FORECAST: FORECAST_SCHEMA,
    DOCS: DOCS_SCHEMA,
    HISTORY: HISTORY_SCHEMA,
    HOLIDAYS: HOLIDAYS_SCHEMA,
}

STATUS_COLUMNS = [f.name for f in STATUS_SCHEMA.fields]
INFO_COLUMNS = [f.name for f in INFO_SCHEMA.fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Tables:
    """The raw tables under one root folder."""

    spark: SparkSession
    root: str

    @property
    def networks(self) -> DataFrame:
        return read_table(self.spark, self.root, NETWORKS)

    @property
    def status(self) -> DataFrame:
        return read_table(self.spark, self.root, STATUS)

    @property
    def info(self) -> DataFrame:
        return read_table(self.spark, self.root, INFO)

    @property
    def forecast(self) -> DataFrame:
        return read_table(self.spark, self.root, FORECAST)

    @property
    def docs(self) -> DataFrame:
        return read_table(self.spark, self.root, DOCS)

    @property
    def history(self) -> DataFrame:
        return read_table(self.spark, self.root, HISTORY)

    @property
    def holidays(self) -> DataFrame:
        return read_table(self.spark, self.root, HOLIDAYS)
