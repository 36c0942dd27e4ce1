"""Conformed raw tables: quarantine rows without an id, keep one row per key.

Both snapshot tables are keyed on ``(network_id, station_id, snapshot_ts)``
and the first write wins: the row with the earliest ``ingested_at``, then
the smallest ``payload`` in byte order.  Values are kept as stored.

The de-duplication is a window per key that keeps its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwise.operators.sqlparts import (
    CONFORMED_INFO_CTE,
    CONFORMED_STATUS_CTE,
    with_ctes,
)
from dockwise.sources.tables import INFO_COLUMNS, STATUS_COLUMNS

STATION_KEY = ["network_id", "station_id"]
SNAPSHOT_KEY = ["network_id", "station_id", "snapshot_ts"]
NULL_ID_REASON = "station_id is NULL"
#: Keys are hashed to so many buckets to find those whose writes need a closer look.
BUCKETS = 1 << 16


def first_write_wins(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (network_id, station_id, snapshot_ts): earliest ingested_at, then smallest payload.

    Rows that still tie are ordered by their remaining columns (NULLs last),
    so the choice never depends on partitioning.  The shuffle is on the full key, so
    no station, however many rows it has, lands in a single task.  A row is first if
    none comes before it; with ``row_number() == 1`` Spark would also sort all rows, with
    their payloads, before the shuffle, though few keys repeat.
    """
    rest = [F.col(c).asc_nulls_last() for c in columns
            if c not in ("network_id", "station_id", "snapshot_ts", "ingested_at", "payload")]
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("ingested_at", "payload", *rest)
    return (df.filter(F.col("station_id").isNotNull())
            .withColumn("_earlier", F.lag(F.lit(1)).over(w)).filter(F.col("_earlier").isNull())
            .select(*columns))


def first_write_wins_light(df: DataFrame, columns: list[str]) -> DataFrame:
    """``first_write_wins`` without ``payload`` in the output, and shuffling it only where it decides.

    ``payload`` only matters where writes of one key and one ``ingested_at``
    differ in another column.  Such writes are found by hashes, and their keys'
    buckets, a bounded number, are broadcast: only rows in these buckets carry
    what breaks ties.  All others shuffle just the columns that are read later.

    Rows come out partitioned by station and in time order, so windows, groups and
    joins on a station need no further shuffle.
    """
    light = [c for c in columns if c != "payload"]
    rest = [F.col(c) for c in light if c not in (*SNAPSHOT_KEY, "ingested_at")]
    rows = df.filter(F.col("station_id").isNotNull())
    bucket = F.pmod(F.xxhash64(*SNAPSHOT_KEY), F.lit(BUCKETS))
    # A NULL leaves a hash as it was, so the places of NULLs are hashed as well.
    content = F.xxhash64(*rest, *[c.isNull() for c in rest])
    # Nearly all writes are distinct: they are dealt out first, as map-side groups would only fill memory.
    writes = rows.select(F.xxhash64(*SNAPSHOT_KEY, "ingested_at").alias("_write"),
                         F.shiftleft(bucket, 48).bitwiseOR(F.shiftrightunsigned(content, 16)).alias("_content"))
    disputed = F.broadcast(
        writes.repartition("_write").groupBy("_write").agg(F.min("_content").alias("_least"), F.max("_content").alias("_most"))
        .filter("_least <> _most").select(F.shiftrightunsigned("_least", 48).alias("_bucket")).distinct()
        .withColumn("_disputed", F.lit(True)))
    tie = F.when(F.col("_disputed"), F.struct("payload", *[x for c in rest for x in (c.isNull(), c)]))
    w = Window.partitionBy(*SNAPSHOT_KEY).orderBy("ingested_at", "_tie")
    return (rows.withColumn("_bucket", bucket).join(disputed, "_bucket", "left").withColumn("_tie", tie)
            .repartition(*STATION_KEY)
            .withColumn("_earlier", F.lag(F.lit(1)).over(w)).filter(F.col("_earlier").isNull()).select(*light))


def conform_status(status: DataFrame) -> DataFrame:
    """Conformed status: no NULL ids, one row per station and poll, first write wins."""
    return first_write_wins(status, STATUS_COLUMNS)


def conform_status_light(status: DataFrame) -> DataFrame:
    """Conformed status without ``payload``: for every consumer that does not read it."""
    return first_write_wins_light(status, STATUS_COLUMNS)


def conform_info(info: DataFrame) -> DataFrame:
    """Conformed station information, same key rule as status."""
    return first_write_wins(info, INFO_COLUMNS)


def quarantine(df: DataFrame) -> DataFrame:
    """Rows the conformed tables leave out, with the reason."""
    return df.filter(F.col("station_id").isNull()).withColumn("reason", F.lit(NULL_ID_REASON))


CONFORM_STATUS_SQL = with_ctes(CONFORMED_STATUS_CTE) + "select * from conformed_status"
CONFORM_INFO_SQL = with_ctes(CONFORMED_INFO_CTE) + "select * from conformed_info"
