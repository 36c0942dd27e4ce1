"""Removal of lines that many documents share, such as menus and notices.

Lines are exploded, normalised and hashed; a hash found in enough documents is
dropped everywhere but in one of them, and each text is put together again from
the lines that stay, by position.  Only hashes and positions are grouped and
joined; a text moves once, to meet the positions that it loses.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import cut_lineage

SPACE = " \t\n\x0b\f\r"
ADDED = ("n_lines", "n_dropped", "kept_text")


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """A 128-bit hash of each line with at least ``min_chars`` code points, with its row and position.

    Blanks around a line and the case of A-Z do not count.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("_row"), F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
    key = F.translate(F.btrim("_line", F.lit(SPACE)), ascii_uppercase, ascii_lowercase)
    return (lines.where(F.length("_line") >= min_chars).select("doc_id", "_row", "_at", key.alias("_key"))
            .where(F.length("_key") >= min_chars)
            .select("doc_id", "_row", "_at", F.xxhash64("_key").alias("_a"), F.xxhash64(F.lit(1), "_key").alias("_b")))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``; columns of these names are replaced.

    A line that ``min_docs`` documents hold stays in the one with the largest
    ``doc_id`` only.  Null and empty texts are one empty line.  Rows without a
    ``doc_id`` neither count nor lose lines.  Repeated rows count as one
    document and are treated alike.
    """
    keys = line_keys(docs.where("doc_id is not null"), min_chars)
    # Stored first, so that Spark can split the join where one line fills a partition.
    shared = cut_lineage(keys.groupBy("_a", "_b").agg(F.count_distinct("doc_id").alias("_docs"), F.max("doc_id").alias("_keeper"))
                         .where(F.col("_docs") >= min_docs).drop("_docs"))
    dropped = (keys.join(shared, ["_a", "_b"]).where("doc_id <> _keeper")
               .groupBy("doc_id", "_row").agg(F.collect_set("_at").alias("_dropped")))
    columns = [c for c in docs.columns if c not in ADDED]
    text = F.coalesce("text", F.lit(""))
    # The one-row explode keeps Spark from splitting the text again for every line.
    split = F.explode(F.array(F.when(F.col("_dropped").isNotNull(), F.split("text", "\n"))))
    left = (docs.select(*columns, F.xxhash64("text").alias("_row")).join(dropped, ["doc_id", "_row"], "left")
            .select(*columns, "_dropped", split.alias("_lines")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    rebuilt = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return left.select(*columns, (breaks + 1).cast("long").alias("n_lines"),
                       F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long").alias("n_dropped"),
                       F.when(F.col("_dropped").isNull(), text).otherwise(rebuilt).alias("kept_text"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each row of ``documents``, how many it loses, and a digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
