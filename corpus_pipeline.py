"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept; its result is written
as Parquet in the session's shared folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.mixing import mixed_texts
from dockwise.llm.near_dedup import near_duplicates
from dockwise.llm.packing import pack_documents
from dockwise.llm.quality_rules import good_texts
from dockwise.llm.suffix_dedup import remove_repeated_passages
from dockwise.session import new_run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_texts(docs.select(COLUMNS), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, once even if its row is repeated."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti")
    rest = [c for c in COLUMNS if c not in ("doc_id", "text")]
    return left.groupBy("doc_id", "text").agg(F.min(F.struct(rest)).alias("rest")).select("doc_id", "text", "rest.*").select(COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier documents; those left empty go."""
    left = remove_repeated_passages(docs, carry=("lang", "source")).withColumn("text", F.col("kept_text"))
    return left.where("trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passages that a mix of the sources near their target weights takes, repeated ones as often."""
    return mixed_texts(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all pieces in sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
