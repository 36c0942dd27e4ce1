"""Toxicity scores from logistic regression trained by FTRL-proximal.

Features are hashed words, word pairs and pairs that skip a word.  Rates are
kept per coordinate, and L1 sets most weights to zero, so the weights fit one
small broadcast.  Training uses at most ``sample`` labelled texts, taken in the
order of a hash of ``doc_id``; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.llm.hashing import chunks, mix, text_bytes, word_hashes


#: Labelled texts to train on at most.
SAMPLE = 6000


def features(words: np.ndarray, bits: int) -> np.ndarray:
    """Distinct feature numbers of one text; 0 is the constant feature."""
    shift = np.uint64(64 - bits)
    pairs = [mix(words[:-gap] + words[gap:] * np.uint64(2 * gap + 1)) for gap in (1, 2) if len(words) > gap]
    return np.unique(np.concatenate([np.zeros(1, np.uint64), *(x >> shift for x in (words, *pairs))])).astype(np.int64)


def fit(examples: list[tuple[np.ndarray, int]], bits: int, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 8.0, l2: float = 1.0, passes: int = 5) -> np.ndarray:
    """FTRL-proximal weights."""
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(passes):
        for at, label in examples:
            w = weights(z[at], n[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def first_by_hash(rows: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows in the order of a hash of ``doc_id``."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


def training_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the labelled documents that training takes.

    They are chosen by ``doc_id`` alone, so no text goes through a shuffle.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    chosen = first_by_hash(docs.select("doc_id").join(labels, "doc_id"), sample).select("doc_id").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(labels.join(F.broadcast(chosen), "doc_id", "left_semi")), "doc_id")


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE, bits: int = 20) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (score >= 0.3) of every text.

    ``labelled`` holds ``doc_id``, ``text`` and ``toxic``; rows without a label
    are skipped.  Null and empty texts get the score of the constant feature.
    """
    rows = first_by_hash(labelled.where("toxic is not null"), sample)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = word_hashes(*text_bytes(batch.column("text")), fold=True)
            found = [features(words[a:b], bits).astype(np.int32).tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.binary())], ["toxic", "found"])

    examples = [(np.frombuffer(r.found, np.int32), r.toxic) for r in
                rows.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(extract, "toxic int, found binary").collect()]
    shared = docs.sparkSession.sparkContext.broadcast(fit(examples, bits).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            sums = []
            for lo, hi in chunks(offsets):
                words, at = word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], fold=True)
                sums += [float(shared.value[features(words[a:b], bits)].sum()) for a, b in zip(at[:-1], at[1:])]
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.3).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of ``documents``, trained on ``labels`` outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    scores = score_toxicity(docs, training_texts(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
