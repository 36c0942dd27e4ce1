"""Removal of 50-word passages of earlier documents, behind a count-min sketch.

Every task counts the anchors of its windows in a sketch; the merged sketch can
only overestimate, so anchors estimated to occur once are dropped without loss
and the rest is grouped exactly.  The sketch has a fixed size: on a corpus that
fills it, fewer anchors are dropped and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import repeats

GRAM = 12
BLOCKS = 64


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist()):
            cells = np.frombuffer(cells, np.uint8)
            total[block] = np.minimum(total[block] + cells, 2) if block in total else cells
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["block", "cells"])


def count_sketch(docs: DataFrame, length: int, bits: int) -> np.ndarray:
    """Two rows of 2**bits counters that stop at 2, merged over the anchors of all tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(2 << bits, np.uint8)
        for batch in batches:
            for key, *_ in repeats.anchor_columns(batch, repeats.read_words, length, GRAM):
                for at in places(key.view(np.uint64), bits):
                    at, n = np.unique(at, return_counts=True)
                    cells[at] = np.minimum(cells[at] + np.minimum(n, 2), 2)
        parts = cells.reshape(BLOCKS, -1)
        yield pa.record_batch([pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"])

    merged = (repeats.keyed(docs).select("id", "tag", "text").mapInArrow(count, "block int, cells binary").repartition("block")
              .mapInArrow(_merge, "block int, cells binary"))
    out = np.zeros((BLOCKS, (2 << bits) // BLOCKS), np.uint8)
    for row in merged.toLocalIterator():
        out[row.block] = np.frombuffer(row.cells, np.uint8)
    return out.ravel()


def places(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each key in either row of the sketch."""
    low = key & np.uint64((1 << bits) - 1)
    return low.astype(np.int64), (key >> np.uint64(64 - bits)).astype(np.int64) + (1 << bits)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            words, removed = (text or "").encode().split(), 0
            total = len(words)
            if found:
                lo, hi = repeats.union_of(*(np.array([x[c] for x in found]) for c in ("lo", "hi")))
                removed = int((hi - lo).sum())
                for a, b in zip(lo[::-1].tolist(), hi[::-1].tolist()):
                    del words[a:b]
            rows.append((total, removed, hashlib.sha256(b" ".join(words)).hexdigest()))
        columns = list(zip(*rows)) or [()] * 3
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string())))],
                              ["doc_id", "n_words", "n_removed", "kept_sha256"])


def remove_shared_windows(docs: DataFrame, length: int = 50, bits: int = 23) -> DataFrame:
    """Each document without the words of ``length``-word windows found in a smaller ``doc_id``.

    Null and empty texts have no words; a repeated row gets its twin's result.
    """
    sketch = docs.sparkSession.sparkContext.broadcast(count_sketch(docs, length, bits))

    def repeated(key: np.ndarray) -> np.ndarray:
        a, b = places(key, bits)
        return (sketch.value[a] > 1) & (sketch.value[b] > 1)

    found = repeats.anchors(docs, repeats.read_words, length, GRAM, within=False, keep=repeated)
    return repeats.with_ranges(docs, found, repeats.read_words, length, False).mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def sketch_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What shared-window removal does to each row of ``documents``."""
    return remove_shared_windows(spark.read.parquet(f"{root}/documents.parquet"))
