"""Removal of long byte passages that already occur earlier in the corpus.

Suffixes that may repeat go through a logarithmic family of suffix arrays (see
``repeats``): each batch is sorted alphabetically, scanned against the arrays so
far for matches of ``length`` bytes, and merged with arrays of like size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dockwise.llm import repeats
from dockwise.llm.hashing import text_bytes

GRAM = 32


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        rows = []
        for r, found in enumerate(batch.column("ranges").to_pylist()):
            text = data[offsets[r]:offsets[r + 1]]
            kept, removed, spans = text.tobytes(), 0, 0
            if found:
                lo, hi = repeats.union_of(*(np.array([x[c] for x in found]) for c in ("lo", "hi")))
                edges = np.r_[0, np.c_[lo, hi].ravel(), len(text)]
                kept = b"".join(text[a:b].tobytes() for a, b in edges.reshape(-1, 2))
                removed, spans = int((hi - lo).sum()), len(lo)
            rows.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))), *batch.columns[3:]],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", *batch.schema.names[3:]])


def remove_repeated_passages(docs: DataFrame, length: int = 100, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the bytes of ``length``-byte strings that start earlier.

    Earlier means a smaller ``doc_id`` or an earlier place in the same document.
    Null and empty texts stay empty; a repeated row gets the same result as its
    twin.  ``kept_text`` drops characters that a removal cut in half.
    ``carry`` names columns of ``docs`` to return as they are.
    """
    repeated = repeats.repeated_grams(docs, repeats.read_bytes, length, GRAM)
    found = repeats.anchors(docs, repeats.read_bytes, length, GRAM, within=True, keep=repeated)
    return repeats.with_ranges(docs, found, repeats.read_plain, length, True, *carry, bytewise=True).mapInArrow(_cut, ", ".join([
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string",
        *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)]))


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What passage removal does to each row of ``documents``."""
    return remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet")).drop("kept_text")
