"""Packing of token sequences by minimum bin slack.

A bitset subset-sum over the available lengths finds the fullest combination,
which is removed as often as the stock allows.  Only the histogram of lengths
(one entry per length) is packed centrally; pieces take their place by rank.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockwise.session import cut_lineage

#: Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that hold this mark get its id, as the tokenizer reads it.
SPECIAL = {"<|endoftext|>": 50256}
END = np.uint32(2).tobytes()
CACHE = 200_000


def encoder(ranks_path: str):
    """text -> little-endian ids; a space before a visible character always starts a new token."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    bpe = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
    known: dict[str, bytes] = {}

    def ids(part: str) -> bytes:
        return np.array(bpe.encode_ordinary(part), np.uint32).tobytes()

    def encode(text: str) -> bytes:
        if any(mark in text for mark in SPECIAL):
            return np.array(bpe.encode(text, allowed_special="all"), np.uint32).tobytes()
        words = text.split(" ")
        if any(not w or w[0].isspace() for w in words):
            return ids(text)
        if len(known) > CACHE:
            known.clear()
        out = [ids(words[0])]
        for w in words[1:]:
            found = known.get(w)
            if found is None:
                found = known[w] = ids(" " + w)
            out.append(found)
        return b"".join(out)
    return encode


def fullest(stock: dict[int, int], room: int) -> dict[int, int]:
    """The combination of stocked lengths, the longest included, that leaves least room."""
    longest = max(stock)
    reach, steps, mask = 1, [], (1 << (room - longest + 1)) - 1
    for length in sorted(stock, reverse=True):
        left, n = min(stock[length] - (length == longest), (room - longest) // length), 1
        while left > 0:
            n = min(n, left)
            steps.append((length, n, reach))
            reach |= (reach << (length * n)) & mask
            left, n = left - n, n * 2
        if reach >> (room - longest):
            break
    total, used = reach.bit_length() - 1, {longest: 1}
    for length, n, before in reversed(steps):
        if not before >> total & 1:
            total -= length * n
            used[length] = used.get(length, 0) + n
    return used


def pack(stock: dict[int, int], room: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): ranks from there on fill one sequence each."""
    stock, taken, sequence, rows = dict(stock), {}, 0, []
    while stock:
        used = fullest(stock, room)
        times, offset = min(stock[x] // n for x, n in used.items()), 0
        for length, n in used.items():
            for _ in range(n):
                rows.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + times
                offset += length
            stock[length] -= n * times
            if not stock[length]:
                del stock[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, ranks_path: str, room: int = 1024) -> DataFrame:
    """One row per piece of a document with its sequence and offset.

    Null and empty texts are the end token alone.  Only documents longer than
    ``room`` are cut; their first piece may be shorter.  Repeated rows are packed
    as often as they occur.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, ranks = encoder(ranks_path), TaskContext.get().partitionId(), [0] * (room + 1)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + END
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = min(room, n) if piece else (n - 1) % room + 1
                    rows.append((doc, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), part, ranks[length]))
                    ranks[length] += 1
                    start, piece = start + length, piece + 1
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, kinds)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part long, rank long"))
    counts = pieces.groupBy("part", "length").count()
    earlier = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = pieces.join(counts.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("before")), ["part", "length"])
    stock = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = pack(stock, room)
    shared = docs.sparkSession.sparkContext.broadcast((plan, plan[:, 0] << 44 | plan[:, 1]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, keys = shared.value
        for batch in batches:
            length, rank, before = (batch.column(c).to_numpy() for c in ("length", "rank", "before"))
            rank = rank + before
            row = plan[np.searchsorted(keys, length << 44 | rank, "right") - 1]
            yield pa.record_batch([*batch.columns[:5], pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                  [*batch.schema.names[:5], "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "rank", "before"]
    return ranked.select(columns).mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Places of all ``documents`` in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
