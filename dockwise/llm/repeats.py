"""Exact search for long passages that also start earlier in a corpus.

A passage is a window of ``length`` consecutive symbols (bytes or words) of one
document.  Comparing every window of a corpus would shuffle each symbol many
times, so windows are reached through anchors: the gram with the smallest hash
inside a window.  Equal windows have equal anchors, and neighbouring windows
mostly share theirs, which leaves a few anchors per hundred symbols.

1. ``anchors``: one row per anchor with the window starts that it stands for.
   Anchors with the same text around them form a class.  Only the first of a
   class can hold windows that are new; the others are covered as a whole.
2. ``open_anchors``: finds the first of each class over all documents, and keeps
   those whose gram also occurs in another class.
3. ``with_ranges``: compares the windows of what is left.

All steps look up their stream in a logarithmic family of sorted suffix arrays
(``SuffixLevels``).  Partitions are sorted by gram and only the arrays of the
current gram are kept: memory follows the distinct suffixes of one gram, never the
size of a partition or of a group of copies.  Copies in one batch shrink before a shuffle.

Rows are known by ``doc_id`` and a hash of their text, so a repeated row is the
same document and gets the same result.  A null ``doc_id`` sorts last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwise.llm.hashing import (
    BYTE_VALUES,
    CHUNK,
    chunks,
    run_hashes,
    text_bytes,
    window_hashes,
    word_hashes,
)

LAST_ID = (1 << 63) - 1
#: [lo, hi) are window starts, or covered symbols where ``whole`` is 0.
ANCHOR = "key long, whole long, id long, tag int, lo long, hi long"
POSITION_BITS = np.uint64((1 << 31) - 1)

#: Reads a text column as symbol values and row offsets.
Reader = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def read_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[data], offsets


def read_plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return data, offsets


def read_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(data, offsets)


def keyed(docs: DataFrame, *carry: str) -> DataFrame:
    """``doc_id``, ``text`` and ``carry`` with the join key of a document: ``id`` and ``tag``."""
    return docs.select("doc_id", "text", *carry, F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.hash("text").alias("tag"))


def find_anchors(values: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Anchors of all windows inside rows: gram hash, row, first window start in the row, windows."""
    reach = length - gram + 1
    if len(values) < length:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    grams = window_hashes(values, gram)
    least = (grams & ~POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while size * 2 <= reach:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < reach:
        least = np.minimum(least[:size - reach], least[reach - size:])
    fits = np.maximum(np.diff(offsets) - length + 1, 0)
    row = np.repeat(np.arange(len(fits)), fits)
    start = np.arange(len(row)) - np.repeat(np.cumsum(fits) - fits, fits)
    at = (least[start + offsets[row]] & POSITION_BITS).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.zeros(0, np.int64)
    return grams[at[first]], row[first], start[first], np.diff(np.r_[first, len(at)])


def anchor_columns(batch: pa.RecordBatch, read: Reader, length: int, gram: int) -> Iterator[list[np.ndarray]]:
    """``ANCHOR`` columns of a batch of keyed documents, in text order."""
    data, offsets = text_bytes(batch.column("text"))
    ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag"))
    for lo, hi in chunks(offsets):
        for first, values, rows in parts(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], read, length):
            key, row, start, count = find_anchors(values, rows, length, gram)
            at = rows[row] + start
            whole = run_hashes(values, at, at + count + length - 1) | np.uint64(1)
            start += first
            yield [key.view(np.int64), whole.view(np.int64), ids[lo:hi][row], tags[lo:hi][row], start, start + count]


def parts(data: np.ndarray, offsets: np.ndarray, read: Reader, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Symbols and row offsets of some texts; a single long text comes in parts that share no window.

    Each part starts with the place of its first symbol in the text.
    """
    if read is read_bytes and len(offsets) == 2 and len(data) > CHUNK:
        for first in range(0, len(data) - length + 1, CHUNK):
            part = data[first:first + CHUNK + length - 1]
            yield first, *read(part, np.array([0, len(part)]))
    else:
        yield 0, *read(data, offsets)


def anchors(docs: DataFrame, read: Reader, length: int, gram: int, within: bool,
            keep: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Anchors and ranges already known as covered, see ``ANCHOR``.

    ``keep`` drops anchors by gram hash before they leave the task.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(anchor_columns(batch, read, length, gram))
            if not parts:
                continue
            columns = [np.concatenate(c) for c in zip(*parts)]
            if keep is not None:
                known = keep(columns[0].view(np.uint64))
                columns = [c[known] for c in columns]
            _, whole, ids, tags, lo, hi = columns
            earlier, twin = compare(SuffixLevels(), whole, ids, tags, lo, within)
            left = ~(earlier | twin)
            done = np.flatnonzero(earlier)
            lo, hi, ids, tags = lo[done], hi[done], ids[done], tags[done]
            new = np.ones(len(done), bool)  # neighbouring anchors of one text give one range
            new[1:] = (np.diff(done) > 1) | (lo[1:] != hi[:-1]) | (ids[1:] != ids[:-1]) | (tags[1:] != tags[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(done))[:len(first)] - 1
            ranges = [lo[first] + 7919 * ids[first], np.zeros(len(first), np.int64), ids[first], tags[first], lo[first], hi[last] + length - 1]
            yield batch_of([np.concatenate([c[left], r]) for c, r in zip(columns, ranges)], ANCHOR)

    return keyed(docs).select("id", "tag", "text").mapInArrow(task, ANCHOR)


#: A gram's place is the top of its mixed hash, and its group the top of its place.
GROUP_BITS, PLACE_BITS = 8, 28


def mixed(keys: np.ndarray) -> np.ndarray:
    """Gram hashes spread evenly: anchors are the least grams of their windows, so most hashes are small."""
    return keys * np.uint64(0x9E3779B97F4A7C15)


def _count_grams(read: Reader, length: int, gram: int):
    """Task: the grams of all anchors as sorted 32-bit numbers, one row a group, each at most twice."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [columns[0].view(np.uint64) for columns in anchor_columns(batch, read, length, gram)]
            if not found:
                continue
            values, count = np.unique(mixed(np.concatenate(found)) >> np.uint64(32 - GROUP_BITS), return_counts=True)
            values = np.repeat(values, np.minimum(count, 2))
            ends = np.searchsorted(values, np.arange((1 << GROUP_BITS) + 1, dtype=np.uint64) << np.uint64(32))
            cells = values.astype(np.uint32)
            yield pa.record_batch([pa.array(range(1 << GROUP_BITS), pa.int32()),
                                   pa.array([cells[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())], ["part", "cells"])
    return task


def _mark_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: for each group, one bit a place, set where a gram occurs twice."""
    groups: dict[int, list[bytes]] = {}
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
            groups.setdefault(part, []).append(cells)
    for part, cells in groups.items():
        values = np.sort(np.frombuffer(b"".join(cells), np.uint32))
        places = np.zeros(1 << (PLACE_BITS - GROUP_BITS), bool)
        places[values[1:][values[1:] == values[:-1]] >> np.uint32(32 - PLACE_BITS + GROUP_BITS)] = True
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(places).tobytes()], pa.binary())], ["part", "cells"])


def repeated_grams(docs: DataFrame, read: Reader, length: int, gram: int) -> Callable[[np.ndarray], np.ndarray]:
    """A filter for ``anchors``: true for each gram that several anchors have, and for few others.

    Most anchors occur once and can't repeat anything; dropped early, they are never
    shuffled.  The filter has a fixed size: a corpus that fills it drops fewer.
    """
    marked = (keyed(docs).select("id", "tag", "text").mapInArrow(_count_grams(read, length, gram), "part int, cells binary")
              .repartition("part").mapInArrow(_mark_repeated, "part int, cells binary"))
    bits = np.zeros((1 << GROUP_BITS, 1 << (PLACE_BITS - GROUP_BITS - 3)), np.uint8)
    for row in marked.toLocalIterator():
        bits[row.part] = np.frombuffer(row.cells, np.uint8)
    sent = docs.sparkSession.sparkContext.broadcast(bits.ravel())

    def repeated(keys: np.ndarray) -> np.ndarray:
        place = mixed(keys) >> np.uint64(64 - PLACE_BITS)
        return (sent.value[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 != 0

    return repeated


def batch_of(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], [c.split()[0] for c in schema.split(", ")])


class SuffixLevels:
    """Sorted arrays of distinct suffixes, or their fingerprints, whose sizes double from level to level.

    A new batch becomes a level of its own; levels of like size are merged, so
    each entry is copied a logarithmic number of times and a search visits a
    logarithmic number of arrays.
    """

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []

    def matches(self, keys: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For each level its arrays, the positions in sorted ``keys`` that it holds, and where it has them."""
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[0], keys), len(level[0]) - 1)
            hit = np.flatnonzero(level[0][at] == keys)
            if len(hit):
                yield level, hit, at[hit]

    def add(self, *columns: np.ndarray) -> None:
        """Add entries with new keys, sorted by the key in the first column."""
        new = list(columns)
        while self.levels and len(self.levels[-1][0]) < 2 * len(new[0]):
            new = [np.concatenate(pair) for pair in zip(self.levels.pop(), new)]
            order = np.argsort(new[0], kind="stable")
            new = [column[order] for column in new]
        if len(new[0]):
            self.levels.append(new)


def compare(index: SuffixLevels, keys: np.ndarray, ids: np.ndarray, tags: np.ndarray, starts: np.ndarray,
            within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal key that starts earlier, and which repeat an entry of the same place.

    Looks at these entries and those in ``index``, and adds new keys to it.
    """
    order = np.lexsort((starts, ids, keys))
    key, own = keys[order], (ids[order], tags[order], starts[order])
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    head, group = np.flatnonzero(new), np.cumsum(new) - 1
    first, fresh = [c[head] for c in own], np.ones(len(head), bool)
    for level, hit, at in index.matches(key[head]):
        fresh[hit] = False
        for column, known in zip(first, level[1:]):
            column[hit] = known[at]
    index.add(key[head][fresh], *(c[fresh] for c in first))
    first_id, first_tag, first_start = (c[group] for c in first)
    earlier, twin = np.empty(len(key), bool), np.empty(len(key), bool)
    same = first_id == own[0]
    earlier[order] = (first_id < own[0]) | (same & (first_start < own[2]) if within else False)
    twin[order] = same & (first_start == own[2]) & (first_tag == own[1]) & ~(new & fresh[group])
    return earlier, twin


def key_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Batches sorted by ``key``, cut before their last key, and whether the part starts a new key.

    Only the last key can go on in the next batch, so a part that starts a new key
    needs nothing of the parts before it.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        cut = int(np.searchsorted(key, key[-1]))
        if cut:
            yield batch.slice(0, cut), False
        yield batch.slice(cut), cut > 0 or key[-1] != last
        last = key[-1]


OPEN = "key long, id long, tag int, lo long, hi long"


def _open(length: int, within: bool):
    """Task: the anchors of one gram after another, earliest first; covered ranges leave with key 0."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, grams = SuffixLevels(), SuffixLevels()
        for batch, new_key in key_runs(batches):
            if new_key:
                classes, grams = SuffixLevels(), SuffixLevels()
            key, whole, ids, tags, lo, hi = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            done = whole == 0
            out = [[np.zeros(done.sum(), np.int64), ids[done], tags[done], lo[done], hi[done]]]
            key, whole, ids, tags, lo, hi = (c[~done] for c in (key, whole, ids, tags, lo, hi))
            earlier, twin = compare(classes, whole, ids, tags, lo, within)
            out.append([np.zeros(earlier.sum(), np.int64), ids[earlier], tags[earlier], lo[earlier], hi[earlier] + length - 1])
            left = np.flatnonzero(~(earlier | twin))
            left = left[np.argsort(key[left], kind="stable")]
            columns = [c[left] for c in (key, ids, tags, lo, hi)]
            new = np.ones(len(left), bool)
            new[1:] = columns[0][1:] != columns[0][:-1]
            head = np.flatnonzero(new)
            copies = np.diff(np.append(head, len(left)))
            told, fresh = copies > 1, np.ones(len(head), bool)
            for level, hit, at in grams.matches(columns[0][head]):
                told[hit], fresh[hit] = True, False
                late = at[~level[5][at]]
                level[5][late] = True
                out.append([c[late] for c in level[:5]])
            out.append([c[np.repeat(told, copies)] for c in columns])
            grams.add(*(c[head[fresh]] for c in columns), told[fresh])
            yield batch_of([np.concatenate(c) for c in zip(*out)], OPEN)
    return task


def open_anchors(found: DataFrame, length: int, within: bool) -> DataFrame:
    """Anchors whose windows must be compared, and covered ranges under key 0."""
    return found.repartition("key").sortWithinPartitions("key", "id", "lo").mapInArrow(_open(length, within), OPEN)


WINDOWS = "key long, id long, tag int, lo long, hi long, windows binary"


def window_fingerprints(values: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """Windows as 64-bit hashes: what to store, bytes a window start, bytes after the last start."""
    return window_hashes(values, length).tobytes(), 8, 0


def window_text(values: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """Windows as the text under them, see ``window_fingerprints``."""
    return values.tobytes(), 1, length - 1


def read_fingerprints(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all windows in a stored column, and the number of windows a row."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64), np.diff(_binary_offsets(column)) // 8


def read_suffixes(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``length`` bytes of each suffix, which sort alphabetically, and their number a row."""
    sizes = np.diff(_binary_offsets(column))
    count = np.maximum(sizes - length + 1, 0)
    if not count.any():
        return np.zeros(0, f"S{length}"), count
    text = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    at = np.repeat(np.cumsum(sizes) - sizes - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.lib.stride_tricks.sliding_window_view(text, length)[at].view(f"S{length}").ravel(), count


def _windows(read: Reader, length: int, store: Callable[[np.ndarray, int], tuple[bytes, int, int]]):
    """Task: the windows of each open anchor; covered ranges of a document are merged and have none."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, tags = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag"))
            hits = batch.column("hits")
            ends = hits.offsets.to_numpy().astype(np.int64)
            fields = [hits.values.field(c).to_numpy() for c in ("key", "lo", "hi")]
            for a, b in chunks(offsets):
                values, rows = read(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                key, lo, hi = (f[ends[a]:ends[b]] for f in fields)
                row = np.repeat(np.arange(b - a), np.diff(ends[a:b + 1]))
                done = np.flatnonzero(key == 0)
                done = done[np.lexsort((lo[done], row[done]))]
                base = rows[row[done]] + row[done]  # keeps the ranges of neighbouring texts apart
                over_lo, over_hi = union_of(lo[done] + base, hi[done] + base)
                over = np.searchsorted(rows + np.arange(len(rows)), over_lo, "right") - 1
                shift = rows[over] + over
                key, lo, hi, row = (c[key != 0] for c in (key, lo, hi, row))
                stored, width, tail = store(values, length)
                at = rows[row]
                texts = [stored[width * x:width * y + tail] for x, y in zip((at + lo).tolist(), (at + hi).tolist())]
                yield pa.record_batch([
                    *(pa.array(np.concatenate(c)) for c in (
                        (key, over_lo), (ids[a:b][row], ids[a:b][over]), (tags[a:b][row], tags[a:b][over]), (lo, over_lo - shift), (hi, over_hi - shift))),
                    pa.array(texts + [b""] * len(over), pa.binary())], [c.split()[0] for c in WINDOWS.split(", ")])
    return task


def _ranges(length: int, within: bool, load: Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]):
    """Task: the window rows of one gram after another, earliest first, against the gram's windows so far."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SuffixLevels()
        for batch, new_key in key_runs(batches):
            if new_key:
                index = SuffixLevels()
            ids, tags, los, his = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "tag", "lo", "hi"))
            keys, count = load(batch.column("windows"), length)
            row = np.repeat(np.arange(len(ids)), count)
            start = los[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            earlier, _ = compare(index, keys, ids[row], tags[row], start, within)
            edge = np.ones(len(row), bool)
            edge[1:] = (earlier[1:] != earlier[:-1]) | (row[1:] != row[:-1])
            lo = np.flatnonzero(edge)
            hi = np.append(lo[1:], len(row))[:len(lo)] - 1
            lo, hi = lo[earlier[lo]], hi[earlier[lo]]
            done = count == 0
            yield batch_of([np.concatenate(c) for c in (
                (ids[row[lo]], ids[done]), (tags[row[lo]], tags[done]), (start[lo], los[done]), (start[hi] + length, his[done]))], RANGES)
    return task


RANGES = "id long, tag int, lo long, hi long"


def _binary_offsets(column: pa.Array) -> np.ndarray:
    wide = pa.types.is_large_binary(column.type)
    return np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def with_ranges(docs: DataFrame, found: DataFrame, read: Reader, length: int, within: bool, *carry: str,
                bytewise: bool = False) -> DataFrame:
    """Each document with the ranges [lo, hi) of symbols under windows that start earlier; null where there are none.

    ``within``: an earlier start in the same document counts as well.
    ``bytewise``: compare the text of windows, not hashes; ``read`` gives bytes.  Both
    joins read the same columns of ``docs``, so Spark shuffles the texts once.
    """
    texts = keyed(docs, *carry)
    hits = (open_anchors(found, length, within).groupBy("id", "tag")
            .agg(F.collect_list(F.struct("key", "lo", "hi")).alias("hits")))
    store, load = (window_text, read_suffixes) if bytewise else (window_fingerprints, read_fingerprints)
    windows = texts.join(hits, ["id", "tag"]).mapInArrow(_windows(read, length, store), WINDOWS)
    ranges = windows.repartition("key").sortWithinPartitions("key", "id", "lo").mapInArrow(_ranges(length, within, load), RANGES)
    ranges = ranges.groupBy("id", "tag").agg(F.sort_array(F.collect_list(F.struct("lo", "hi"))).alias("ranges"))
    return keyed(docs, *carry).join(ranges, ["id", "tag"], "left").select("doc_id", "text", "ranges", *carry)


def union_of(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint, separated ranges that cover the same symbols; ``lo`` is sorted."""
    if not len(lo):
        return lo, hi
    reach = np.maximum.accumulate(hi)
    new = np.flatnonzero(np.r_[True, lo[1:] > reach[:-1]])
    return lo[new], reach[np.r_[new[1:] - 1, len(lo) - 1]]
