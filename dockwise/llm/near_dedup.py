"""Near-duplicate groups by b-bit MinHash.

Each distinct shingle set gets 84 minima in 28 bands; sets that share a band
are candidates.  The two low bits of the minima, packed into three longs, give
a collision-corrected estimate by bit counts that drops clear misses, and full
sets confirm the rest.  A pair at similarity 0.75 misses all bands with a
chance of 2 in 10 million.

Members of a band are first compared with its smallest one.  Where a band still
spans several groups, each two groups are joined by their closest members, and
what is left apart after that is compared in full.  Parity sketches keep these
steps small: two sketches never differ in more places than the sets do, so a
pair whose sketches differ too much is ruled out without a look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from dockwise.llm.hashing import BASE, chunks, mix, text_bytes, window_hashes, word_hashes
from dockwise.session import cut_lineage

BANDS, ROWS = 28, 3
SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
#: Equal low-bit pairs out of 84: 68 are expected at similarity 0.75; 50 lie five deviations below.
LEAST_EQUAL = 50
#: Longs of a parity sketch: bit h tells whether an odd number of shingles hash to h.
PARITY = 16
#: Members of a band that one task compares with the others.
SLICE = 1000


def shingles(column: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text."""
    data, offsets = text_bytes(column)
    for lo, hi in chunks(offsets):
        hashes, at = word_hashes(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], fold=True)
        every = window_hashes(hashes, words)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(every[a:b - words + 1] if b - a >= words else window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for found in shingles(batch.column("text")):
            if not len(found):
                rows.append((0, None, None, None, None))
                continue
            least = np.array([(found * s).min() for s in SEEDS])
            bands = mix(least.reshape(BANDS, ROWS) * SEEDS[:ROWS]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            low = (mix(least) & np.uint64(3)).reshape(ROWS, BANDS) << np.arange(0, 2 * BANDS, 2, dtype=np.uint64)
            spread = mix(found)
            odd = np.packbits(np.bincount((spread >> np.uint64(54)).astype(np.int64), minlength=64 * PARITY) & 1).view(np.int64)
            rows.append((len(found), int(spread.sum(dtype=np.uint64).view(np.int64)), mix(bands).view(np.int64).tolist(),
                         low.sum(1).astype(np.int64).tolist(), odd.tolist()))
        longs = pa.list_(pa.int64())
        kinds = (pa.int64(), pa.int64(), longs, longs, longs)
        yield pa.record_batch([batch.column("doc_id"), *map(pa.array, list(zip(*rows)) or [()] * 5, kinds)],
                              ["doc_id", "n_shingles", "same", "bands", "bits", "odd"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for a, b in zip(shingles(batch.column("text_a")), shingles(batch.column("text_b"))):
            both = len(np.intersect1d(a, b, assume_unique=True))
            either = len(a) + len(b) - both
            rows.append(100 * both >= 75 * either)
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(rows, pa.bool_())], ["a", "b", "linked"])


def marked(rows: DataFrame, end: str, *keys: str) -> DataFrame:
    """``rows`` with all columns but ``keys`` named for one end of a pair."""
    return rows.select(*keys, *(F.col(c).alias(f"{c}_{end}") for c in rows.columns if c not in keys))


def differing(name: str, i: int) -> Column:
    return F.col(f"{name}{i}_a").bitwiseXOR(F.col(f"{name}{i}_b"))


def equal_minima() -> Column:
    """How many packed two-bit values of a pair agree."""
    pairs = (differing("bits", i) for i in range(ROWS))
    return F.lit(BANDS * ROWS) - sum((F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(0x5555555555555555))) for x in pairs), F.lit(0))


def odd_places() -> Column:
    """In how many places the parity sketches of a pair differ."""
    return sum((F.bit_count(differing("odd", i)) for i in range(PARITY)), F.lit(0))


def possible(pairs: DataFrame) -> DataFrame:
    """Pairs that their sketches do not rule out."""
    return pairs.where(equal_minima() >= LEAST_EQUAL).where(odd_places() * 7 <= F.col("n_shingles_a") + F.col("n_shingles_b"))


def components(links: DataFrame) -> DataFrame:
    """``id`` of every end of a link and ``group``, the smallest id that links reach; runs until nothing changes."""
    both = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    groups = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("group")))
    while True:
        near = both.join(groups, both.b == groups.id).groupBy("a").agg(F.min("group").alias("near"))
        step = groups.join(near, groups.id == near.a).select("id", F.least("group", "near").alias("next"), "group")
        root = step.select(F.col("id").alias("next"), F.col("next").alias("root"))
        new = cut_lineage(step.join(root, "next").select("id", F.least("next", "root").alias("group"), F.col("group").alias("old")))
        groups = new.select("id", "group")
        if new.where("group <> old").isEmpty():
            return groups


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``group``) after links between ids have joined some of them."""
    if links.isEmpty():
        return groups
    name = lambda end: groups.select(F.col("id").alias(end), F.col("group").alias(f"group_{end}"))
    between = links.join(name("a"), "a").join(name("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    new = components(between).select(F.col("id").alias("group"), F.col("group").alias("now"))
    return cut_lineage(groups.join(new, "group", "left").select("id", F.coalesce("now", "group").alias("group")))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of each row.

    Texts without words link to nothing.  Rows with a null ``doc_id`` form no
    group and are kept.  Rows that share a ``doc_id`` are one document, linked
    by any of its texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(docs.mapInArrow(_sign, "doc_id long, n_shingles long, same long, bands array<long>, bits array<long>, odd array<long>"))
    sets = cut_lineage(signed.where("same is not null and doc_id is not null").groupBy("same")
                       .agg(F.min_by(F.struct("doc_id", "n_shingles", "bands", "bits", "odd"), "doc_id").alias("x"))
                       .select("same", F.col("x.doc_id").alias("id"), "x.bands", "x.n_shingles", "x.bits", "x.odd"))
    groups = sets.select("id", F.col("id").alias("group")).distinct()
    sketches = sets.select("id", "n_shingles", *(F.col("bits")[i].alias(f"bits{i}") for i in range(ROWS)), *(F.col("odd")[i].alias(f"odd{i}") for i in range(PARITY)))
    bands = sets.select("id", F.explode("bands").alias("band"))
    first = bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    bands = cut_lineage(bands.join(first, "band"))
    # Partitioned by id once, so that no comparison shuffles the texts again.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id is not null").repartition(parts, "doc_id").persist(StorageLevel.DISK_ONLY)

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs of ids whose full sets are near each other."""
        first = pairs.join(texts, F.col("a") == texts.doc_id).select("a", "b", F.col("text").alias("text_a"))
        both = first.join(texts, F.col("b") == texts.doc_id).select("a", "b", "text_a", F.col("text").alias("text_b"))
        return cut_lineage(both.mapInArrow(_confirm, "a long, b long, linked boolean").where("linked").select("a", "b"))

    def across(groups: DataFrame) -> DataFrame:
        """Possible pairs of a band whose members are in different groups; large bands are compared in slices."""
        split = bands.select("band", "id").join(groups, "id")
        open_ = (split.groupBy("band").agg(F.min("group").alias("lo"), F.max("group").alias("hi"), F.count("*").alias("n"))
                 .where("lo < hi").select("band", F.ceil(F.col("n") / SLICE).alias("slices")))
        left = split.join(open_, "band").join(sketches, "id")
        a = left.withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
        b = left.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        return possible(marked(a, "a", "band", "slice").join(marked(b, "b", "band", "slice"), ["band", "slice"]).where("group_a < group_b"))

    centred = bands.where("id <> first").select("first", "id").distinct()
    centred = centred.join(marked(sketches, "b"), F.col("id") == F.col("id_b")).join(marked(sketches, "a"), F.col("first") == F.col("id_a"))
    ends = F.col("id_a").alias("a"), F.col("id_b").alias("b")
    groups = joined(groups, linked(possible(centred).select(*ends)))
    closest = across(groups).groupBy("group_a", "group_b").agg(F.min_by(F.struct(*ends), odd_places()).alias("x"))
    groups = joined(groups, linked(closest.select("x.a", "x.b")))
    groups = joined(groups, linked(across(groups).select(*ends).distinct()))
    texts.unpersist()
    return (signed.join(sets.select("same", "id"), "same", "left").join(groups, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("group", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
