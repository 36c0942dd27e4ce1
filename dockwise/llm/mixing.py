"""Mixing sources to target weights, with DataFrame functions only.

The words of each source are packed into fixed-length blocks.  Every slot of an
output shard draws its source by weight, which gives multinomial counts per
shard; the k-th slot of a source reads the block at place k of a pseudorandom
permutation of the source's block numbers, which starts again after its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STEP = (1 << 61) - 1  # a prime above any block count, so that multiples of it permute the blocks
WIDE = "decimal(19,0)"
HIGHEST = 3
SHARD = 65536  # slots of an output shard
PLACES = "array<struct<shard: bigint, slot: bigint, pass: bigint, first: bigint, end: bigint>>"


def source_targets(sizes: list[int], weights: list[float], highest: int = HIGHEST) -> list[float]:
    """Shares of the total by weight, none above ``highest`` times its size; the excess is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > highest * sizes[i]}
        for i in full or open_:
            targets[i] = float(highest * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def shuffled(place: Column, blocks: Column, seed: int) -> Column:
    """The block at ``place`` of a pseudorandom permutation of ``blocks`` block numbers; products may exceed a long."""
    return F.pmod(place.cast(WIDE) * F.lit(STEP).cast(WIDE) + F.lit(seed), blocks.cast(WIDE)).cast("long")


def deal_slots(spark: SparkSession, slots: int, cuts: list[float], plan: DataFrame, seed: int) -> DataFrame:
    """The block that each slot reads, and in which pass over the blocks of its source ``_s``.

    A source ends after ``HIGHEST`` passes; slots that draw it later stay empty.
    """
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    picked = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= draw)) if cuts else F.lit(0)
    drawn = spark.range(slots).select(F.floor(F.col("id") / SHARD).alias("shard"), F.col("id").alias("slot"), picked.alias("_s"))
    earlier = Window.partitionBy("_s").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = drawn.groupBy("shard", "_s").count().select("shard", "_s", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    k = F.col("_before") + F.row_number().over(Window.partitionBy("shard", "_s").orderBy("slot")) - 1
    return (drawn.join(before, ["shard", "_s"]).withColumn("_k", k).join(F.broadcast(plan.select("_s", "_blocks")), "_s")
            .where(F.col("_k") < HIGHEST * F.col("_blocks"))
            .select("shard", "slot", "_s", F.floor(F.col("_k") / F.col("_blocks")).alias("pass"),
                    shuffled(F.pmod("_k", "_blocks"), F.col("_blocks"), seed).alias("_block")))


def mix_sources(docs: DataFrame, block: int = 32, buckets: int = 1024, seed: int = 7) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` words of each row, and its ``places``.

    ``places`` lists the slots that read the row: their shard, slot and pass, and
    the words from ``first`` up to ``end``.  Sources by code point, null last,
    weigh 1, 2, 3, repeating.  Texts without words are never taken.  Per-source
    totals go through the driver.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "places")]
    sized = docs.select(*columns, F.size(words).cast("long").alias("size"), F.xxhash64("text").alias("_tie"))
    sized = sized.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(buckets)))
    parts = sized.groupBy("source", "_bucket").agg(F.sum("size").alias("_words"))
    totals = sorted(((r.source, r.n) for r in parts.groupBy("source").agg(F.sum("_words").alias("n")).collect()),
                    key=lambda r: (r[0] is None, r[0] or ""))
    if not totals:
        return sized.select(*columns, "size", F.col("size").alias("source_size"), F.lit(0.0).alias("target"), F.col("size").alias("taken"),
                            F.lit(None).cast(PLACES).alias("places"))
    sizes = [n for _, n in totals]
    targets = source_targets(sizes, [1 + i % 3 for i in range(len(sizes))]) if sum(sizes) else [0.0] * len(sizes)
    slots, reach, cuts = round(sum(sizes) / block), 0.0, []
    for target in targets:
        reach += target / max(sum(targets), 1)
        cuts.append(reach)
    table = [(s, i, n, t, max(1, -(-n // block))) for i, ((s, n), t) in enumerate(zip(totals, targets))]
    plan = docs.sparkSession.createDataFrame(table, "_source string, _s int, source_size long, target double, _blocks long")
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_from"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_base"))
    own = Window.partitionBy("source", "_bucket").orderBy("doc_id", "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (sized.withColumn("_end", F.sum("size").over(own)).withColumn("_row", F.row_number().over(own))
              .join(parts, F.col("source").eqNullSafe(F.col("_from")) & (F.col("_bucket") == F.col("_b")))
              .join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_end", F.col("_end") + F.col("_base")).withColumn("_start", F.col("_end") - F.col("size")))
    blocks = F.sequence(F.floor(F.col("_start") / block), F.floor((F.col("_end") - 1) / block))
    pieces = placed.where("size > 0").select("_s", "_bucket", "_row", "_start", "_end", F.explode(blocks).alias("_block"))
    first, end = F.greatest("_start", F.col("_block") * block) - F.col("_start"), F.least("_end", (F.col("_block") + 1) * block) - F.col("_start")
    read = (pieces.join(deal_slots(docs.sparkSession, slots, cuts[:-1], plan, seed), ["_s", "_block"])
            .withColumn("first", first).withColumn("end", end).groupBy("_s", "_bucket", "_row")
            .agg(F.sum(F.col("end") - F.col("first")).alias("_taken"), F.collect_list(F.struct("shard", "slot", "pass", "first", "end")).alias("places")))
    return placed.join(read, ["_s", "_bucket", "_row"], "left").select(
        *columns, "size", "source_size", "target", F.coalesce("_taken", F.lit(0)).alias("taken"), F.coalesce("places", F.array().cast(PLACES)).alias("places"))


def mixed_texts(docs: DataFrame, block: int = 512) -> DataFrame:
    """``docs`` with the texts that the mix takes, each block as often as slots read it.

    ``block`` words are about as long as a training sequence, so most documents stay
    whole; smaller blocks come nearer to the targets but cut more texts.

    Neighbouring blocks that one pass takes from a row stay one text, with the
    white space between their words; a row gives one row for each such text.
    """
    once = lambda x: F.explode(F.array(x))
    space = "[\\x20\\x09-\\x0D]"
    word = f"{space}*[^\\x20\\x09-\\x0D]+(?:{space}++\\z)?"
    places = F.array_sort(F.transform("places", lambda x: F.struct(x["pass"].alias("pass"), x["first"].alias("first"), x["end"].alias("end"))))
    taken = (mix_sources(docs, block).where("taken > 0").select(*docs.columns, once(places).alias("_p"))
             .select("*", once(F.regexp_extract_all("text", F.lit(word), F.lit(0))).alias("_w")))
    follows = lambda x, y: F.coalesce((x["pass"] == y["pass"]) & (x["end"] == y["first"]), F.lit(False))
    runs = taken.select("*", once(F.filter("_p", lambda x, i: ~follows(F.get("_p", i - 1), x))).alias("_from"),
                        once(F.filter("_p", lambda x, i: ~follows(x, F.get("_p", i + 1)))).alias("_to"))
    text = lambda x, i: F.array_join(F.slice("_w", (x["first"] + 1).cast("int"), (F.get("_to", i)["end"] - x["first"]).cast("int")), "")
    texts = runs.select(*(c for c in docs.columns if c != "text"), F.explode(F.transform("_from", text)).alias("text"))
    return texts.select(docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).drop("text", "source", "places")
