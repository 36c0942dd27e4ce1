"""Quality rules whose cutoffs carry a guarantee, with DataFrame functions only.

Fixed rules reject very short and very repetitive texts.  Beyond them each
language gets cutoffs on shares of symbols, repeated lines and repeated words:
the lowest cutoff for which an exact binomial test shows on labelled texts that
it rejects at most ``risk`` of good texts.  Cutoffs are tested from the highest
down to the first that fails, so only the number of such sequences needs a
correction.  Languages with too few labelled texts for a proof share their cutoffs.
"""

from __future__ import annotations

from math import exp, lgamma, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwise.session import cut_lineage

SHARES = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_words"), "words": ("n_repeat_words", "n_words")}
GRID = 50


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with word, symbol and repetition counts; null texts count as empty.

    Results that later expressions read many times come out of a one-row
    ``explode``, so that no filter above makes Spark compute them again.
    """
    once = lambda x: F.explode(F.array(x))
    text = F.coalesce("text", F.lit(""))
    full = lambda part: F.filter(part, lambda x: x != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(F.translate(x, "\t\x0b\f\r", "    ")) != "")
    first = docs.withColumn("_w", once(full(F.split(text, "[\\x20\\x09-\\x0D]+")))).withColumn("_l", once(lines))
    counted = first.select(
        *docs.columns, F.size("_w").cast("long").alias("n_words"), F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        once(F.transform("_w", lambda w: F.xxhash64(w))).alias("_h"))
    windows = F.when(F.size("_h") >= 3, F.array_sort(F.transform(
        F.slice("_h", 1, F.greatest(F.size("_h") - 2, F.lit(1))),
        lambda h, i: F.struct(F.xxhash64(h, F.get("_h", i + 1), F.get("_h", i + 2)).alias("h"), i.alias("i")))))
    sorted_ = counted.withColumn("_z", once(windows))
    same = lambda x, at: F.coalesce(F.get("_z", at)["h"] == x["h"], F.lit(False))
    starts = sorted_.withColumn("_s", F.array_sort(F.transform(
        F.filter("_z", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])))
    covered = F.aggregate("_s", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return starts.withColumn("n_repeat_words", once(F.coalesce(covered, F.lit(0).cast("long")))).drop("_h", "_z", "_s")


def proves_low_risk(rejected: int, good: int, risk: float, level: float) -> bool:
    """Whether so few rejections among good texts would be unlikely (below ``level``) at the given risk."""
    if good * risk < rejected:
        return False
    terms = (lgamma(good + 1) - lgamma(k + 1) - lgamma(good - k + 1) + k * log(risk) + (good - k) * log(1 - risk) for k in range(rejected + 1))
    return sum(map(exp, terms)) <= level


def share(name: str) -> Column:
    """A share in steps of 1 / GRID, 0 to GRID."""
    part, whole = SHARES[name]
    return F.least(F.floor(GRID * F.col(part) / F.greatest(F.col(whole), F.lit(1))), F.lit(GRID))


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def own_languages(good: dict[str | None, int], risk: float, error: float) -> list[str | None]:
    """Languages that get cutoffs of their own, given the number of good texts of each.

    As many of the largest as leave each of them, and all others together, enough texts for a proof.
    """
    order = sorted(good, key=lambda lang: (-good[lang], lang is None, lang or ""))
    for n in range(len(order) - 1, 0, -1):
        fewest = min(good[order[n - 1]], sum(good[lang] for lang in order[n:]))
        if proves_low_risk(0, fewest, risk, error / (len(SHARES) * (n + 1))):
            return order[:n]
    return []


def group(own: list[str | None]) -> Column:
    """The place of a row's language in ``own``; all other languages come after them."""
    place = F.lit(len(own))
    for i, lang in enumerate(own):
        place = F.when(F.col("lang").eqNullSafe(F.lit(lang)), i).otherwise(place)
    return place


def calibrate(good: DataFrame, risk: float = 0.005, error: float = 0.05) -> tuple[list[str | None], dict[tuple[int, str], int]]:
    """Languages with cutoffs of their own, and the lowest proven cutoff of each ``group`` and share, if there is one."""
    rows = good.select("lang", F.explode(F.array(*(F.struct(F.lit(n).alias("name"), share(n).alias("step")) for n in SHARES))).alias("x"))
    counted = rows.groupBy("lang", "x.name", "x.step").count().collect()
    sizes: dict[str | None, int] = {}
    for r in counted:
        if r.name == "words":
            sizes[r.lang] = sizes.get(r.lang, 0) + r["count"]
    own = own_languages(sizes, risk, error)
    bins: dict[tuple[int, str], dict[int, int]] = {}
    for r in counted:
        steps = bins.setdefault((own.index(r.lang) if r.lang in own else len(own), r.name), {})
        steps[r.step] = steps.get(r.step, 0) + r["count"]
    level, cutoffs = error / (len(SHARES) * (len(own) + 1)), {}
    for key, steps in bins.items():
        total, above = sum(steps.values()), 0
        for step in range(GRID, 0, -1):
            above += steps.get(step, 0)
            if not proves_low_risk(above, total, risk, level):
                break
            cutoffs[key] = step
    return own, cutoffs


def judge_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``apply_rules`` with ``_a`` and ``_b``, which name a row by its id and content.

    The statistics are computed once and stored without the texts, so no text is shuffled.
    """
    row = [F.xxhash64(F.lit(k), "doc_id", "lang", "text").alias(name) for k, name in enumerate(("_a", "_b"))]
    counted = text_statistics(docs.select("doc_id", "lang", "text"))
    judged = cut_lineage(counted.select(*row, *(c for c in counted.columns if c != "text")).withColumn("base_failed", base_failed()))
    good = labels.where("quality = 1").select("doc_id").distinct()
    own, cutoffs = calibrate(judged.where("not base_failed").join(good, "doc_id"))
    bad = F.lit(False)
    for (place, name), step in cutoffs.items():
        bad |= (group(own) == place) & (share(name) >= step)
    return judged.withColumn("kept", ~F.col("base_failed") & ~bad)


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the statistics, ``base_failed`` and ``kept`` of each row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good).  Null and empty texts
    fail the fixed rules.  Repeated rows are judged alike; a null language is a
    language of its own.  Without labelled good texts only the fixed rules apply.
    """
    return judge_texts(docs, labels).drop("_a", "_b")


def good_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    rejected = judge_texts(docs, labels).where("not kept").select("_a", "_b")
    row = {name: F.xxhash64(F.lit(k), "doc_id", "lang", "text") for k, name in enumerate(("_a", "_b"))}
    return docs.withColumns(row).join(rejected, ["_a", "_b"], "left_anti").select(docs.columns)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every row of ``documents``."""
    return apply_rules(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")).drop("lang")
