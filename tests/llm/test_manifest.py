"""The manifest's tree against a plain one, and its witnesses against changed rows.  All rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dockwise.llm.manifest import FIELDS, build_manifest, check_witnesses, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_root(level):
    while len(level) > 1:
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0]


@pytest.mark.parametrize("sizes", [(1,), (2, 3), (37, 8, 1), (65, 64, 5, 4)])
def test_tree_matches_a_plain_one(spark, sizes):
    langs = [None, "", "de", "é"]
    rows = [(i * 10 + g, "s", langs[g], i, f"text {i}") for g, n in enumerate(sizes) for i in range(n)]
    got = build_manifest(spark.createDataFrame(rows[::-1], SCHEMA), block=4).collect()
    groups = {lang: [leaf(r) for r in sorted((r for r in rows if r[2] == lang), key=lambda r: r[0])] for lang in langs[:len(sizes)]}
    subroots = {lang: plain_root(leaves) for lang, leaves in groups.items()}
    assert {r.root for r in got} == {plain_root(list(subroots.values()))}
    assert {(r.doc_id, r.leaf, r.subroot) for r in got} == {(r[0], leaf(r), subroots[r[2]]) for r in rows}


def test_witnesses_find_changed_rows(spark):
    rows = [(i, None if i % 5 else "web", ("en", None)[i % 3 == 0], i, "x" * i) for i in range(50)]
    rows += [(None, None, None, None, None), (60, "", "", 0, ""), (61, "a", "en", 9, "é" * 500_000), rows[7], rows[7]]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA + ", root string")
    docs = docs.withColumn("seen", F.when(F.col("doc_id") % 7 == 0, record_digest(*FIELDS[:4], F.concat("text", F.lit("!")))).otherwise(record_digest(*FIELDS)))
    got = check_witnesses(build_manifest(docs, keep=("seen",), block=8), "seen").collect()
    assert len(got) == len(rows)
    assert len({r.root for r in got}) == 1
    changed = [r for r in got if not r.verified]
    assert sorted(r.doc_id for r in changed) == sorted(d for d, *_ in rows if d is not None and d % 7 == 0)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_empty_table(spark):
    assert check_witnesses(build_manifest(spark.createDataFrame([], SCHEMA)), "leaf").count() == 0
