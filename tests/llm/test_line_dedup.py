"""Removal of shared lines against brute force.  All texts are made up for the test."""

import hashlib
import random
from collections import defaultdict

from dockwise.llm.line_dedup import SPACE, drop_shared_lines

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_chars=40, min_docs=5):
    key = lambda line: line.strip(SPACE).translate(FOLD)
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    menu = [f"  Home | News | Contact | Imprint É number {i} of the menu\t" for i in range(6)] + ["short line", "", " \r", "x" * 39, "x" * 40]
    rows = []
    for doc in range(40):
        lines = [rng.choice(menu) if rng.random() < 0.7 else f"only in document {doc}: {rng.random()} and more words" for _ in range(rng.randint(1, 12))]
        rows.append((doc, "\n".join(x.upper() if rng.random() < 0.3 else x for x in lines)))
    rows += [(50, None), (51, ""), (52, "\n"), (None, menu[0]), (-1, "\n".join(menu * 3000)), rows[3], rows[3], (4, "\n".join(menu))]
    docs = spark.createDataFrame([(*r, "a", 7) for r in rows], "doc_id long, text string, source string, n_lines int")
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "source", "n_lines", "n_dropped", "kept_text"]
    found = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in got.collect()), key=str)
    digest = lambda rows: [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in rows]
    assert sum(r[2] for r in found) > 3000
    assert digest(found) == digest(plain(rows))


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
