"""Passage removal against brute force on small made-up texts."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from dockwise.llm import repeats
from dockwise.llm.sketch_dedup import remove_shared_windows
from dockwise.llm.suffix_dedup import remove_repeated_passages


def made_up_rows():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    shared = [" ".join(rng.choices(words, k=90)) for _ in range(4)]
    rows = [(None, shared[0]), (900, None), (901, ""), (902, " \n "), (903, "x" * 350), (904, "short"),
            (905, "\0" * 130 + "end"), (906, "y" + "\0" * 105), (907, "y" + "\0" * 98 + "z")]
    for i in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(3)]
        parts.insert(rng.randint(0, 2), rng.choice(shared)[rng.randint(0, 60):])
        rows.append((i, " ".join(parts)))
    return rows + [rows[10], (700, rows[9][1]), (701, rows[9][1])]


def brute(rows, split, length, within, glue):
    rows = sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0))
    seen, out = {}, {}
    for d, text in rows:
        s, gone = split(text), set()
        for i in range(len(s) - length + 1):
            w = tuple(s[i:i + length])
            if w in seen and (within or seen[w] != d):
                gone.update(range(i, i + length))
            seen.setdefault(w, d)
        out[d] = (len(s), len(gone), hashlib.sha256(glue(x for i, x in enumerate(s) if i not in gone)).hexdigest())
    return out


def test_passages_match_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = brute(rows, lambda t: (t or "").encode(), 100, True, bytes)
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(rows)
    assert [r for r in got if (r.n_bytes, r.n_removed, r.kept_sha256) != want[r.doc_id]] == []
    want = brute(rows, lambda t: (t or "").encode().split(), 50, False, b" ".join)
    got = remove_shared_windows(docs, bits=12).collect()
    assert len(got) == len(rows)
    assert [r for r in got if (r.n_words, r.n_removed, r.kept_sha256) != want[r.doc_id]] == []


def test_anchors_that_occur_once_are_dropped_before_the_shuffle(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(40)]
    texts[7] += texts[30][500:900]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    keep = repeats.repeated_grams(docs, repeats.read_bytes, 100, 32)
    found = repeats.anchors(docs, repeats.read_bytes, 100, 32, True, keep).collect()
    assert {r.id for r in found} == {7, 30} and len(found) < 40
    assert [r.doc_id for r in remove_repeated_passages(docs).filter("n_removed >= 400").collect()] == [30]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0
    assert remove_shared_windows(docs, bits=12).count() == 0


def test_a_long_text_is_searched_in_parts():
    text = np.random.default_rng(1).integers(97, 123, 3 * repeats.CHUNK + 40, np.uint8).tobytes().decode()
    batch = pa.record_batch([pa.array([7]), pa.array([1]), pa.array([text])], ["id", "tag", "text"])
    found = [np.concatenate(c) for c in zip(*repeats.anchor_columns(batch, repeats.read_bytes, 100, 32))]
    lo, hi = found[4], found[5]
    assert lo[0] == 0 and hi[-1] == len(text) - 99 and (lo[1:] == hi[:-1]).all()


def test_repeats_inside_a_long_text(spark):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh", k=5000))
    text = "".join(rng.choices("ijklmnop", k=repeats.CHUNK - 2000)) + passage + "".join(rng.choices("qrstuvwx", k=90000)) + passage
    row = remove_repeated_passages(spark.createDataFrame([(1, text), (2, "y" + passage[:300])], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_removed, r.n_spans) for r in row] == [(5000, 1), (300, 1)]


def test_memory_follows_one_gram_not_the_partition():
    rng = np.random.default_rng(3)
    columns = [c.split()[0] for c in repeats.WINDOWS.split(", ")]

    def batches(n):
        for key in range(n):
            texts = [rng.integers(97, 123, 168, np.uint8).tobytes() for _ in range(200)]
            yield pa.record_batch([pa.array([key] * 200), pa.array(range(200)), pa.array([0] * 200, pa.int32()),
                                   pa.array([0] * 200), pa.array([69] * 200), pa.array(texts, pa.binary())], columns)

    def peak(n):
        tracemalloc.start()
        for _ in repeats._ranges(100, True, repeats.read_suffixes)(batches(n)):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(40) < 2 * peak(4)
