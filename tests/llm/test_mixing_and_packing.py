"""Source mixing and sequence packing on small made-up texts."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import mixed_sources
from dockwise.llm.mixing import mix_sources, shuffled, source_targets
from dockwise.llm.packing import pack_documents


def test_targets_stop_at_three_times_the_size():
    assert source_targets([10, 990], [3, 1]) == [30.0, 970.0]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", None][min(i % 5, 2)]) for i in range(3000)] + [(None, None, "a"), (9000, "", "c")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    for (target, _), group in got[got.target > 0].groupby(["target", "source_size"]):
        assert group.taken.sum() == pytest.approx(target, rel=0.1)


def test_blocks_are_permuted_whatever_their_number(spark):
    for blocks in (1, 7, 1000):
        got = spark.range(blocks).select(shuffled(F.col("id"), F.lit(blocks), 7).alias("at")).collect()
        assert sorted(r["at"] for r in got) == list(range(blocks))
    many = 10_000_000_000
    last = spark.range(many - 1000, many).select(shuffled(F.col("id"), F.lit(many), 7).alias("at")).collect()
    assert len({r["at"] for r in last}) == 1000 and all(0 <= r["at"] < many for r in last)


def test_every_slot_reads_one_block_of_its_source(spark):
    rows = [(i, "w " * (i % 90), "ab"[i % 5 > 0]) for i in range(600)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    slots, passes = defaultdict(list), defaultdict(int)
    for r in got:
        assert r.taken == sum(x.end - x.first for x in r.places)
        for x in r.places:
            slots[x.slot].append((rows[r.doc_id][2], x.end - x.first))
            for word in range(x.first, x.end):
                passes[r.doc_id, word, x["pass"]] += 1
    assert set(passes.values()) == {1}
    assert set(slots) == set(range(round(sum(r["size"] for r in got) / 32)))
    for parts in slots.values():
        assert len({source for source, _ in parts}) == 1 and sum(n for _, n in parts) <= 32
    assert sum(sum(n for _, n in parts) < 32 for parts in slots.values()) <= 2 * 3


def test_mixed_documents_hold_the_words_taken_of_each_text(spark):
    texts = {i: f" {i}" + "".join(f"{' ' if k % 7 else '\n\t'}{i}x{k}" for k in range(n)) + "\n" for i, n in enumerate([9000, 40, 3, 700, 2500, 31])}
    rows = [(i, t, "en", "abb"[i % 3], len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken, words = {r.doc_id: r.taken for r in mix_sources(docs, 512).collect()}, defaultdict(int)
    for r in mixed_sources(spark, docs, "").collect():
        assert r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == {d: n for d, n in taken.items() if n}
    assert 0 < taken[0] < 9001


def test_packing_matches_the_tokenizer_and_leaves_no_gap(spark):
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = [None, "", "a <|endoftext|>\n b<|endoftext|>", "<|endoftext|>", " a  b\n c", "it's déjà vu\n\nnow ", "x  y  z"] + ["word é1 " * n + "end" for n in range(0, 900, 13)]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{folder}/byte_bpe_50k.tiktoken").collect()
    bins = defaultdict(list)
    for r in got:
        ids = np.array(bpe.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [2], np.uint32)
        assert r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes())
        bins[r.sequence_id].append((r.offset, r.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(bins) <= sum(r.length for r in got) / 1024 + 2
