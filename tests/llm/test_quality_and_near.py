"""Quality statistics and near-duplicate groups against brute force on made-up texts."""

import random

from corpus_pipeline import one_of_each_group
from dockwise.llm.near_dedup import near_duplicates
from dockwise.llm.quality_rules import apply_rules, good_texts, proves_low_risk


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "é# b\né# b\n  \n"] + [" ".join(rng.choices(["a", "b", "c*", "d\n"], k=n)) for n in range(1, 90)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(5, 1), (6, 0)], "doc_id long, quality int")
    for r in apply_rules(docs, labels).collect():
        text = texts[r.doc_id] or ""
        w = text.split()
        tri = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        rep = {i + k for i, t in enumerate(tri) if tri.count(t) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        want = (len(w), len("".join(w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(rep))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
    assert proves_low_risk(0, 2000, 0.005, 0.001) and not proves_low_risk(10, 2000, 0.005, 0.001)


def test_cutoffs_reject_symbol_junk_in_small_languages_too(spark):
    # Made-up texts: distinct words are good, words full of symbols are junk.
    sizes = {"en": 1300, "de": 500, "fr": 400, None: 100}
    good = [(f"{lang} {i}", " ".join(f"w{i}x{k}" for k in range(60)), lang) for lang, n in sizes.items() for i in range(n)]
    junk = [(f"junk {lang}", " ".join(f"#*{k}$%" for k in range(60)), lang) for lang in (*sizes, "it")]
    docs = spark.createDataFrame(good + junk, "doc_id string, text string, lang string")
    labels = spark.createDataFrame([(d, 1) for d, _, _ in good], "doc_id string, quality int")
    got = apply_rules(docs, labels).where("not base_failed").collect()
    assert len(got) == len(good + junk)
    assert {r.doc_id for r in got if not r.kept} == {d for d, _, _ in junk}


def test_good_texts_stay_as_they_are(spark):
    # Made-up rows: long texts of distinct words are good.
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long, "en", 7), (1, long, "en", 7), (2, None, None, 7), (3, "", "en", None), (None, long, None, 1), (2, long, "en", 8),
            (4, "x " * 100_000, "en", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    labels = spark.createDataFrame([(1, 1), (None, None)], "doc_id long, quality int")
    assert sorted(map(tuple, good_texts(docs, labels).collect()), key=str) == sorted((r for r in rows if r[1] == long), key=str)
    assert good_texts(docs.limit(0), labels).count() == apply_rules(docs.limit(0), labels).count() == 0


def test_groups_match_brute_force(spark):
    rng, rows = random.Random(4), [(900, None), (901, ""), (902, "A b"), (903, "a B"), (None, "lone words")]
    for g in range(6):
        base = [str(rng.random()) for _ in range(80)]
        for i in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(80)] = "edit"
            rows.append((g * 12 + i, " ".join(words)))
    sets = {d: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for d, t in rows if d is not None and (w := (t or "").lower().split())}
    group = {d: d for d, _ in rows if d is not None}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group) and _ != next(iter(sets)):
            break
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group


def test_repeated_rows_stay_once(spark):
    rows = [(i, " ".join(f"{i}x{k}" for k in range(60)), "en", "a", 300) for i in range(4)]
    docs = spark.createDataFrame(rows + rows[:2] + rows[:1], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, one_of_each_group(spark, docs, "").collect())) == rows
