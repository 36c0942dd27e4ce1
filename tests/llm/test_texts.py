"""Licence and toxicity scans on small made-up texts."""

from pyspark.sql import functions as F

from dockwise.llm.licenses import scan_licenses
from dockwise.llm.toxicity import score_toxicity, training_texts


def test_license_phrases_and_misspelt_notices(spark):
    rows = [(1, "Licensed under CC BY-NC 4.0. all rights  RESERVED"), (2, "x licensed undr the apache licence y"), (3, None), (4, "")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (10, 2, 2, 7, "cc-by,reserved")
    assert got[2].labels == "apache" and got[2].n_base == 0
    assert got[3].n_words == got[4].n_words == 0 and got[3].labels == ""


def test_toxic_words_are_learnt(spark):
    # Made-up labels: the word "grob" marks a toxic text.
    rows = [(i, f"w{i % 7} w{i % 11} " + ("grob" if i % 4 == 0 else "fine") + f" w{i % 5}", int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    got = score_toxicity(data, data.where("doc_id < 300"))
    assert got.count() == 402
    assert {r.doc_id for r in got.where("doc_id between 300 and 399 and predicted = 1").collect()} == set(range(300, 400, 4))


def test_training_texts_are_chosen_before_they_are_read(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i % 3 else 1) for i in range(100, 400)], "doc_id long, toxic int")
    got = training_texts(docs, labels, 20)
    wanted = docs.join(labels, "doc_id").where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(20)
    assert sorted(got.collect()) == sorted(wanted.collect()) and got.count() == 20
