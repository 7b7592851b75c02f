"""Stages of the corpus pipeline on small tables built here.  All texts are made up."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_labels_are_kept_if_they_have_a_letter(spark):
    texts = ["plain words", "漢字", "12 34", "", None]
    docs = spark.createDataFrame([(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in corpus_pipeline.in_a_language(spark, docs, "").collect()) == [0, 1]


def test_missing_languages_are_filled_in(spark):
    rows = [(i, ("abab cab", "xyz zyx")[i % 2] * 5, ("one", "two")[i % 2]) for i in range(40)] + [(90, "bab ab cab", None), (91, "zyx yx", None), (92, "12", "one")]
    docs = spark.createDataFrame([(i, t, lang, "a", len(t)) for i, t, lang in rows], SCHEMA)
    found = corpus_pipeline.in_a_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.doc_id: r.lang for r in found.collect()} == {i: lang for i, _, lang in rows[:40]} | {90: "one", 91: "two"}


def test_only_rows_that_are_near_copies_themselves_are_dropped(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(5, one), (5, two), (2, one + " more"), (7, three), (7, three), (None, four), (None, two + " more")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA).repartition(3)
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, four), (2, one + " more"), (5, two), (7, three)]
