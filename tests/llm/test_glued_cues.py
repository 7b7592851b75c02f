"""Cues that stand in the same word as what they announce.  All numbers are made up."""

from recordflow.llm import personal_data


def more_phones(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [s.match for s in r.more_phone] for r in personal_data.find_personal_data(df).collect()}


def test_a_glued_cue_reveals_numbers(spark):
    found = more_phones(spark, [f"so tel:+1 (705) 555-{1000 + i} it is" for i in range(12)] + ["now tel:705 555 1234 rings", "size:705 555 1234x"])
    assert found[12] == ["705 555 1234"]


def test_a_glued_cue_that_mostly_announces_other_things_does_not(spark):
    seeds = [f"so tel:+1 (705) 555-{1000 + i} it is" for i in range(12)]
    assert not any(more_phones(spark, [*seeds, "now tel:705 555 1234 rings", "a lone tel: here", *["see tel:abc5 there"] * 100]).values())
