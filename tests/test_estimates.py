"""Approximate jobs meet their stated bounds on the sf0.01 tables."""

from recordflow.plans import text_jobs
from tests.compare import duck


def test_approx_word_count_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(text_jobs.WORD_COUNT_SQL).fetchall()}
    total = sum(exact.values())
    est = {r.word: r.estimate for r in text_jobs.approx_word_count(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
    within = sum(est[w] <= exact[w] + 0.001 * total for w in exact)
    assert within >= 0.99 * len(exact)


def test_approx_distinct_words_within_five_percent(spark, sf001):
    exact = duck(sf001).execute(text_jobs.WORD_COUNT_SQL).fetchall()
    row = text_jobs.approx_distinct_words(spark, sf001).first()
    assert abs(row.distinct_words - len(exact)) <= 0.05 * len(exact)
    assert row.words == sum(c for _, c in exact)
