"""Approximate summaries stay within their stated error bounds on the sf0.01 tables."""

import collections

import pytest
from pyspark.sql import functions as F

from cooccur.operators import sketches as S
from cooccur.plans import basket_jobs, text_jobs


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def exact_words(spark, base):
    return {r.word: r.occurrences for r in text_jobs.word_count(spark, base).collect()}


def test_distinct_words_within_five_percent(spark, base, exact_words):
    estimate = text_jobs.approx_distinct_words(spark, base).first().distinct_words
    assert abs(estimate / len(exact_words) - 1) <= 0.05


def test_heavy_hitters_are_complete_and_close(spark, base, exact_words):
    n = sum(exact_words.values())
    got = {r.word: r.occurrences for r in text_jobs.approx_frequent_words(spark, base).collect()}
    must = {w for w, c in exact_words.items() if c >= text_jobs.HEAVY_PHI * n}
    assert must <= set(got)
    for word, estimate in got.items():
        assert exact_words[word] >= (text_jobs.HEAVY_PHI - text_jobs.HEAVY_EPSILON) * n
        assert abs(estimate - exact_words[word]) <= text_jobs.HEAVY_EPSILON * n


def test_misra_gries_on_a_skewed_made_up_stream(spark):
    # Made-up values: one value a third of the rows, a few common ones, a long tail.
    values = ["hot"] * 3000 + [f"w{i % 7}" for i in range(2100)] + [f"t{i}" for i in range(4000)]
    df = spark.createDataFrame([(v,) for v in values], "word string").repartition(4)
    got = {r.word: r.estimate for r in S.heavy_hitters(df, "word", 0.05, 0.01).collect()}
    exact = collections.Counter(values)
    n = len(values)
    assert {w for w, c in exact.items() if c >= 0.05 * n} <= set(got)
    assert all(abs(got[w] - exact[w]) <= 0.01 * n for w in got)


def test_count_min_never_under_and_rarely_far_over(spark, base):
    exact = {r.item: r.occurrences for r in basket_jobs.item_counts(spark, base).collect()}
    n = sum(exact.values())
    got = {r.item: r.occurrences for r in basket_jobs.approx_item_counts(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(got[i] >= exact[i] for i in exact)
    far = sum(got[i] - exact[i] > basket_jobs.ITEM_COUNT_EPSILON * n for i in exact)
    assert far <= 0.01 * len(exact)


def test_item_visitors_within_bounds(spark, base):
    raw = spark.read.parquet(f"{base}/sessions.parquet").dropDuplicates(["session_id"])
    baskets = basket_jobs.parse_sessions(spark, base)
    exact = {
        r.item: r.v
        for r in baskets.join(raw.select("session_id", "visitor_id"), "session_id")
        .where("visitor_id IS NOT NULL")
        .select("visitor_id", F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.countDistinct("visitor_id").alias("v"))
        .collect()
    }
    got = {r.item: r.visitors for r in basket_jobs.approx_item_visitors(spark, base).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[i] / exact[i] - 1) for i in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_sampled_pairs_within_bounds(spark, base):
    exact = {
        (r.item_a, r.item_b): r.sessions
        for r in basket_jobs.item_pair_counts(spark, base).where("sessions >= 80").collect()
    }
    got = {(r.item_a, r.item_b): r.sessions for r in basket_jobs.approx_frequent_pairs(spark, base).collect()}
    assert {p for p, c in exact.items() if c >= 120} <= set(got)
    assert set(got) <= set(exact)
    assert all(abs(got[p] / exact[p] - 1) <= 0.2 for p in got)
