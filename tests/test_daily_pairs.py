"""Day-by-day pair counts: days in any order, a day processed twice, a day replaced."""

import pytest
from pyspark.sql import functions as F

from cooccur.operators import itemsets as I
from cooccur.plans import basket_jobs
from tests.oracle import rows


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def stored_totals(spark, store):
    return I.stored_frequent_pairs(spark, store, 1)


def test_days_in_any_order_and_twice_equal_one_count(spark, base, scratch_dir):
    raw = spark.read.parquet(f"{base}/sessions.parquet").select("session_id", "started_at", "items")
    days = sorted(r[0] for r in I.session_days(raw).select(I.DAY).distinct().collect())
    store = f"{scratch_dir}/pairs"
    late, early = days[len(days) // 2 :], days[: len(days) // 2]
    I.fold_day_pair_counts(raw, store, late)
    I.fold_day_pair_counts(raw, store, early)
    I.fold_day_pair_counts(raw, store, late[:3])
    expected = basket_jobs.item_pair_counts(spark, base)
    assert rows(stored_totals(spark, store).collect()) == rows(expected.collect())


def test_reprocessing_a_day_replaces_its_counts(spark, base, scratch_dir):
    raw = spark.read.parquet(f"{base}/sessions.parquet").select("session_id", "started_at", "items")
    dated = I.session_days(raw)
    day = dated.groupBy(I.DAY).count().orderBy(F.desc("count")).first()[0]
    store = f"{scratch_dir}/pairs"
    I.fold_day_pair_counts(raw, store)
    # The day's sessions arrive again with one session left out.
    dropped = dated.where(F.col(I.DAY) == day).orderBy("session_id").first().session_id
    I.fold_day_pair_counts(raw.where(F.col("session_id") != dropped), store, [day])
    sets = I.distinct_basket_items(I.parse_sessions(raw.where(F.col("session_id") != dropped)))
    assert rows(stored_totals(spark, store).collect()) == rows(I.count_pairs(sets).collect())


def test_a_day_without_pairs_any_more_counts_nothing(spark, base, scratch_dir):
    raw = spark.read.parquet(f"{base}/sessions.parquet").select("session_id", "started_at", "items")
    day, other = [r[0] for r in I.session_days(raw).select(I.DAY).distinct().orderBy(I.DAY).limit(2).collect()]
    store = f"{scratch_dir}/pairs"
    assert I.finished_days(spark, store) == []
    I.fold_day_pair_counts(raw, store, [day])
    assert I.finished_days(spark, store) == [day]
    I.fold_day_pair_counts(raw, store, [other])
    alone = rows(stored_totals(spark, store).collect())
    I.fold_day_pair_counts(raw.limit(0), store, [day])
    assert I.finished_days(spark, store) == [day, other]
    assert rows(stored_totals(spark, store).collect()) != alone
    I.fold_day_pair_counts(raw.limit(0), store, [other])
    assert stored_totals(spark, store).isEmpty()
