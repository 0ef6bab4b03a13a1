"""Physical plans: rank filters run as partial group limits, no Python in the hot paths, pruned scans."""

import re

import pytest
from pyspark.sql import functions as F

from cooccur.operators import graph, itemsets
from cooccur.plans import basket_jobs, graph_jobs, text_jobs
from cooccur.session import cut_lineage
from cooccur.sources.tables import FRIEND_EVENTS, read_table


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_n_uses_window_group_limit(spark, base):
    text = plan(graph_jobs.ranked_candidates(spark, base))
    assert "WindowGroupLimit" in text


def test_top_rules_use_take_ordered(spark, base):
    text = plan(basket_jobs.pair_rules(spark, base).orderBy("confidence").limit(15))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "job",
    [graph_jobs.recommend_friends, basket_jobs.association_rules, text_jobs.word_count_skip_patterns],
)
def test_whole_jobs_stay_in_the_jvm(spark, base, job):
    text = plan(job(spark, base))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, base):
    text = plan(basket_jobs.item_counts(spark, base))
    assert "ReadSchema: struct<session_id:bigint,items:string>" in text


def test_filters_reach_the_scan(spark, base):
    events = read_table(spark, base, FRIEND_EVENTS)
    text = plan(events.where(F.col("user_id") > 5).select("event_id"))
    assert "PushedFilters: [IsNotNull(user_id), GreaterThan(user_id,5)]" in text


def test_pair_join_is_sized_by_its_pairs(spark, monkeypatch):
    # Made-up listings: three lists of 40 members and one of 100, which make 14,580 pairs.
    lists = [(owner, 1000 * owner + k) for owner, size in ((1, 40), (2, 40), (3, 40), (4, 100)) for k in range(size)]
    edges = spark.createDataFrame(lists, "user_id long, friend_id long")
    for per_task, tasks in ((100, 146), (1000, 15)):
        monkeypatch.setattr(graph, "PAIRS_PER_TASK", per_task)
        pairs = graph.co_listed_pairs(edges)
        assert re.findall(r"hashpartitioning\(via.*?, (\d+)\), REPARTITION_BY_NUM", plan(pairs)) == [str(tasks)] * 2
        assert pairs.count() == 14_580


def test_item_pairs_are_counted_without_being_shuffled(spark, monkeypatch):
    # Made-up sessions: 30 with the same 20 items make 5,700 pairs.
    sets = spark.range(30).selectExpr("id AS session_id", "transform(sequence(10, 29), x -> 'ab' || x) AS items")
    for per_task, tasks in ((100, 57), (1000, 6)):
        monkeypatch.setattr(itemsets, "PAIRS_PER_TASK", per_task)
        pairs = itemsets.frequent_pairs(sets, 30)
        assert re.findall(r"hashpartitioning\(item_a#\w+, (\d+)\), REPARTITION_BY_NUM", plan(pairs)) == [str(tasks)]
        assert not re.search(r"hashpartitioning\(item_a#\w+, item_b", plan(pairs))
        assert pairs.count() == 190


def test_daily_pair_counts_are_not_shuffled(spark):
    # Made-up sessions: 30 with the same 20 items on each of two days.
    sets = spark.range(60).selectExpr("date_add(DATE'2026-03-02', int(id % 2)) AS day", "transform(sequence(10, 29), x -> 'ab' || x) AS items")
    counts = itemsets.day_pair_counts(sets)
    assert not re.search(r"hashpartitioning\([^)]*item_", plan(counts))
    assert [(r.sessions, r["count"]) for r in counts.groupBy("day", "sessions").count().collect()] == [(30, 190)] * 2


def test_both_orders_of_a_friend_pair_are_counted_as_one(spark, base):
    text = plan(graph_jobs.mutual_friend_counts(spark, base))
    assert re.search(r"\(user_id#\w+ < candidate_id#\w+\)", text)


def test_cut_lineage_stores_a_compressed_table(spark):
    assert "FileScan parquet" in plan(cut_lineage(spark.range(5)))


@pytest.fixture()
def stored(monkeypatch):
    """The tables that itemset counts store between their steps, in order."""
    tables = []
    monkeypatch.setattr(itemsets, "cut_lineage", lambda df: tables.append(df) or cut_lineage(df))
    return tables


def test_level_search_keeps_lists_of_items_instead_of_sets(spark, stored):
    # Made-up sessions: 50 with the same 20 items make 57,000 triples.
    sets = spark.range(50).selectExpr("id AS session_id", "transform(sequence(10, 29), x -> 'ab' || x) AS items")
    levels = [level.count() for level in itemsets.counted_levels(sets, 50, 3)]
    assert levels == [190, 1140]
    assert max(table.count() for table in stored) <= 1140


def test_candidates_are_counted_without_making_other_pairs(spark, stored):
    sets = spark.range(30).selectExpr("id AS session_id", "transform(sequence(10, 29), x -> 'ab' || x) AS items")
    wanted = spark.createDataFrame([(["ab10", "ab11"],), (["ab28", "ab29"],)], "itemset array<string>")
    assert {r.support for r in itemsets.count_itemsets(sets, wanted, 2).collect()} == {30}
    assert not any(re.search(r"Join \[session_id", plan(table)) for table in stored)
