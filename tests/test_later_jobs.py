"""Jobs that look at how the tables change over time, and the searches behind them, against brute force."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from cooccur.operators import communities, itemsets, text, visitors
from cooccur.plans import basket_jobs

START = datetime(2026, 3, 2)


def hours(n):
    return START + timedelta(hours=n)


@pytest.fixture(scope="module")
def baskets():
    """Made-up baskets, of which one holds every item."""
    chance = random.Random(7)
    found = [sorted(chance.sample("abcdefgh", chance.randint(1, 6))) for _ in range(60)]
    return [*found, list("abcdefgh")]


def test_candidates_are_sets_with_only_frequent_subsets(spark, baskets):
    support = 12
    counts = Counter(c for b in baskets for k in range(1, 9) for c in combinations(b, k))
    frequent = {c for c, n in counts.items() if n >= support}
    expected = {
        (c, counts[c])
        for k in range(3, 9)
        for c in combinations("abcdefgh", k)
        if all(s in frequent for s in combinations(c, k - 1))
    }
    sets = spark.createDataFrame(list(enumerate(baskets)), "session_id long, items array<string>")
    levels = [row for level in itemsets.counted_levels(sets, support) for row in level.collect()]
    assert {(tuple(r.itemset), r.support) for r in levels if r.size > 2} == expected
    assert any(n < support for _, n in expected)
    found = itemsets.frequent_itemsets_all_levels(sets, support).collect()
    assert {tuple(r.itemset): r.support for r in found} == {c: counts[c] for c in frequent}


def test_no_baskets_have_no_levels(spark):
    none = spark.createDataFrame([], "session_id long, items array<string>")
    assert list(itemsets.counted_levels(none, 1)) == []
    assert itemsets.frequent_itemsets_all_levels(none, 1).isEmpty()


def test_word_changes_flip_with_the_versions(spark):
    old = spark.createDataFrame([("Red red blue",), ("gone",)], "line string")
    new = spark.createDataFrame([("blue new",), ("RED",)], "line string")
    changed = {tuple(r) for r in text.word_count_delta(old, new, case_sensitive=False).collect()}
    assert changed == {("red", 2, 1, -1), ("gone", 1, 0, -1), ("new", 0, 1, 1)}
    back = {tuple(r) for r in text.word_count_delta(new, old, case_sensitive=False).collect()}
    assert back == {(w, b, a, -c) for w, a, b, c in changed}


def test_keywords_leave_out_words_of_every_file(spark):
    rows = [("f", "all", 9), ("g", "all", 1), ("f", "b", 2), ("f", "a", 2), ("f", "c", 1)]
    counts = spark.createDataFrame(rows, "file string, word string, occurrences long")
    found = [tuple(r) for r in text.file_keywords(counts, 2, n=2).orderBy("rank").collect()]
    weight = round(2 * math.log(2), 6)
    assert found == [("f", "a", 1, 2, 1, weight), ("f", "b", 2, 2, 1, weight)]


def test_two_cliques_are_two_communities(spark):
    groups = [range(1, 6), range(11, 16)]
    edges = [pair for g in groups for pair in combinations(g, 2)] + [(5, 11)]
    users = spark.createDataFrame([(u,) for g in groups for u in g] + [(99,)], "user_id long")
    found = communities.friend_communities(users, spark.createDataFrame(edges, "user_id long, friend_id long"))
    labels = {r.user_id: r.community for r in found.collect()}
    assert len(labels) == 11
    assert {frozenset(u for u in labels if labels[u] == c) for c in labels.values()} == {*map(frozenset, groups), frozenset([99])}


def test_only_visitors_without_sleep_look_automated(spark):
    rows = [(n, 1, hours(25 * n), ["a", f"i{n}"]) for n in range(24)]  # every hour of the day once
    rows += [(100 + n, 2, hours(24 * n + n % 12), ["a", "b"]) for n in range(200)]
    rows += [(300 + n, 3, hours(25 * n), ["a"]) for n in range(24)]  # as sleepless as 1, but views little
    rows += [(400 + n, None, hours(n), ["a"]) for n in range(48)]
    table = spark.createDataFrame(rows, "session_id long, visitor_id long, started_at timestamp, items array<string>")
    assert [tuple(r) for r in visitors.automated_visitors(table, daily_views=2).collect()] == [(1, 24, 2, 24, 25 / 48)]


def test_itemset_backtest_matches_brute_force(spark, data_root):
    base = f"{data_root}/sf0.01"
    split = datetime(2026, 4, 13)
    raw = spark.read.parquet(f"{base}/sessions.parquet").dropDuplicates(["session_id"]).collect()
    baskets = [(r.started_at < split, sorted(set(r["items"].strip(" \t\n\r\f\v").split(" ")) - {""})) for r in raw]
    baskets = [(early, items) for early, items in baskets if items]
    counts = {early: Counter() for early in (True, False)}
    for early, items in baskets:
        counts[early].update(pair for pair in combinations(items, 2))
    before = sum(early for early, _ in baskets)
    expected = {
        pair: (n, counts[False][pair], counts[False][pair] * before >= n * (len(baskets) - before))
        for pair, n in counts[True].items()
        if n >= basket_jobs.SUPPORT
    }
    found = basket_jobs.itemset_backtest(spark, base).collect()
    got = {tuple(r.itemset): (r.past_sessions, r.later_sessions, r.lasting) for r in found}
    assert {itemset: row for itemset, row in got.items() if len(itemset) == 2} == expected
    larger = [r for r in found if r.size > 2]
    assert larger
    for row in larger:
        held = Counter(early for early, items in baskets if set(row["itemset"]) <= set(items))
        assert (row.past_sessions, row.later_sessions) == (held[True], held[False])
