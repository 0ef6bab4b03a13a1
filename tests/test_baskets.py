"""Itemset and rule operators against brute-force counts on small made-up baskets."""

import collections
import itertools
import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from cooccur.operators import itemsets as I


def made_up_baskets(seed=5, n=300):
    # Made-up sessions: a few items that are often viewed together plus noise,
    # with repeated views and baskets of one item.
    rng = random.Random(seed)
    catalogue = [f"ab{i:06d}" for i in range(30)]
    groups = [catalogue[0:4], catalogue[4:7], catalogue[10:15]]
    out = []
    for sid in range(n):
        items = rng.sample(catalogue, rng.randint(1, 6))
        if rng.random() < 0.6:
            items += rng.choice(groups)
        if rng.random() < 0.1:
            items.append(items[0])
        out.append((sid, items))
    return out


@pytest.fixture(scope="module")
def data(spark):
    raw = made_up_baskets()
    df = spark.createDataFrame(raw, "session_id bigint, items array<string>")
    return raw, df


def brute_support(raw, s):
    occurrences = collections.Counter(i for _, items in raw for i in items)
    found = {(i,): c for i, c in occurrences.items() if c >= s}
    sets = [sorted(set(items)) for _, items in raw]
    k = 2
    while True:
        counts = collections.Counter(c for st in sets for c in itertools.combinations(st, k))
        level = {c: n for c, n in counts.items() if n >= s}
        if not level:
            return found
        found.update(level)
        k += 1


@pytest.mark.parametrize("s", [15, 30, 60])
def test_all_levels_match_brute_force(spark, data, s):
    raw, df = data
    got = I.frequent_itemsets_all_levels(df, s)
    assert {tuple(r.itemset): r.support for r in got.collect()} == brute_support(raw, s)


def test_pairs_and_triples_match_brute_force(spark, data):
    raw, df = data
    expected = brute_support(raw, 30)
    sets = I.distinct_basket_items(df)
    pairs = {(r.item_a, r.item_b): r.sessions for r in I.frequent_pairs(sets, 30).collect()}
    triples = {
        (r.item_a, r.item_b, r.item_c): r.sessions for r in I.frequent_triples(sets, 30).collect()
    }
    assert pairs == {k: v for k, v in expected.items() if len(k) == 2}
    assert triples == {k: v for k, v in expected.items() if len(k) == 3}


def test_fpgrowth_agrees_from_two_items_on(spark, data):
    raw, df = data
    s = 30
    sets = I.distinct_basket_items(df)
    model = FPGrowth(itemsCol="items", minSupport=(s - 0.5) / len(raw), minConfidence=1.0).fit(sets)
    theirs = {tuple(sorted(r.items)): r.freq for r in model.freqItemsets.collect() if len(r.items) >= 2}
    ours = {
        tuple(r.itemset): r.support
        for r in I.frequent_itemsets_all_levels(df, s).where(F.col("size") >= 2).collect()
    }
    assert ours == theirs


def test_support_below_one_is_rejected(spark, data):
    _, df = data
    with pytest.raises(ValueError):
        I.frequent_pairs(I.distinct_basket_items(df), 0)


def test_combinations_are_sorted_subsets(spark, data):
    raw, df = data
    got = collections.Counter(
        tuple(r.itemset) for r in I.basket_combinations(I.distinct_basket_items(df), 3).collect()
    )
    want = collections.Counter(
        c for _, items in raw for c in itertools.combinations(sorted(set(items)), 3)
    )
    assert got == want


def wide_basket(spark, items, others=3):
    # Made-up baskets: one that holds thousands of items, and a few ordinary ones.
    rows = [(0, [f"w{k:05d}" for k in range(items)])] + [(1 + k, ["w00000", "w00001", "x"]) for k in range(others)]
    return spark.createDataFrame(rows, "session_id bigint, items array<string>")


def test_pairs_of_a_wide_basket_spread_over_tasks(spark):
    sets = wide_basket(spark, 5000)
    pairs = I.basket_pairs(sets)
    per_task = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(row["count"] for row in per_task) == 5000 * 4999 // 2 + 3 * 3
    # Ten slices make 55 cells, dealt to the eight shuffle partitions of the tests.
    assert len(per_task) >= 8
    assert max(row["count"] for row in per_task) < 5000 * 4999 // 2 / 3


def test_counts_with_a_wide_basket_are_exact(spark):
    sets = wide_basket(spark, 1300)
    counts = I.count_pairs(sets)
    assert counts.count() == 1300 * 1299 // 2 + 2
    more = {(r.item_a, r.item_b): r.sessions for r in counts.where("sessions > 1").collect()}
    assert more == {("w00000", "w00001"): 4, ("w00000", "x"): 3, ("w00001", "x"): 3}


def test_itemset_counts_match_brute_force(spark, data):
    raw, df = data
    sets = [set(items) for _, items in raw]
    rng = random.Random(8)
    catalogue = sorted(set().union(*sets))
    candidates = [tuple(sorted(rng.sample(catalogue, rng.randint(1, 4)))) for _ in range(150)]
    candidates += [tuple(sorted(rng.sample(sorted(own), min(len(own), 4)))) for own in sets[:80]] + [("absent",), ("absent", "zz")]
    table = spark.createDataFrame([(list(c),) for c in candidates], "itemset array<string>")
    got = I.count_itemsets(I.distinct_basket_items(df), table, 4)
    assert sorted((tuple(r.itemset), r.support) for r in got.collect()) == sorted(
        (c, sum(own.issuperset(c) for own in sets)) for c in set(candidates)
    )


def test_itemsets_of_a_basket_with_millions_of_subsets(spark):
    # Made-up basket of 60 items: it has 50 million subsets of six items, of which three are counted.
    items = [f"i{k:02d}" for k in range(60)]
    sets = spark.createDataFrame([(1, items), (2, items[:6])], "session_id bigint, items array<string>")
    wanted = [items[:6], items[54:], items[10:15] + ["z"]]
    table = spark.createDataFrame([(c,) for c in wanted], "itemset array<string>")
    got = {tuple(r.itemset): r.support for r in I.count_itemsets(sets, table, 6).collect()}
    assert got == dict(zip(map(tuple, wanted), (2, 1, 0)))
