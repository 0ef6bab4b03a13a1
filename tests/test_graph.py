"""Friend-graph operators on small made-up graphs with known answers."""

import pytest
from pyspark.sql import functions as F

from cooccur.operators import graph
from tests.oracle import rows


def lines_df(spark, text_lines):
    return spark.createDataFrame(
        [("g.txt", i, line) for i, line in enumerate(text_lines)], "file string, offset bigint, line string"
    )


def edges_of(spark, adjacency: dict):
    lines = [f"{u}\t{','.join(map(str, fs))}" for u, fs in adjacency.items()]
    return graph.friend_edges(graph.parse_adjacency_lines(lines_df(spark, lines)))


def recs(spark, adjacency, n=10, cell=graph.DEFAULT_CELL):
    out = graph.recommend_from_edges(edges_of(spark, adjacency), n, cell)
    return {r.user_id: list(r.recommendations) for r in out.collect()}


# A seven-user graph with nine friendships, listed from both sides.
TINY = {5: [8, 9, 10], 6: [8, 11], 8: [5, 6], 9: [5, 11, 12], 10: [5, 12], 11: [6, 9, 12], 12: [9, 10, 11]}


def test_tiny_graph_top10_and_top2(spark):
    assert recs(spark, TINY) == {
        5: [12, 6, 11], 6: [5, 9, 12], 8: [9, 10, 11], 9: [10, 6, 8],
        10: [9, 8, 11], 11: [5, 8, 10], 12: [5, 6],
    }
    assert recs(spark, TINY, n=2) == {
        5: [12, 6], 6: [5, 9], 8: [9, 10], 9: [10, 6], 10: [9, 8], 11: [5, 8], 12: [5, 6],
    }


def test_diamond_keeps_every_copy_of_surviving_pairs(spark):
    diamond = {1: [2, 3], 2: [1, 3, 4], 3: [1, 2, 4], 4: [2, 3]}
    scores = graph.stranger_pair_scores(edges_of(spark, diamond))
    assert rows(scores.collect()) == [(1, 4, 2), (4, 1, 2)]


def test_triangle_has_no_rows_but_empty_lists_for_all_users(spark):
    triangle = {1: [2, 3], 2: [1, 3], 3: [1, 2]}
    edges = edges_of(spark, triangle)
    assert graph.recommend_from_edges(edges).count() == 0
    everyone = graph.with_all_users(graph.recommend_from_edges(edges), edges.select("user_id").distinct())
    assert rows(everyone.collect()) == [(1, ()), (2, ()), (3, ())]


def test_star_ties_go_to_smaller_ids(spark):
    star = {0: list(range(1, 13)), **{i: [0] for i in range(1, 13)}}
    got = recs(spark, star)
    assert got[1] == list(range(2, 12))
    assert got[12] == list(range(1, 11))
    assert 0 not in got


def test_one_sided_listing_is_not_made_symmetric(spark):
    assert recs(spark, {1: [2, 3], 2: [3]}) == {3: [2]}


def test_repeated_friend_counts_once(spark):
    scores = graph.stranger_pair_scores(edges_of(spark, {1: [2, 2, 3]}))
    assert rows(scores.collect()) == [(2, 3, 1), (3, 2, 1)]


@pytest.mark.parametrize("cell", [1, 3, 7])
def test_grid_split_of_long_lists_changes_nothing(spark, cell):
    hubs = {100: list(range(1, 30)), 200: list(range(10, 40)), 5: [100, 200], 7: [100]}
    for i in range(1, 40):
        hubs.setdefault(i, [])
    hubs = {u: fs for u, fs in hubs.items() if fs}
    edges = edges_of(spark, hubs)
    split = graph.mutual_friend_counts(edges, cell)
    plain = graph.count_pairs(graph.drop_self_pairs(graph.two_hop_pairs(edges)))
    flagged = graph.flag_existing_friends(plain, edges)
    assert rows(split.collect()) == rows(
        flagged.select("user_id", "candidate_id", F.col("mutual_friends").cast("bigint"), "is_friend").collect()
    )


@pytest.mark.parametrize("cell", [2, 2048])
@pytest.mark.parametrize("per_task", [20, 4_000_000])
def test_splitting_lists_and_busy_users_changes_no_score(spark, monkeypatch, cell, per_task):
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", per_task)
    # User 1 is in every list; user 60 has a list of one; some members list each other.
    edges = edges_of(spark, {u: [1, *range(u + 1, u + 9)] for u in range(2, 30)} | {1: [5, 6], 60: [1]})
    pairs = graph.exclude_friends(graph.drop_self_pairs(graph.two_hop_pairs(edges)), edges)
    assert rows(graph.stranger_pair_scores(edges, cell).collect()) == rows(graph.count_pairs(pairs).collect())


def test_formulations_agree(spark):
    edges = edges_of(spark, TINY)
    pairs = graph.drop_self_pairs(graph.two_hop_pairs(edges))
    by_anti = graph.count_pairs(graph.exclude_friends(pairs, edges))
    tagged = graph.tagged_relations(edges, pairs)
    by_tags = graph.count_pairs(graph.exclude_tagged_friends(tagged))
    by_flag = graph.count_pairs(
        graph.flag_existing_friends(pairs, edges).where(~F.col("is_friend")).select("user_id", "candidate_id")
    )
    grid = graph.stranger_pair_scores(edges)
    want = rows(grid.collect())
    for other in (by_anti, by_tags, by_flag):
        assert rows(other.collect()) == want


def test_malformed_lines_are_classified(spark):
    # Made-up odd lines: blank, lone tab, missing user, bad friend, padding, third field.
    lines = ["", "\t", "\t1,2", "7\t1,n/a", " 8\t1, 2,\r", "9\t3\textra", "x"]
    classified = graph.classify_adjacency_lines(lines_df(spark, lines)).orderBy("offset")
    assert [r.status for r in classified.collect()] == [
        "ignored", "ignored", "ignored", "bad_friend", "kept", "kept", "ignored",
    ]
    parsed = graph.parse_adjacency_lines(lines_df(spark, lines))
    assert rows(parsed.select("user_id", "friends").collect()) == [(8, (1, 2)), (9, (3,))]


def test_sampled_scores_equal_exact_when_lists_are_short(spark):
    edges = edges_of(spark, TINY)
    sampled = graph.sampled_pair_scores(edges, full_list=100)
    exact = graph.stranger_pair_scores(edges)
    assert rows(sampled.select("user_id", "candidate_id", F.col("score").cast("bigint")).collect()) == rows(
        exact.collect()
    )
