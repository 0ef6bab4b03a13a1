"""Property tests on random small graphs and corpora against brute-force definitions."""

import collections
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cooccur.operators import graph, text

graphs = st.dictionaries(
    st.integers(1, 12), st.lists(st.integers(1, 12), max_size=8), min_size=1, max_size=10
)


def brute_scores(adjacency):
    lists = {u: set(fs) - {u} for u, fs in adjacency.items()}
    counts = collections.Counter()
    for members in lists.values():
        for a, b in itertools.permutations(sorted(members), 2):
            counts[(a, b)] += 1
    return {p: c for p, c in counts.items() if p[1] not in lists.get(p[0], set())}


def edges_df(spark, adjacency):
    rows = [(u, f) for u, fs in adjacency.items() for f in set(fs) if f != u]
    return spark.createDataFrame(rows, "user_id bigint, friend_id bigint")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(adjacency=graphs, cell=st.integers(1, 4))
def test_scores_match_brute_force_for_any_grid(spark, adjacency, cell):
    edges = edges_df(spark, adjacency)
    got = {(r.user_id, r.candidate_id): r.mutual_friends for r in graph.stranger_pair_scores(edges, cell).collect()}
    assert got == brute_scores(adjacency)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(adjacency=graphs)
def test_nobody_is_offered_themselves_or_a_friend(spark, adjacency):
    edges = edges_df(spark, adjacency)
    lists = {u: set(fs) for u, fs in adjacency.items()}
    for r in graph.recommend_from_edges(edges, 3).collect():
        assert r.user_id not in r.recommendations
        assert not set(r.recommendations) & lists.get(r.user_id, set())
        assert len(r.recommendations) <= 3


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(adjacency=graphs)
def test_counts_are_symmetric_on_a_symmetric_graph(spark, adjacency):
    sym = collections.defaultdict(set)
    for u, fs in adjacency.items():
        for f in fs:
            if f != u:
                sym[u].add(f)
                sym[f].add(u)
    edges = edges_df(spark, {u: list(fs) for u, fs in sym.items()} or {1: []})
    scores = {(r.user_id, r.candidate_id): r.mutual_friends for r in graph.stranger_pair_scores(edges).collect()}
    assert all(scores.get((b, a)) == c for (a, b), c in scores.items())


lines = st.lists(st.text(alphabet="ab AB.,\t\x0b ", max_size=20), min_size=1, max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(corpus=lines)
def test_word_counts_sum_to_total_and_split_only_at_ascii_separators(spark, corpus):
    df = spark.createDataFrame([(line,) for line in corpus], "line string")
    counts = {r.word: r.occurrences for r in text.word_count(df).collect()}
    expected = collections.Counter(
        t for line in corpus for t in line.replace("\t", " ").split(" ") if t
    )
    assert counts == dict(expected)
    assert text.total_words(df).first().input_words == sum(expected.values())
