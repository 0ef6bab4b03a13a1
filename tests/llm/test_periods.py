"""Runs against a search over every start and period, and collapsed texts."""

from __future__ import annotations

import random

import numpy as np

from cooccur.llm.periods import periodic_runs, with_periodic_runs


def every_run(words):
    """All runs by comparing the words at every distance; smaller periods come first."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(s <= start and start + length <= s + n and period % q == 0 for s, n, q in found)
            if length >= max(6, 4 * period) and not inside:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts(rng):
    """Random words over small alphabets, blocks repeated with and without flaws, and nested repeats."""
    yield from ([rng.randrange(size) for _ in range(rng.randrange(80))] for size in (1, 2, 2, 3, 4) for _ in range(120))
    for _ in range(200):
        block = [rng.randrange(30) for _ in range(rng.randrange(1, 12))]
        words = [rng.randrange(30) for _ in range(rng.randrange(9))] + block * rng.randrange(2, 12)
        words = words[: rng.randrange(len(words)) + 1] * rng.choice([1, 1, 5])
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = 99
        yield words


def test_finds_every_run():
    given = list(texts(random.Random(3)))
    number = np.repeat(np.arange(len(given)), [len(words) for words in given])
    first = np.searchsorted(number, np.arange(len(given)))
    found = {k: [] for k in range(len(given))}
    for start, length, period in periodic_runs(number, np.array(sum(given, []))).T:
        found[number[start]].append((start - first[number[start]], length, period))
    assert [found[k] for k in range(len(given))] == [every_run(words) for words in given]
    assert sum(map(len, found.values())) > 400


def test_long_repeats():
    words = np.array([*range(1000)] * 300 + [5] * 100_000 + [*range(50_000)])
    found = periodic_runs(np.zeros(len(words), np.int64), words).T.tolist()
    assert found == [[0, 300_000, 1000], [300_000, 100_000, 1]]


def test_collapsed_text_and_odd_rows(spark):
    rows = [
        (1, "Say  it\tagain and it\tagain and it again and it again and\nstop .", "own"),
        (2, None, "own"),
        (2, None, "own"),
        (3, " \n ", None),
        (None, "no no no no no no No", None),
        (4, "long tale " * 100_000, None),
    ]
    found = with_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert [(row["doc_id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in found] == [
        (1, [(1, 12, 3)], "Say it again and stop ."),
        (2, [], ""),
        (2, [], ""),
        (3, [], ""),
        (None, [(0, 6, 1)], "no No"),
        (4, [(0, 200_000, 2)], "long tale"),
    ]
    assert with_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
