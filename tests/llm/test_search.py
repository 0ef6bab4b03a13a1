"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cooccur.llm.inner_products import largest_products, scaled_integers
from cooccur.llm.permutations import nearest_neighbours, permutation_index

SCHEMA = "vec_id long, embedding array<float>, length string"
ODD = [(900, None, ""), (901, [float("nan")] * 6, ""), (902, [None] * 6, ""), (903, [float("inf")] * 6, "")]


def made_vectors(count=300, size=6):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(count, size)) * rng.choice([0.1, 1, 4], (count, 1))
    rows[40:60] = rows[40]  # copies, so that ties occur
    return rows.astype(np.float32)


def ranked(scores, own, k=5):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


def test_products_match_brute_force(spark):
    rows = made_vectors()
    table = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(rows)] + ODD, SCHEMA)
    whole = table.select("vec_id", scaled_integers(F.col("embedding")).alias("embedding"))
    found = largest_products(whole, F.col("vec_id") % 20 == 0).collect()
    numbers = np.floor(256 * rows.astype(np.float64))
    for own in range(0, 300, 20):
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == own)
        scores = numbers @ numbers[own]
        assert mine == [(n, i, int(scores[i])) for n, i in enumerate(ranked(scores, own), 1)]
    assert len(found) == 75


def test_nearest_match_brute_force(spark):
    rows = made_vectors()
    table = spark.createDataFrame(
        [(k, v.tolist(), "") for k, v in enumerate(rows)] + ODD + [(904, [0.0] * 6, "")], SCHEMA
    )
    index = permutation_index(table)
    found = nearest_neighbours(index, index.filter("vec_id % 20 = 0")).collect()
    unit = rows / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    for own in range(0, 300, 20):
        mine = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == own]
        assert mine == ranked((unit @ unit[own]).round(12), own)


def test_index_finds_most_neighbours_among_many_vectors(spark):
    rows = np.random.default_rng(9).normal(size=(10_000, 64))
    table = spark.createDataFrame([(k, v.tolist(), "") for k, v in enumerate(rows)], SCHEMA)
    index = permutation_index(table)
    found = nearest_neighbours(index, index.filter("vec_id % 100 = 0")).collect()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = {(own, near) for own in range(0, 10_000, 100) for near in ranked(unit @ unit[own], own)}
    assert len(found) == len(true) == 500
    assert len(true & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.95 * len(true)


def test_small_and_empty_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], ""), (1, [2.0, 1.0], "")], SCHEMA)
    none = few.filter("vec_id > 5")
    assert [r["vec_id"] for r in largest_products(few, F.col("vec_id") == 0).collect()] == [1]
    assert largest_products(none, F.col("vec_id") == 0).isEmpty()
    for table, hits in ((few, 2), (none, 0)):
        index = permutation_index(table)
        assert nearest_neighbours(index, index).count() == hits
