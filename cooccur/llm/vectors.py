"""Searches of a set of query vectors against all vectors, block by block.

Vectors and queries are split into blocks of bounded size.  Every pair of blocks
is one group of a shuffle, so no task needs more than two blocks in memory, and a
group returns only the best few hits of its queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 2048


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    sound = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, sound), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def best_of_blocks(
    vectors: DataFrame, queries: DataFrame, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], k: int, score: str
) -> DataFrame:
    """Run ``search`` on every pair of blocks and keep the ``k`` best hits of each query.

    Both inputs have the columns ``block`` and ``part`` that name the pair.
    ``search`` gets the vectors and the queries of one pair and returns
    ``query_id``, ``vec_id`` and ``score``, a column of type ``score``.  Ties go
    to the smaller ``vec_id``.
    """
    found = (
        vectors.groupBy("block", "part")
        .cogroup(queries.groupBy("block", "part"))
        .applyInPandas(search, f"query_id long, vec_id long, score {score}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_hits(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query, ties to the smaller id, leaving out a query's own row."""
    other = vec_ids != query_ids
    query_ids, vec_ids, scores = query_ids[other], vec_ids[other], scores[other]
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranked = query_ids[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return query_ids[order], vec_ids[order], scores[order]
