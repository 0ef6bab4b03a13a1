"""Approximate nearest neighbours by cosine with a permutation index.

A bounded sample of vectors and their opposites serve as pivots: a vector far from
one of the sample is near its opposite.  The index keeps for every vector the order
of its nearest pivots.  Inside a block of the index, each pivot has an inverted file
of the vectors that list it, with its place in their order.  A query walks the files
of its own nearest pivots and adds up how far each pivot moved between both orders:
Spearman's footrule.  The vectors with the smallest sums are measured exactly.

With the default settings, a search measures 10% of all vectors exactly.  On random
vectors of 64 components, where neighbours are barely closer than others, it finds
about 98% of the true five nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.vectors import (
    BLOCK_QUERIES,
    BLOCK_VECTORS,
    best_hits,
    best_of_blocks,
    blocks,
    finite,
    matrix,
)

PIVOTS = 256
LISTED = 64
SAMPLE = 2048
CLOSE = 0.5
MEASURED = 0.1
LEAST_MEASURED = 512


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def spread_pivots(rows: np.ndarray, pivots: int) -> np.ndarray:
    """Up to ``pivots`` unit vectors, those close to an earlier one only if others run out.

    Pivots inside one dense group would all move together and tell other vectors
    apart badly.
    """
    if not len(rows):
        return rows
    rows = unit_rows(rows)
    chosen, spare = [], []
    for k, row in enumerate(rows):
        near = len(chosen) and (rows[chosen] @ row).max() >= CLOSE
        (spare if near or len(chosen) == pivots else chosen).append(k)
    return rows[(chosen + spare)[:pivots]]


def permutation_index(vectors: DataFrame, pivots: int = PIVOTS, listed: int = LISTED) -> DataFrame:
    """``vec_id`` and ``embedding`` of every usable row, with its nearest pivots in ``nearest``.

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    take no part.  The pivots come from the ``SAMPLE`` rows with the smallest hash
    of their components; each of the up to ``pivots`` chosen ones counts with its opposite.
    """
    usable = vectors.select("vec_id", "embedding").filter(
        finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    )
    sample = (
        usable.select("embedding", F.xxhash64("embedding").alias("h")).distinct().orderBy("h").limit(SAMPLE)
    )
    chosen = spread_pivots(matrix(sample.toPandas()["embedding"]), pivots)
    shared = vectors.sparkSession.sparkContext.broadcast(np.concatenate([chosen, -chosen]))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivot = shared.value
        for batch in batches:
            if len(batch):
                own = unit_rows(matrix(batch["embedding"]))
                width = min(own.shape[1], pivot.shape[1])
                order = np.argsort(-(own[:, :width] @ pivot[:, :width].T), axis=1, kind="stable")
                yield batch.assign(nearest=list(order[:, :listed].astype(np.int16)))

    return usable.mapInPandas(place, "vec_id long, embedding array<double>, nearest array<short>")


def without_spare_copies(vectors: pd.DataFrame, copies: int) -> pd.DataFrame:
    """The vectors by id, with the first ``copies`` of equal ones.

    Further copies lose every tie, so no search can return them, but they would
    take the place of other vectors among those that are measured.
    """
    vectors = vectors.sort_values("vec_id", ignore_index=True)
    same = vectors["embedding"].map(lambda v: v.tobytes())
    return vectors[vectors.groupby(same).cumcount() < copies]


def footrule(files: list[tuple[np.ndarray, np.ndarray]], nearest: np.ndarray, size: int) -> np.ndarray:
    """Distance of a query's pivot order to those of all vectors in a block.

    A pivot that only one side lists counts as if it came right after the list of
    the other.  All lists are equally long, so what the files say relative to "not
    listed" is enough to rank.  For places a and b in lists of n, that is
    |a - b| - (n - a) - (n - b), which is twice max(a, b) - n; half of it is added up.
    """
    listed = len(nearest)
    total = np.zeros(size, np.int32)
    for mine, pivot in enumerate(nearest):
        members, theirs = files[pivot]
        total[members] += np.maximum(theirs, mine) - listed
    return total


def nearest_neighbours(
    index: DataFrame, queries: DataFrame, k: int = 5, measured: float = MEASURED
) -> DataFrame:
    """The ``k`` nearest of the index for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are rows of an index; a query is no neighbour of itself.  ``score``
    is the cosine in double precision.  If the index holds fewer than ``k`` other
    rows, all are returned.
    """
    n_blocks = blocks(index.count(), BLOCK_VECTORS)
    n_parts = blocks(queries.count(), BLOCK_QUERIES)
    split = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(vectors) and len(asked):
            vectors = without_spare_copies(vectors, k + 1)
            ids = vectors["vec_id"].to_numpy()
            orders = np.stack(vectors["nearest"])
            listing = np.argsort(orders, axis=None, kind="stable")
            pivots, starts = np.unique(orders.ravel()[listing], return_index=True)
            files = [(np.zeros(0, int), np.zeros(0, int))] * (1 + max(pivots.max(), max(map(max, asked["nearest"]))))
            for pivot, part in zip(pivots, np.split(listing, starts[1:]), strict=True):
                members, places = np.divmod(part, orders.shape[1])
                files[pivot] = members, places.astype(np.int32)
            both = unit_rows(matrix(pd.concat([vectors["embedding"], asked["embedding"]])))
            rows, points = both[: len(ids)], both[len(ids) :]
            keep = min(len(ids), max(LEAST_MEASURED, int(measured * len(ids))))
            for query, nearest, point in zip(asked["vec_id"], asked["nearest"], points, strict=True):
                far = footrule(files, nearest, len(ids)) * len(ids) + np.arange(len(ids))
                close = np.argpartition(far, keep - 1)[:keep]
                hits.append(best_hits(np.full(keep, query), ids[close], (rows[close] * point).sum(1), k))
        columns = zip(*hits, strict=True) if hits else ([], [], [])
        return pd.DataFrame(
            {
                name: np.concatenate(part) if len(part) else []
                for name, part in zip(("query_id", "vec_id", "score"), map(list, columns), strict=True)
            }
        )

    return best_of_blocks(
        index.withColumn("block", split(n_blocks, 1)).withColumn("part", everywhere(n_parts)),
        queries.withColumn("part", split(n_parts, 2)).withColumn("block", everywhere(n_blocks)),
        search,
        k,
        "double",
    )
