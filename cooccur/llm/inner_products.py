"""Exact search for the largest inner products with buckets of similar length.

The product of two vectors is at most the product of their lengths.  The longest
vectors give every query a score that its k-th hit reaches at least.  Buckets of
vectors too short to reach it are skipped before any data moves.  In the others,
that score and the bucket's length limit become a least cosine.  If it is high,
only vectors with a fitting value in the query's largest coordinate are multiplied;
otherwise only those that are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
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

SEEDS = 2048
BUCKETS_PER_DOUBLING = 4
BUCKETS = 64
COORDINATE_COSINE = 0.8
SLACK = 1e-9


def scaled_integers(vector: Column, factor: int = 256) -> Column:
    """Every component as ``floor(factor * x)``, with ``x`` in double precision."""

    def scaled(x: Column) -> Column:
        product = F.lit(float(factor)) * x.cast("double")
        small = F.abs(product) < float(1 << 53)  # larger doubles are whole numbers already
        return F.when(small, F.floor(product).cast("double")).otherwise(product)

    return F.transform(vector, scaled)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding`` with whole numbers as components;
    ``score`` is exact while products stay below 2 ** 53, and null beyond 64 bits.  ``is_query`` marks the
    rows to search for; each is compared with every row but itself.  Rows that are
    null or hold null or non-finite components take no part.  Ties go to the
    smaller ``vec_id``; if there are fewer than ``k`` other rows, all are returned.
    """
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    usable = vectors.filter(finite(F.col("embedding"))).select(
        "vec_id", "embedding", length.alias("length"), is_query.alias("is_query")
    )
    n, n_queries, longest = usable.select(
        F.count("*"), F.count(F.when(F.col("is_query"), 1)), F.max("length")
    ).first()
    n_blocks, n_parts = blocks(n, BLOCK_VECTORS), blocks(n_queries, BLOCK_QUERIES)
    shrunk = F.log2(F.lit(longest or 1.0) / F.greatest("length", F.lit(1e-300)))
    usable = usable.withColumn(
        "bucket", F.least(F.floor(shrunk * BUCKETS_PER_DOUBLING), F.lit(BUCKETS - 1)).cast("int")
    )
    limits = {row[0]: row[1] for row in usable.groupBy("bucket").agg(F.max("length")).collect()}
    seeds = usable.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "embedding").toPandas()
    shared = vectors.sparkSession.sparkContext.broadcast((seeds["vec_id"].to_numpy(), matrix(seeds["embedding"])))

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seed_ids, seed_rows = shared.value
        for batch in batches:
            if not len(batch):
                continue
            asked = matrix(batch["embedding"])
            width = min(asked.shape[1], seed_rows.shape[1])
            scores = asked[:, :width] @ seed_rows[:, :width].T
            scores[batch["vec_id"].to_numpy()[:, None] == seed_ids] = -np.inf
            enough = scores.shape[1] >= k
            least = np.partition(scores, -k, axis=1)[:, -k] if enough else np.full(len(batch), -np.inf)
            yield batch.assign(least=least)

    split = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    everywhere = lambda first, n: F.explode(F.sequence(first, first + (n - 1)))
    reach = [F.struct(F.lit(b).alias("bucket"), F.lit(limit).alias("limit")) for b, limit in limits.items()]
    reach = F.array(*reach) if reach else F.array().cast("array<struct<bucket:int,limit:double>>")
    queries = (
        usable.filter("is_query")
        .select("vec_id", "embedding", "length")
        .mapInPandas(with_floor, "vec_id long, embedding array<double>, length double, least double")
        .withColumn("reach", F.explode(reach))
        .filter(F.col("length") * F.col("reach.limit") * (1 + SLACK) >= F.col("least"))
        .withColumn("part", split(n_parts, 2))
        .withColumn("block", everywhere(F.col("reach.bucket") * n_blocks, n_blocks))
        .select("block", "part", "vec_id", "embedding", "length", "least", "reach.limit")
    )

    def search(bucket: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        hits = []
        if len(bucket) and len(asked):
            bucket = bucket.sort_values("length", ascending=False)
            ids, lengths = bucket["vec_id"].to_numpy(), bucket["length"].to_numpy()
            both = matrix(pd.concat([bucket["embedding"], asked["embedding"]]))
            rows, points = both[: len(ids)], both[len(ids) :]
            for query, own, least, limit, point in zip(
                asked["vec_id"], asked["length"], asked["least"], asked["limit"], points, strict=True
            ):
                chosen: slice | np.ndarray = slice(None)
                cosine = least / (own * limit) * (1 - SLACK) if own * limit else 0.0
                if COORDINATE_COSINE <= cosine <= 1:
                    axis = np.abs(point).argmax()
                    middle = cosine * point[axis] / own
                    spread = np.sqrt((1 - cosine**2) * max(0.0, 1 - (point[axis] / own) ** 2)) + SLACK
                    value = rows[:, axis] / np.maximum(lengths, SLACK)
                    side = np.sign(point[axis])  # values beyond the query's own side of the band fit as well
                    chosen = np.flatnonzero(side * value >= side * middle - spread)
                elif own and least > 0:
                    chosen = slice(0, np.searchsorted(-lengths, -least / own * (1 - SLACK), "right"))
                scores = rows[chosen] @ point
                good = scores >= least
                near, scores = ids[chosen][good], scores[good]
                hits.append(best_hits(np.full(len(near), query), near, scores, k))
        columns = [np.concatenate(part) for part in zip(*hits, strict=True)] if hits else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    stored = (
        usable.withColumn("block", F.col("bucket") * n_blocks + split(n_blocks, 1))
        .withColumn("part", everywhere(F.lit(0), n_parts))
        .select("block", "part", "vec_id", "embedding", "length")
    )
    hits = best_of_blocks(stored, queries, search, k, "double")
    return hits.withColumn("score", F.col("score").try_cast("long"))
