"""Approximate counting with compact, mergeable summaries.

Every summary here is built per task and merged, so no task ever sees more
than its own input plus bounded summaries:

* distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), a
  fixed-size aggregation buffer combined map-side like any partial aggregate;
* point counts use a count-min sketch (Cormode and Muthukrishnan, 2005) built
  as a ``depth x width`` count table with ordinary grouping; its size depends
  only on the error parameters, so it is always safe to broadcast;
* heavy hitters use Misra-Gries summaries (Misra and Gries, 1982; merged as in
  Agarwal et al., "Mergeable summaries", 2012), one per partition, computed on
  Arrow batches with pandas and then added up with one small aggregation.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.session import cut_lineage

# Default log2 of the number of HyperLogLog buckets: 4,096 buckets give a
# relative standard error of about 1.6%.
HLL_LG_K = 12


# --------------------------------------------------------------------------
# Distinct counts


def distinct_estimate(df: DataFrame, column: str, lg_k: int = HLL_LG_K, name: str = "distinct") -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``column``."""
    return df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("bigint").alias(name)
    )


def distinct_estimate_by(
    df: DataFrame, key: str, column: str, lg_k: int = HLL_LG_K, name: str = "distinct"
) -> DataFrame:
    """Per ``key``, the estimated number of distinct non-null values of ``column``.

    Keys whose values are all null get no row.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(key)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("bigint").alias(name))
    )


# --------------------------------------------------------------------------
# Count-min sketch


def count_min_shape(epsilon: float, delta: float) -> tuple[int, int]:
    """(depth, width) so that estimates exceed the truth by at most epsilon*N w.p. 1-delta."""
    if not (0 < epsilon < 1 and 0 < delta < 1):
        raise ValueError("epsilon and delta must lie in (0, 1)")
    return math.ceil(math.log(1 / delta)), math.ceil(math.e / epsilon)


def _cells(values: DataFrame, column: str, depth: int, width: int, seed: int) -> DataFrame:
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    with_row = values.select(F.col(column).alias("value"), row)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("row"), F.col("value")), F.lit(width))
    return with_row.select("value", "row", bucket.alias("bucket"))


def count_min_sketch(
    values: DataFrame, column: str, epsilon: float, delta: float, seed: int = 0
) -> DataFrame:
    """The sketch as rows (row, bucket, count): at most depth x width rows.

    Each value is hashed once per row of the sketch; counting by cell is a
    partial aggregation whose output per task is bounded by the sketch size.
    """
    depth, width = count_min_shape(epsilon, delta)
    return (
        _cells(values.where(F.col(column).isNotNull()), column, depth, width, seed)
        .groupBy("row", "bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_min_estimates(
    keys: DataFrame, column: str, sketch: DataFrame, epsilon: float, delta: float, seed: int = 0
) -> DataFrame:
    """(column, estimate) for each distinct key: the smallest of its sketch cells.

    The sketch is broadcast, which is safe because its size is fixed by
    ``epsilon`` and ``delta`` alone.
    """
    depth, width = count_min_shape(epsilon, delta)
    cells = _cells(keys.select(column).distinct(), column, depth, width, seed)
    return (
        cells.join(F.broadcast(sketch), ["row", "bucket"], "left")
        .groupBy(F.col("value").alias(column))
        .agg(F.min(F.coalesce("count", F.lit(0))).cast("bigint").alias("estimate"))
    )


# --------------------------------------------------------------------------
# Heavy hitters


def _misra_gries(column: str, k: int):
    def summarise(batches):
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column]
            seen += len(values)
            counters = counters.add(values.value_counts(), fill_value=0)
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame(
            {"value": counters.index.astype(object), "count": counters.to_numpy(dtype="int64")}
        )
        total = pd.DataFrame({"value": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def heavy_hitters(values: DataFrame, column: str, phi: float, epsilon: float) -> DataFrame:
    """Values making up at least ``phi`` of all rows, with counts off by at most epsilon*N.

    Deterministic guarantees: every value with count >= phi*N is returned, no
    value with count < (phi - epsilon)*N is, and every returned estimate is
    within epsilon*N below the exact count.  Each partition keeps at most
    ceil(1/epsilon) counters; summaries of all partitions are summed, which
    keeps the total undercount below epsilon*N.  ``column`` must be a string.
    """
    if not (0 < epsilon < phi <= 1):
        raise ValueError("need 0 < epsilon < phi <= 1")
    k = math.ceil(1 / epsilon)
    summaries = values.select(F.col(column).cast("string").alias(column)).where(
        F.col(column).isNotNull()
    ).mapInPandas(_misra_gries(column, k), "value string, count bigint")
    # Stored once (at most ceil(1/epsilon) + 1 rows per partition) so the
    # total and the estimates both read it without a second pass.
    summaries = cut_lineage(summaries)
    total = summaries.where(F.col("value").isNull()).agg(F.sum("count"))
    estimates = (
        summaries.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.sum("count").cast("bigint").alias("estimate"))
    )
    return estimates.where(F.col("estimate") >= F.lit(phi - epsilon) * total.scalar()).select(
        F.col("value").alias(column), "estimate"
    )
