"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.session import store_table


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable, for all nodes but those smallest ones.

    ``edges`` has two columns of ids; direction, order and repeats do not matter.
    Every round first links each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to the smallest of them.  That keeps the
    number of edges and ends after a few rounds, when all edges lead to a smallest
    id.  Each round is stored in the shared folder, so plans stay short and a lost
    executor costs one round at most.
    """
    first, second = edges.columns
    edges = edges.select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("to")
    ).filter(F.col("node") > F.col("to"))
    edges = store_table(edges.distinct(), "edges")
    while True:
        both = edges.union(edges.select("to", "node"))
        lowest = both.groupBy("node").agg(F.min("to").alias("low"))
        edges = (
            both.join(lowest, "node")
            .filter(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("low", "node").alias("to"))
            .distinct()
        )
        lowest = edges.groupBy("node").agg(F.min("to").alias("low"))
        joined = edges.join(lowest, "node")
        edges = (
            joined.select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
            .filter(F.col("node") > F.col("to"))
            .distinct()
        )
        edges = store_table(edges, "components")
        ends = edges.select(F.col("to").alias("node")).distinct()
        repeats = edges.groupBy("node").count().filter("count > 1")
        if edges.join(ends, "node", "left_semi").isEmpty() and repeats.isEmpty():
            return edges.withColumnRenamed("to", "component")
