"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words.  Its documents are laid side by side
on a line, each as long as its expected number of copies.  One random offset per
source shifts the line, and a document is taken once for every integer boundary
inside its stretch.  So a document expected 1.5 times comes once or twice, and
the copies of any run of documents differ from their expectation by less than one.

The line is built from blocks of documents of similar size.  Ranks inside a block
and the documents before it give each document its place, so no source is ever
sorted in one task.  Neighbours of similar size also keep the words taken close to
the target, whichever of them are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 64


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: float
) -> DataFrame:
    """The words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has a ``source`` and ``source_size`` per source.  Sources in code
    point order, null last, take the weights in turn.  They share ``total_share``
    of all words by weight, but none gives more than ``max_repeats`` times its
    own; what is left over goes to the others by weight.

    The sources that end at their limit are those that reach it first as the
    common level rises.  Of the levels that leave the next source below its limit,
    the highest is the first, and the one that shares all words.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    first = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = first.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    sharing = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    level = F.max(F.when(F.col("_fills_at") >= F.col("_level"), F.col("_level"))).over(everything)
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(total_share)))
        .withColumn("_fills_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_level", left / sharing)
        .withColumn("_common", level)
        .select(
            "source",
            "source_size",
            F.least("_limit", F.coalesce(F.col("_common") * F.col("_weight"), "_limit")).alias("target"),
        )
    )


def with_copies(
    documents: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    total_share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and its number of ``copies``.

    ``size`` is the number of words, 0 for a null text.  A source without words
    has target 0 and gives no copies.  Repeated rows are documents of their own.
    A null ``doc_id`` or ``source`` is a value like any other.  Columns with the
    names of the results are replaced; all others stay.  The same rows and seed
    give the same copies.
    """
    sized = (
        documents.drop("size", "source_size", "target", "copies")
        .withColumn("size", word_count(F.col("text")))
        .withColumn("_band", F.floor(F.log2(F.col("size") + 1) * 4))
        .withColumn("_slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES)))
        .withColumn("_tie", F.xxhash64("text"))
    )
    block = ("source", "_band", "_slice")
    blocks = sized.groupBy(*block).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(
        blocks.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, total_share, max_repeats
    )
    line = Window.partitionBy("source").orderBy("_band", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_rows").over(line), F.lit(0)))
    targets = targets.withColumnRenamed("source", "_target_of")
    blocks = blocks.join(targets, F.col("source").eqNullSafe(F.col("_target_of"))).select(
        *(blocks[name].alias(f"_of{name}") for name in block), "_before", "source_size", "target"
    )
    here = [F.col(name).eqNullSafe(F.col(f"_of{name}")) for name in block]
    rank = F.row_number().over(Window.partitionBy(*block).orderBy("size", "doc_id", "_tie"))
    expected = F.when(
        F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))
    ).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    end = F.col("_before") + F.col("_rank")
    crossed = F.floor(end * expected + offset) - F.floor((end - 1) * expected + offset)
    return (
        sized.withColumn("_rank", rank)
        .join(blocks, here[0] & here[1] & here[2])
        .withColumn("copies", crossed.cast("int"))
        .drop("_band", "_slice", "_tie", "_rank", "_before", *(f"_of{name}" for name in block))
    )


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as it was taken, with its own columns only."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("_row"))
    taken = with_copies(rows, **options).filter("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
