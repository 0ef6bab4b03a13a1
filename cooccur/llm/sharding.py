"""Shuffling documents into shards by a permutation of their row numbers.

Rows are numbered in the order of their keys.  A Feistel network then permutes the
numbers: it writes a number as a row and a column of a nearly square grid and, round
by round, moves one of them by a hash of the other.  The grid may have a few places
more than there are rows.  A number that lands on one of those is permuted again
until it lands on a row (cycle walking), which keeps the whole a permutation.

The permuted number gives shard and slot: rows are dealt to the shards in turn.  So
sizes differ by one row at most, and :meth:`Shuffle.place` tells where any row is
without reading data.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooccur.session import store_table

ROUNDS = 6
SPARK_HASH_SEED = 42
PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


@dataclass(frozen=True)
class Shuffle:
    """A reproducible order of ``rows`` rows; another ``seed`` gives another order."""

    rows: int
    seed: int = 0

    @property
    def grid(self) -> tuple[int, int]:
        """Rows and columns of the grid that the numbers are written in."""
        height = max(1, math.isqrt(max(self.rows - 1, 0)) + 1)
        return height, max(1, -(-self.rows // height))

    @property
    def rounds(self) -> list[tuple[int, int]]:
        """The hash key of every round, and the size of the side that it moves."""
        return [(self.seed * ROUNDS + k, self.grid[k % 2]) for k in range(ROUNDS)]

    def permuted_once(self, number: int) -> int:
        moved, fixed = divmod(number, self.grid[1])
        for key, size in self.rounds:
            inner = xxhash.xxh64_intdigest(struct.pack("<q", fixed), SPARK_HASH_SEED)
            mixed = xxhash.xxh64_intdigest(struct.pack("<q", key), inner)
            signed = mixed - (mixed >> 63 << 64)
            moved, fixed = fixed, (moved + signed % size) % size
        return moved * self.grid[1] + fixed

    def place(self, number: int) -> int:
        """Where the row with this number comes in the shuffled order."""
        number = self.permuted_once(number)
        while number >= self.rows:
            number = self.permuted_once(number)
        return number

    def longest_walk(self) -> int:
        """How often a number must be permuted until every row has its place.

        Only places of the grid beyond the last row cause another step.  There are
        fewer of them than the grid is high, so all are followed here.
        """
        height, width = self.grid
        longest = 0
        for number in range(self.rows, height * width):
            steps = 1
            while (number := self.permuted_once(number)) >= self.rows:
                steps += 1
                if steps > height:  # a cycle without any row, which no row ever enters
                    steps = 0
                    break
            longest = max(longest, steps)
        return longest + 1

    def placed(self, number: Column) -> Column:
        """:meth:`place` as a column expression."""
        width = self.grid[1]
        rounds = F.array(
            *(F.struct(F.lit(key).cast("long").alias("key"), F.lit(size).cast("long").alias("size")) for key, size in self.rounds)
        )

        def turn(sides: Column, this: Column) -> Column:
            drawn = F.pmod(F.xxhash64(sides["fixed"], this["key"]), this["size"])
            return F.struct(
                sides["fixed"].alias("moved"), F.pmod(sides["moved"] + drawn, this["size"]).alias("fixed")
            )

        def once(number: Column) -> Column:
            sides = F.struct(
                ((number - F.pmod(number, F.lit(width))) / width).cast("long").alias("moved"),
                F.pmod(number, F.lit(width)).cast("long").alias("fixed"),
            )
            return F.aggregate(rounds, sides, turn, lambda last: last["moved"] * width + last["fixed"])

        steps = F.sequence(F.lit(1), F.lit(self.longest_walk()))
        return F.aggregate(
            steps, number.cast("long"), lambda at, step: F.when((step > 1) & (at < self.rows), at).otherwise(once(at))
        )


def numbered(documents: DataFrame, key: str) -> DataFrame:
    """``_row``, all columns of a row, and ``_number``, its place from 0 in the order of ``key``.

    Rows with equal keys are ordered by a hash of their contents, so that only rows that
    are equal in everything can change places.  The range sort cuts groups of equal keys,
    however large, between tasks.  Each task numbers its own rows, and one number a task
    tells how many rows come before.
    """
    comparable = [name for name, kind in documents.dtypes if "map<" not in kind and kind != "variant"]
    order = ["_key", "_content", "_read"]
    rows = documents.select(
        F.struct("*").alias("_row"),
        F.col(key).alias("_key"),
        F.xxhash64(*comparable).alias("_content"),
        F.monotonically_increasing_id().alias("_read"),
    )
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = store_table(rows.select("_row", F.monotonically_increasing_id().alias("_at")), "rows-in-order")
    part = F.shiftright("_at", PARTITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    parts = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    own = F.col("_at") - F.shiftleft("_part", PARTITION_BITS)
    return (
        rows.withColumn("_part", part)
        .join(F.broadcast(parts), "_part")
        .select("_row", (F.col("_before") + own).alias("_number"))
    )


def with_shards(documents: DataFrame, shards: int, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``documents`` in random order over ``shards`` shards, as the columns ``shard`` and ``slot``.

    Slots count from 0 in every shard without gaps, and shards differ by one row at
    most.  The same rows, ``shards`` and ``seed`` give the same places however the input
    is stored.  Repeated rows and those with a null key or text have places of their own;
    with fewer rows than shards, the last shards stay empty.  Columns of the same names
    are replaced; all others stay.
    """
    rows = numbered(documents.drop("shard", "slot"), key)
    place = Shuffle(rows.count(), seed).placed(F.col("_number"))
    shard = F.pmod("_place", F.lit(shards))
    return rows.withColumn("_place", place).select(
        "_row.*", shard.cast("int").alias("shard"), ((F.col("_place") - shard) / shards).cast("long").alias("slot")
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of :func:`with_shards` as Parquet files in the order of their slots.

    ``shard=S/file=K`` holds one file with the slots from ``K * rows_per_file`` on, so a
    reader can go to any slot, and no task holds more rows than a file.
    """
    slot = F.col("slot")
    files = sharded.withColumn("file", ((slot - F.pmod(slot, F.lit(rows_per_file))) / rows_per_file).cast("long"))
    ordered = files.repartition("shard", "file").sortWithinPartitions("shard", "file", "slot")
    ordered.write.partitionBy("shard", "file").parquet(path)
