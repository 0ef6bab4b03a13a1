"""Event-time windows that count every record that arrives by a fixed rule.

A record belongs to the window of its event time.  It counts if its arrival time
is at most ``lateness`` after the window ends.  That rule depends on the record
alone, so the order in which files are delivered never matters.

Records that count are stored as they come, each micro-batch in a folder of its
own; a replayed batch replaces its folder.  A window is published by the micro-batch
that brings an arrival time past its closing time.  A record that is delivered after
that still counts: its micro-batch publishes the window anew.  Readers take the
newest rows of every window, and only from micro-batches that are complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.streaming import core


def _seconds(n: int):
    return F.expr(f"INTERVAL {int(n)} SECONDS")


@dataclass(frozen=True)
class WindowedTable:
    """A table of windows below ``output``.

    ``count`` turns records with a ``window_start`` into the table's rows, which keep that
    column.  Records with equal ``keys`` are redeliveries and reach it once.
    """

    output: str
    keys: list[str]
    count: Callable[[DataFrame], DataFrame]

    def counted(self, records: DataFrame) -> DataFrame:
        return self.count(records.dropDuplicates(self.keys))

    def records(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.output}/records")

    def clock(self, spark: SparkSession, before_batch: int | None = None):
        """The latest arrival time seen so far, or before a micro-batch."""
        seen = spark.read.parquet(f"{self.output}/clock")
        if before_batch is not None:
            seen = seen.where(F.col("batch") < before_batch)
        return seen.agg(F.max("clock")).first()[0]


def _publish(spark: SparkSession, table: WindowedTable, batch_id: int) -> None:
    """Write the rows of all windows that a stored micro-batch closed or corrected."""
    before, now = table.clock(spark, batch_id), table.clock(spark)
    closed = table.records(spark).where(F.col("window_close") <= F.lit(now))
    due = closed
    if before is not None:
        due = closed.where(F.col("window_close") > F.lit(before))
        late = closed.where((F.col("batch") == batch_id) & (F.col("window_close") <= F.lit(before)))
        oldest = late.agg(F.min("window_start")).first()[0]
        if oldest is not None:
            known = closed.where(F.col("window_start").between(F.lit(oldest), F.lit(before)))
            known = known.where(F.col("window_close") <= F.lit(before))
            due = due.unionByName(known.join(late.select("window_start").distinct(), "window_start", "left_semi"))
    core.write_version(table.counted(due), f"{table.output}/published", batch_id)


def run_windows(
    stream: DataFrame,
    event_time: str,
    arrival_time: str,
    table: WindowedTable,
    checkpoint: str,
    window_seconds: int = 3600,
    lateness_seconds: int = 7200,
) -> None:
    """Process all available records, publishing windows as they close.

    Windows are aligned to whole multiples of ``window_seconds`` since the
    epoch (whole UTC hours by default).
    """
    window = F.window(event_time, f"{window_seconds} seconds")

    def store(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("window_start", window.start).withColumn(
            "window_close", window.end + _seconds(lateness_seconds)
        )
        counted = dated.where(F.col(arrival_time) <= F.col("window_close"))
        counted.write.mode("overwrite").parquet(f"{table.output}/records/batch={batch_id}")
        clock = dated.agg(F.max(arrival_time).alias("clock"))
        clock.write.mode("overwrite").parquet(f"{table.output}/clock/batch={batch_id}")
        _publish(batch.sparkSession, table, batch_id)

    core.run_until_caught_up(stream.writeStream.foreachBatch(store), checkpoint)


def published_windows(spark: SparkSession, output: str) -> DataFrame:
    """The newest rows of every published window; readable at any time while the stream runs."""
    rows = core.read_recorded(spark, f"{output}/published")
    newest = rows.groupBy("window_start").agg(F.max(core.VERSION).alias(core.VERSION))
    return rows.join(newest, ["window_start", core.VERSION], "left_semi").drop(core.VERSION)


def all_windows(spark: SparkSession, table: WindowedTable) -> DataFrame:
    """Published windows and those still open, for input that is complete."""
    still_open = table.records(spark).where(F.col("window_close") > F.lit(table.clock(spark)))
    return published_windows(spark, table.output).unionByName(table.counted(still_open))
