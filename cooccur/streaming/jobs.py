"""Streaming jobs: each reads a table as a stream and keeps a result table current.

Every job takes the input table path, an output folder and a checkpoint
folder, processes whatever input is available and returns once it has caught
up.  Calling it again with the same folders resumes: committed micro-batches
are not processed again and a half-finished one is replayed, so nothing is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import events as E
from cooccur.operators import itemsets as I
from cooccur.operators import text as T
from cooccur.streaming import core
from cooccur.streaming.windows import WindowedTable, all_windows, published_windows, run_windows

SESSION_COLUMNS = ["session_id", "visitor_id", "started_at", "received_at"]


def ingest_sessions(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each session once to a basket table at ``output``; returns the table.

    Sessions are parsed as by :func:`cooccur.operators.itemsets.parse_sessions`
    but blank ones are kept.  A redelivery is recognised by its session id
    however late it comes, so the de-duplication state keeps every id seen.
    """
    stream = core.table_stream(spark, source, max_files_per_trigger).select(
        *SESSION_COLUMNS, I.split_items(F.col("items")).alias("items")
    )
    writer = stream.dropDuplicates(["session_id"]).writeStream.format("parquet").outputMode("append")
    core.run_until_caught_up(writer, checkpoint, output)
    return spark.read.parquet(output)


def hourly_item_views(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness_seconds: int = 7200,
    max_files_per_trigger: int | None = None,
    complete: bool = False,
) -> DataFrame:
    """Sessions viewing each item per hour of session start: (window_start, item, sessions).

    A session counts when it arrived at most ``lateness_seconds`` after its hour
    ended, whenever its file is delivered.  An hour's rows are published below ``output``
    as soon as it closes, and corrected if a session turns up later; read them with
    :func:`cooccur.streaming.windows.published_windows`.  Hours that are still open are
    left out unless the input is ``complete``.
    """
    stream = core.table_stream(spark, source, max_files_per_trigger).select(
        "session_id",
        "started_at",
        "received_at",
        F.array_distinct(I.split_items(F.col("items"))).alias("items"),
    )
    table = WindowedTable(output, ["session_id"], _item_sessions)
    run_windows(stream, "started_at", "received_at", table, checkpoint, lateness_seconds=lateness_seconds)
    return all_windows(spark, table) if complete else published_windows(spark, output)


def _item_sessions(sessions: DataFrame) -> DataFrame:
    return (
        sessions.select("window_start", F.explode("items").alias("item"))
        .groupBy("window_start", "item")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def hourly_friend_adds(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness_seconds: int = 7200,
    max_files_per_trigger: int | None = None,
    complete: bool = False,
) -> DataFrame:
    """Valid ``add`` events and distinct acting users per hour: (window_start, adds, users).

    Events are validated as in :func:`cooccur.operators.events.valid_events`.
    Lateness and open hours are as in :func:`hourly_item_views`.  Distinct users are
    counted by a first aggregation per (hour, user) whose rows the second one
    counts, so no hour ever holds a set of users.
    """
    stream = core.table_stream(spark, source, max_files_per_trigger).select(*E.EVENT_COLUMNS)
    table = WindowedTable(output, ["event_id"], _adds_and_users)
    run_windows(stream, "event_time", "received_at", table, checkpoint, lateness_seconds=lateness_seconds)
    return all_windows(spark, table) if complete else published_windows(spark, output)


def _adds_and_users(events: DataFrame) -> DataFrame:
    adds = (
        events.withColumn("action", E.normalized_action(F.col("action")))
        .withColumn("reason", E.rejection_reason())
        .where(F.col("reason").isNull() & (F.col("action") == E.ADD))
    )
    per_user = adds.groupBy("window_start", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("adds"), F.count(F.lit(1)).alias("users")
    )


def streaming_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    case_sensitive: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Word counts of all lines seen so far; the stored table is complete after every micro-batch.

    The running counts live in the stream's state.  Each micro-batch writes only the
    words whose counts changed; :func:`core.read_current` gives the whole table.
    """
    lines = core.table_stream(spark, source, max_files_per_trigger).select("line")
    counts = T.word_count(lines, case_sensitive=case_sensitive)

    def publish(batch: DataFrame, batch_id: int) -> None:
        core.write_changes(batch, output, batch_id, ["word"])

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    core.run_until_caught_up(writer, checkpoint)
    return core.read_current(spark, output, ["word"])


def ingest_friend_events(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Stream change events into an events table and a quarantine table; returns both.

    Each event_id is stored once, in ``output/events`` with its normalised
    action when it is valid and in ``output/quarantine`` with the reason
    otherwise.  Redeliveries are recognised by event_id however late they
    come.  Every micro-batch writes its rows to folders named by its batch
    id, so a replayed batch replaces its own rows instead of adding them again.
    """
    stream = core.table_stream(spark, source, max_files_per_trigger).select(*E.EVENT_COLUMNS)
    once = stream.dropDuplicates(["event_id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        classified = E.classify_events(batch).cache()
        classified.where(F.col("reason").isNull()).select(*E.EVENT_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{output}/events/batch={batch_id:012d}")
        classified.where(F.col("reason").isNotNull()).select("event_id", "reason").write.mode(
            "overwrite"
        ).parquet(f"{output}/quarantine/batch={batch_id:012d}")
        classified.unpersist()

    core.run_until_caught_up(once.writeStream.foreachBatch(store), checkpoint)
    events = spark.read.parquet(f"{output}/events").drop("batch")
    quarantine = spark.read.parquet(f"{output}/quarantine").drop("batch")
    return events, quarantine
