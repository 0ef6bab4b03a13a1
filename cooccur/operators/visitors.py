"""Visitors whose browsing looks automated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WAKING_HOURS = 19
DAILY_VIEWS = 100


def automated_visitors(
    sessions: DataFrame, waking_hours: int = WAKING_HOURS, daily_views: int = DAILY_VIEWS
) -> DataFrame:
    """Visitors who start sessions in more hours of the day than a person is awake, and view much.

    ``sessions`` is (session_id, visitor_id, started_at, items array), one row per
    session.  The hours of all days count together; people who come back for months
    may cover them too, but do not view ``daily_views`` items on any day.  The other
    columns help to judge a case: its sessions, the views of its busiest day, and how
    many different items it views per view, which is high for a crawler.
    """
    known = sessions.where(F.col("visitor_id").isNotNull())
    day = F.floor(F.unix_seconds("started_at") / 86400).alias("day")
    hour = F.floor(F.unix_seconds("started_at") / 3600) % 24
    days = known.groupBy("visitor_id", day).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.size("items")).alias("entries"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), hour.cast("int"))).alias("hours"),
    )
    visitors = days.groupBy("visitor_id").agg(
        F.sum("sessions").alias("sessions"),
        F.max("entries").alias("busiest_day"),
        F.bit_count(F.bit_or("hours")).cast("int").alias("active_hours"),
        F.sum("entries").alias("entries"),
    )
    flagged = visitors.where((F.col("active_hours") > waking_hours) & (F.col("busiest_day") >= daily_views))
    items = (
        known.join(flagged.select("visitor_id"), "visitor_id", "left_semi")
        .select("visitor_id", F.explode("items").alias("item"))
        .distinct()
        .groupBy("visitor_id")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return flagged.join(items, "visitor_id", "left").select(
        "visitor_id",
        "sessions",
        "busiest_day",
        "active_hours",
        (F.coalesce("items", F.lit(0)) / F.nullif("entries", F.lit(0))).alias("different_items"),
    )
