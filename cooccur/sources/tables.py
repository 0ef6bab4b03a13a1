"""Access to the raw input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ADJACENCY_LINES = "adjacency_lines"
FRIEND_EVENTS = "friend_events"
SESSIONS = "sessions"
CORPUS_LINES = "corpus_lines"
CORPUS_LINES_NEXT = "corpus_lines_next"
SKIP_PATTERNS = "skip_patterns"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores over all of them.

    A small table stored as one file with one row group is read by a single
    task, which then parses, explodes and hashes every row alone.  Large
    tables already split into many partitions and pass through unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; Catalyst prunes its columns."""
    return spread(spark.read.parquet(table_path(base_dir, name)))
