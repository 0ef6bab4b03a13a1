"""Plain-text sources and sinks: friend lists, baskets, corpora and the three result formats.

Readers return the same shapes as the Parquet tables, so every job runs on
either.  Lines end at LF only; a carriage return stays part of its line.

Lines get their byte offset, and baskets a number, without moving any text.  Each
task counts the bytes and lines of its own file splits as it reads them.  A first
scan has counted those of all splits, a small table with one row a split, which
tells how many come before.  Lines tile a file without gaps, so the two give the
exact place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cooccur.operators import graph
from cooccur.operators import itemsets as I

SPLIT = ["file", "block"]


def _raw_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def places_in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines with the ``bytes_before`` and ``lines_before`` them in their split.

    The rows of a split follow each other, possibly over several batches.
    """
    open_split, read_bytes, read_lines = None, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        file, block, line = (batch.column(name) for name in (*SPLIT, "line"))
        changed = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1]))
        first = np.append(0, np.flatnonzero(changed.to_numpy(zero_copy_only=False)) + 1)
        length = pc.binary_length(line).to_numpy().astype(np.int64) + 1
        total = np.append(0, np.cumsum(length))
        rows = np.diff(np.append(first, len(length)))
        before = total[:-1] - np.repeat(total[first], rows)
        number = np.arange(len(length)) - np.repeat(first, rows)
        if (file[0], block[0]) == open_split:
            before[: rows[0]] += read_bytes
            number[: rows[0]] += read_lines
        open_split, read_bytes, read_lines = (file[-1], block[-1]), int(before[-1] + length[-1]), int(number[-1]) + 1
        yield pa.RecordBatch.from_arrays(
            [file, block, line, pa.array(before), pa.array(number)], [*SPLIT, "line", "bytes_before", "lines_before"]
        )


def split_starts(splits: DataFrame) -> DataFrame:
    """Where each split (file, block, bytes, lines) starts: its first line's byte in the file, and number in all files."""
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_all = Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("bigint")
    return splits.select(
        *SPLIT,
        F.coalesce(F.sum("bytes").over(in_file), none).alias("first_byte"),
        F.coalesce(F.sum("lines").over(in_all), none).alias("first_line"),
    )


def _placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, offset, number, line): ``number`` counts the lines of all files, by file name and offset."""
    raw = _raw_lines(spark, path)
    splits = raw.groupBy(*SPLIT).agg(
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("lines")
    )
    schema = "file string, block bigint, line string, bytes_before bigint, lines_before bigint"
    # One row a split is always small enough to send to all tasks.
    placed = raw.mapInArrow(places_in_splits, schema).join(F.broadcast(split_starts(splits)), SPLIT)
    return placed.select(
        "file",
        (F.col("first_byte") + F.col("bytes_before")).alias("offset"),
        (F.col("first_line") + F.col("lines_before")).alias("number"),
        "line",
    )


def read_lines(
    spark: SparkSession, path: str, partitions: int | None = None, with_offsets: bool = True
) -> DataFrame:
    """(file, offset, line) for every line of a text file or folder of files.

    Without ``with_offsets`` the result is (file, line) and the text is read only
    once.  ``partitions`` repartitions the lines afterwards.
    """
    if with_offsets:
        out = _placed_lines(spark, path).select("file", "offset", "line")
    else:
        out = _raw_lines(spark, path).select("file", "line")
    return out.repartition(partitions) if partitions else out


def read_adjacency(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Adjacency (user_id, friends): one merged friend set per user of friend-list text files.

    Lines with no user are skipped.  A malformed line raises unless
    ``on_malformed="drop"``, which leaves it out.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError("on_malformed must be 'fail' or 'drop'")
    lines = read_lines(spark, path)
    if on_malformed == "fail":
        bad = graph.adjacency_quarantine(lines).select("file", "offset", "reason").first()
        if bad is not None:
            raise ValueError(f"malformed friend-list line at {bad.file}:{bad.offset} ({bad.reason})")
    return graph.friend_lists(graph.parse_adjacency_lines(lines)).select("user_id", "friends")


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Baskets (session_id, items) of space-separated item lines; blank lines are skipped.

    Text baskets have no id, so ``session_id`` is the line's number in all files
    together, by file name and place: the same in every run, and unique however
    large the files are.
    """
    lines = _placed_lines(spark, path)
    baskets = lines.select(F.col("number").alias("session_id"), I.split_items(F.col("line")).alias("items"))
    return baskets.where(F.size("items") > 0)


# --------------------------------------------------------------------------
# Sinks


def format_recommendations(recs: DataFrame) -> DataFrame:
    """``user<TAB>c1,c2,...`` lines, candidates in rank order."""
    ids = F.array_join(F.transform("recommendations", lambda c: c.cast("string")), ",")
    return recs.select(F.concat_ws("\t", F.col("user_id").cast("string"), ids).alias("value"))


def format_rules(rules: DataFrame) -> DataFrame:
    """``A -> B conf`` or ``A, B -> C conf`` lines.

    Confidence is rounded to 12 significant digits and printed as the
    shortest decimal of that double, so 1 prints as ``1.0``.
    """
    antecedent = F.col("antecedent")
    if isinstance(rules.schema["antecedent"].dataType, ArrayType):
        antecedent = F.array_join(antecedent, ", ")
    conf = F.format_string("%.12g", F.col("confidence")).cast("double").cast("string")
    return rules.select(
        F.concat(antecedent, F.lit(" -> "), F.col("consequent"), F.lit(" "), conf).alias("value")
    )


def format_word_counts(counts: DataFrame) -> DataFrame:
    """``word<TAB>count`` lines."""
    return counts.select(
        F.concat_ws("\t", F.col("word"), F.col("occurrences").cast("string")).alias("value")
    )


def write_lines(lines: DataFrame, path: str, mode: str = "error") -> None:
    """Write a one-column ``value`` DataFrame as text files, one line per row."""
    lines.write.mode(mode).option("lineSep", "\n").text(path)


def write_recommendations(recs: DataFrame, path: str, mode: str = "error") -> None:
    write_lines(format_recommendations(recs), path, mode)


def write_rules(rules: DataFrame, path: str, mode: str = "error") -> None:
    write_lines(format_rules(rules.orderBy(F.desc("confidence"), "antecedent", "consequent")), path, mode)


def write_word_counts(counts: DataFrame, path: str, mode: str = "error", sort: bool = True) -> None:
    """Write counts; with ``sort`` the files hold words in code point order, as a sorted shuffle does."""
    write_lines(format_word_counts(counts.orderBy("word") if sort else counts), path, mode)
