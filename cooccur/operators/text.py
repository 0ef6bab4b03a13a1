"""Corpus operators: case folding, pattern removal, tokenizing and word counts.

``Lines`` is (file, offset, line) or any DataFrame with a ``line`` column; the
steps that transform lines keep every other column.  Each line is processed
on its own, in this order: optional lower-casing, then deletion of every match
of each skip pattern in turn, then splitting into tokens at spaces, tabs,
line feeds, carriage returns and form feeds.  Punctuation stays attached.

Case folding is Spark's ``lower``: the Unicode default full case mapping,
independent of the machine's locale, including the final-sigma rule.  Skip
patterns are Java regular expressions evaluated by ``regexp_replace``; they
are validated on the driver, where the short pattern list is collected once
and embedded in the plan as literals, so every executor receives it with the
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.functions.columns import TOKEN_SEPARATORS, folded, tokens, valid_java_regex


@dataclass(frozen=True)
class SkipPattern:
    """One regular expression and where it was first read."""

    pattern: str
    file: str
    line_no: int


class InvalidPatternError(ValueError):
    """A skip pattern that is not a valid Java regular expression, or an unreadable file."""


# --------------------------------------------------------------------------
# Line transformations


def fold_case(lines: DataFrame, column: str = "line") -> DataFrame:
    """Lower-case ``column`` by Unicode's rules."""
    return lines.withColumn(column, folded(F.col(column)))


def strip_patterns(
    lines: DataFrame, patterns: list[SkipPattern] | list[str], column: str = "line"
) -> DataFrame:
    """Delete every match of each pattern in turn; an empty pattern changes nothing."""
    line = F.col(column)
    for p in patterns:
        text = p.pattern if isinstance(p, SkipPattern) else p
        if text:
            line = F.regexp_replace(line, F.lit(text), F.lit(""))
    return lines.withColumn(column, line)


def clean_lines(
    lines: DataFrame, case_sensitive: bool = True, patterns: list[SkipPattern] | None = None
) -> DataFrame:
    """Fold (unless ``case_sensitive``) and strip patterns, line by line."""
    out = lines if case_sensitive else fold_case(lines)
    return strip_patterns(out, patterns or [])


def tokenize(lines: DataFrame) -> DataFrame:
    """Tokens: one row per whitespace-delimited token, as column ``word``."""
    return lines.select(F.explode(tokens(F.col("line"))).alias("word"))


def corpus_tokens(lines: DataFrame) -> DataFrame:
    """(file, offset, position, word): every token with its place in its line."""
    return lines.select(
        "file", "offset", F.posexplode(tokens(F.col("line"))).alias("position", "word")
    ).select("file", "offset", F.col("position").cast("int").alias("position"), "word")


# --------------------------------------------------------------------------
# Counting


def count_tokens(tokens_df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Counts: occurrences of each word (per ``by`` columns), partial then final."""
    return tokens_df.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def total_words(lines: DataFrame) -> DataFrame:
    """One row: the number of tokens over all lines, without exploding them."""
    n = F.size(F.split(F.col("line"), TOKEN_SEPARATORS)) - F.size(
        F.filter(F.split(F.col("line"), TOKEN_SEPARATORS), lambda t: t == "")
    )
    return lines.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("input_words"))


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Number of lines per input file, blank lines included."""
    return lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines"))


def sort_word_counts(counts: DataFrame) -> DataFrame:
    """Counts ordered by word, in code point order."""
    return counts.orderBy("word")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with ``rank``; ties go to the smaller word.

    Plans as a per-task top-k followed by one small merge.
    """
    order = [F.desc("occurrences"), F.asc("word")]
    best = counts.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "occurrences")


def word_count(
    lines: DataFrame,
    case_sensitive: bool = True,
    patterns: list[SkipPattern] | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Word frequencies of a corpus: (word, occurrences), or per ``by`` columns."""
    cleaned = clean_lines(lines, case_sensitive, patterns)
    words = cleaned.select(*by, F.explode(tokens(F.col("line"))).alias("word"))
    return count_tokens(words, by)


def word_count_delta(old: DataFrame, new: DataFrame, case_sensitive: bool = True) -> DataFrame:
    """Words whose number of occurrences differs between two versions of a corpus.

    Both versions are counted in one aggregation, so words are shuffled once.
    """
    versions = [
        tokenize(clean_lines(lines, case_sensitive)).withColumn("is_new", F.lit(is_new))
        for lines, is_new in ((old, False), (new, True))
    ]
    counts = versions[0].unionByName(versions[1]).groupBy("word").agg(
        F.count_if(~F.col("is_new")).alias("old_occurrences"),
        F.count_if("is_new").alias("new_occurrences"),
    )
    change = F.col("new_occurrences") - F.col("old_occurrences")
    return counts.withColumn("change", change).where(F.col("change") != 0)


def file_keywords(counts: DataFrame, files: int, n: int = 10) -> DataFrame:
    """The ``n`` words of each file with the largest weight: occurrences * ln(files / files with it).

    ``counts`` is (file, word, occurrences) and ``files`` the number of files in
    the corpus.  Weights are rounded to six decimals before ranking; ties go to
    the smaller word, and words without weight are left out.
    """
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.round(F.col("occurrences") * F.log(F.lit(float(files)) / F.col("files")), 6)
    weighted = counts.join(spread, "word").withColumn("weight", weight).where(F.col("weight") > 0)
    order = Window.partitionBy("file").orderBy(F.desc("weight"), F.asc("word"))
    ranked = weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "file", "word", F.col("rank").cast("int").alias("rank"), "occurrences", "files", "weight"
    )


# --------------------------------------------------------------------------
# Skip patterns


def skip_pattern_list(patterns: DataFrame) -> DataFrame:
    """Distinct patterns with their first file and line, file count and validity."""
    first = F.min(F.struct("file", "line_no"))
    return (
        patterns.groupBy("pattern")
        .agg(first.alias("first"), F.countDistinct("file").alias("files"))
        .select(
            "pattern",
            F.col("first.file").alias("first_file"),
            F.col("first.line_no").cast("int").alias("first_line"),
            "files",
            valid_java_regex(F.col("pattern")).alias("valid"),
        )
    )


def choose_patterns(patterns: DataFrame, files: list[str]) -> list[SkipPattern]:
    """The patterns of ``files`` in file order, then line order, first copy of each text kept.

    ``patterns`` is (file, line_no, pattern).  Raises
    :class:`InvalidPatternError` naming the file and line of the first pattern
    that does not compile, or of a requested file with no lines.
    """
    order = {f: i for i, f in enumerate(files)}
    rows = (
        patterns.where(F.col("file").isin(files))
        .select("file", "line_no", "pattern", valid_java_regex(F.col("pattern")).alias("valid"))
        .distinct()
        .collect()
    )
    present = {r.file for r in rows}
    missing = [f for f in files if f not in present]
    if missing:
        raise InvalidPatternError(f"pattern file {missing[0]} could not be read or is empty")
    rows.sort(key=lambda r: (order[r.file], r.line_no))
    chosen: list[SkipPattern] = []
    seen: set[str] = set()
    for r in rows:
        if not r.valid:
            raise InvalidPatternError(
                f"invalid regular expression {r.pattern!r} at {r.file}:{r.line_no}"
            )
        if r.pattern not in seen:
            seen.add(r.pattern)
            chosen.append(SkipPattern(r.pattern, r.file, r.line_no))
    return chosen


def read_pattern_files(spark: SparkSession, paths: list[str]) -> list[SkipPattern]:
    """Read one-regex-per-line pattern files and choose their patterns in the given order."""
    tables = []
    for path in paths:
        try:
            lines = spark.read.text(path)
        except Exception as exc:
            raise InvalidPatternError(f"pattern file {path} could not be read: {exc}") from exc
        tables.append(
            lines.select(
                F.lit(path).alias("file"),
                F.row_number().over(Window.orderBy(F.monotonically_increasing_id())).alias("line_no"),
                F.col("value").alias("pattern"),
            )
        )
    if not tables:
        return []
    table = tables[0]
    for t in tables[1:]:
        table = table.unionByName(t)
    return choose_patterns(table, list(paths))
