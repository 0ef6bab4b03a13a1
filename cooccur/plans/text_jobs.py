"""Word-count jobs over the ``corpus_lines`` and ``skip_patterns`` tables.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame.  The
pattern-removal jobs use the pattern files ``patterns/punctuation.txt`` and
then ``patterns/legal.txt`` of the ``skip_patterns`` table.  The ``*_SQL``
constants restate, in DuckDB SQL, the results that do not depend on Unicode
case folding or Java regular expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cooccur.operators import sketches as S
from cooccur.operators import text as T
from cooccur.session import store_table
from cooccur.sources.tables import CORPUS_LINES, CORPUS_LINES_NEXT, SKIP_PATTERNS, read_table

PATTERN_FILES = ["patterns/punctuation.txt", "patterns/legal.txt"]
TOP_WORDS = 100
KEYWORDS = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CORPUS_LINES).select("file", "offset", "line")


def _patterns(spark: SparkSession, base_dir: str) -> list[T.SkipPattern]:
    return T.choose_patterns(read_table(spark, base_dir, SKIP_PATTERNS), PATTERN_FILES)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-folded word frequencies."""
    return T.word_count(_lines(spark, base_dir), case_sensitive=False)


def word_count_case_sensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies with words compared exactly."""
    return T.word_count(_lines(spark, base_dir), case_sensitive=True)


def word_count_skip_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case-folded word frequencies after deleting skip-pattern matches."""
    return T.word_count(
        _lines(spark, base_dir), case_sensitive=False, patterns=_patterns(spark, base_dir)
    )


def word_count_skip_patterns_case_sensitive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-case word frequencies after deleting skip-pattern matches."""
    return T.word_count(
        _lines(spark, base_dir), case_sensitive=True, patterns=_patterns(spark, base_dir)
    )


def skip_pattern_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct pattern with its first occurrence, file count and validity."""
    return T.skip_pattern_list(read_table(spark, base_dir, SKIP_PATTERNS))


def clean_corpus_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line folded and with skip-pattern matches deleted."""
    cleaned = T.clean_lines(
        _lines(spark, base_dir), case_sensitive=False, patterns=_patterns(spark, base_dir)
    )
    return store_table(cleaned, "clean-corpus-lines")


def corpus_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every folded token with its file, line offset and position."""
    return T.corpus_tokens(T.fold_case(_lines(spark, base_dir)))


def total_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of tokens in the corpus."""
    return T.total_words(_lines(spark, base_dir))


def lines_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per input file."""
    return T.lines_per_file(_lines(spark, base_dir))


def word_counts_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded word frequencies per input file."""
    return T.word_count(_lines(spark, base_dir), case_sensitive=False, by=("file",))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hundred most frequent folded words."""
    return T.top_words(word_count(spark, base_dir), TOP_WORDS)


def word_count_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded words that became more or less frequent in the next version of the corpus."""
    new = read_table(spark, base_dir, CORPUS_LINES_NEXT)
    return T.word_count_delta(_lines(spark, base_dir), new, case_sensitive=False)


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most characteristic words of each file, after folding and pattern removal."""
    lines = _lines(spark, base_dir)
    patterns = _patterns(spark, base_dir)
    counts = T.word_count(lines, case_sensitive=False, patterns=patterns, by=("file",))
    files = lines.select("file").distinct().count()
    return T.file_keywords(store_table(counts, "file-word-counts"), files, KEYWORDS)


# --------------------------------------------------------------------------
# DuckDB SQL for the results that need neither case folding nor Java regex.

_TOKENS_CTE = """
tokens AS (
    SELECT file, "offset", unnest(list_filter(
        regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda t: t <> '')) AS word
    FROM corpus_lines
)"""

WORD_COUNT_CASE_SENSITIVE_SQL = f"""WITH {_TOKENS_CTE}
SELECT word, count(*) AS occurrences FROM tokens GROUP BY word"""

TOTAL_WORDS_SQL = f"WITH {_TOKENS_CTE} SELECT count(*) AS input_words FROM tokens"

LINES_PER_FILE_SQL = "SELECT file, count(*) AS lines FROM corpus_lines GROUP BY file"


# --------------------------------------------------------------------------
# Approximate summaries

# Heavy-hitter share of all tokens and the allowed count error, both as
# fractions of the total number of tokens.
HEAVY_PHI = 0.001
HEAVY_EPSILON = 0.0002
# log2 of the HyperLogLog bucket count for the distinct-word estimate
# (16,384 buckets, about 0.8% relative standard error).
DISTINCT_LG_K = 14


def _folded_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.tokenize(T.fold_case(_lines(spark, base_dir)))


def approx_frequent_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded words making up at least a thousandth of all tokens, in one pass."""
    hitters = S.heavy_hitters(_folded_tokens(spark, base_dir), "word", HEAVY_PHI, HEAVY_EPSILON)
    return hitters.withColumnRenamed("estimate", "occurrences")


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct folded words."""
    return S.distinct_estimate(
        _folded_tokens(spark, base_dir), "word", DISTINCT_LG_K, name="distinct_words"
    )
