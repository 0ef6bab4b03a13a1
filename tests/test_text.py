import collections
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cooccur.operators import text as T
from cooccur.plans import text_jobs
from tests.oracle import assert_same

SEPARATORS = re.compile(r"[ \t\n\r\f]+")


def brute_counts(lines, fold, patterns=()):
    counts = collections.Counter()
    for line in lines:
        if fold:
            line = line.lower()
        for p in patterns:
            if p:
                line = re.sub(p, "", line)
        counts.update(t for t in SEPARATORS.split(line) if t)
    return counts


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def corpus(base):
    return pd.read_parquet(f"{base}/corpus_lines.parquet")["line"].tolist()


def as_counter(df):
    return collections.Counter({r.word: r.occurrences for r in df.collect()})


def test_folded_counts_match_full_case_mapping(spark, base, corpus):
    got = as_counter(text_jobs.word_count(spark, base))
    assert got == brute_counts(corpus, fold=True)


def test_skip_patterns_follow_file_order(spark, base, corpus):
    chosen = text_jobs._patterns(spark, base)
    texts = [p.pattern for p in chosen]
    assert texts[0] == "[.,!?;:]" and "The" in texts and len(texts) == len(set(texts))
    got = as_counter(text_jobs.word_count_skip_patterns(spark, base))
    assert got == brute_counts(corpus, fold=True, patterns=texts)
    got_cs = as_counter(text_jobs.word_count_skip_patterns_case_sensitive(spark, base))
    assert got_cs == brute_counts(corpus, fold=False, patterns=texts)


def test_case_sensitive_and_totals_match_duckdb(spark, base):
    assert_same(
        text_jobs.word_count_case_sensitive(spark, base),
        text_jobs.WORD_COUNT_CASE_SENSITIVE_SQL,
        base,
    )
    assert_same(text_jobs.total_words(spark, base), text_jobs.TOTAL_WORDS_SQL, base)
    assert_same(text_jobs.lines_per_file(spark, base), text_jobs.LINES_PER_FILE_SQL, base)


def test_laws_between_counts(spark, base):
    total = text_jobs.total_words(spark, base).first().input_words
    folded = text_jobs.word_count(spark, base)
    assert folded.agg(F.sum("occurrences")).first()[0] == total
    assert text_jobs.corpus_tokens(spark, base).count() == total
    per_file = text_jobs.word_counts_per_file(spark, base).groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    assert as_counter(per_file) == as_counter(folded)
    top = text_jobs.top_words(spark, base).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 101))
    best = sorted(as_counter(folded).items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    assert [(r.word, r.occurrences) for r in top] == best


def test_small_corpus_rules(spark):
    lines = spark.createDataFrame(
        [("f", 0, "The cat, the Hat."), ("f", 18, "the  cat\tsat!"), ("g", 0, "a\u000bb c d \fe")],
        "file string, offset bigint, line string",
    )
    folded = as_counter(T.word_count(lines, case_sensitive=False))
    assert folded["the"] == 3 and folded["cat,"] == 1 and folded["hat."] == 1
    assert folded["a\u000bb"] == 1 and folded["c d"] == 1 and folded["e"] == 1
    stripped = as_counter(T.word_count(lines, case_sensitive=False, patterns=["[.,!]"]))
    assert stripped["cat"] == 2 and stripped["hat"] == 1 and stripped["sat"] == 1
    unfolded_pattern = as_counter(T.word_count(lines, case_sensitive=False, patterns=["The"]))
    assert unfolded_pattern["the"] == 3
    order = spark.createDataFrame([("f", 0, "abc")], "file string, offset bigint, line string")
    first = T.clean_lines(order, patterns=["ab", "bc"]).first().line
    second = T.clean_lines(order, patterns=["bc", "ab"]).first().line
    assert (first, second) == ("c", "a")


def test_final_sigma_and_dotted_capital_i(spark):
    lines = spark.createDataFrame([("ΟΔΟΣ İstanbul ΣΑΣ",)], "line string")
    words = set(as_counter(T.word_count(lines, case_sensitive=False)))
    assert words == {"οδος", "i̇stanbul", "σας"}


def test_invalid_pattern_fails_with_location(spark):
    table = spark.createDataFrame(
        [("p.txt", 1, "[a-z]+"), ("p.txt", 2, "*.bak")], "file string, line_no int, pattern string"
    )
    with pytest.raises(T.InvalidPatternError, match=r"p.txt:2"):
        T.choose_patterns(table, ["p.txt"])
    with pytest.raises(T.InvalidPatternError, match="missing.txt"):
        T.choose_patterns(table, ["missing.txt"])


def test_skip_pattern_list(spark, base):
    rows = {r.pattern: r for r in text_jobs.skip_pattern_list(spark, base).collect()}
    assert rows["*.bak"].valid is False
    assert rows[""].valid is True
    assert rows["[.,!?;:]"].files == 2
    assert rows["[.,!?;:]"].first_file == "patterns/noise.txt"
