"""Copies, targets and odd rows of the source mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cooccur.llm.mixing import mix_sources, with_copies


def mixed(spark, rows, **options):
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    return with_copies(documents, **options).collect()


def test_sources_come_near_their_targets(spark):
    rows = [(k, "word " * (1 + k % 50), "abc"[min(k % 7, 2)], "x") for k in range(3000)]
    found = mixed(spark, rows)
    total = sum(row["size"] for row in found)
    assert len(found) == 3000
    targets = {}
    for source in "abc":
        own = [row for row in found if row["source"] == source]
        size = sum(row["size"] for row in own)
        taken = sum(row["size"] * row["copies"] for row in own)
        targets[source] = own[0]["target"]
        assert {row["source_size"] for row in own} == {size}
        assert targets[source] <= 2 * size
        assert taken == pytest.approx(targets[source], rel=0.02)
        assert max(row["copies"] for row in own) <= 2
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert sorted(found) == sorted(mixed(spark, rows))


def test_excess_of_full_sources_goes_to_the_others(spark):
    rows = [(1, "w " * 10, "a", ""), (2, "w " * 1000, "b", ""), (3, "w " * 1000, None, "")]
    targets = {row["source"]: row["target"] for row in mixed(spark, rows)}
    # Of 3015 words, a gives at most 20; the others share the rest one to two.
    assert targets == {"a": 20, "b": pytest.approx(2995 / 3), None: pytest.approx(2995 / 3 * 2)}


def test_odd_rows_have_a_defined_result(spark):
    rows = [(1, None, "a", ""), (None, "", None, ""), (2, "one two", "b", ""), (2, "one two", "b", "")]
    found = mixed(spark, rows)
    assert len(found) == 4
    assert sorted(row["copies"] for row in found if row["source"] != "b") == [0, 0]
    assert mixed(spark, []) == []


def test_mixed_corpus_repeats_whole_rows(spark):
    rows = [(k, f"text number {k}", "ab"[k % 2], "own") for k in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    corpus = mix_sources(documents)
    assert corpus.columns == documents.columns
    assert 55 <= corpus.count() <= 65
    assert corpus.filter(F.col("size") != "own").isEmpty()
