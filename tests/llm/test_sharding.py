"""Shards against the permutation worked out number by number, and odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cooccur.llm.sharding import Shuffle, with_shards, write_shards


@pytest.mark.parametrize("rows", [1, 2, 3, 5, 7, 12, 97, 1000, 4099])
def test_every_row_gets_one_place(spark, rows):
    shuffle = Shuffle(rows, seed=rows)
    places = [shuffle.place(number) for number in range(rows)]
    assert sorted(places) == list(range(rows))
    found = spark.range(rows).select("id", shuffle.placed(F.col("id")).alias("place")).collect()
    assert {row["id"]: row["place"] for row in found} == dict(enumerate(places))


def test_order_is_shuffled():
    places = [Shuffle(10_000).place(number) for number in range(10_000)]
    kept = sum(after == before + 1 for before, after in zip(places, places[1:]))
    assert kept < 10
    # The mean distance of two random places is a third of all.
    assert sum(abs(place - k) for k, place in enumerate(places)) / 1e8 == pytest.approx(1 / 3, abs=0.02)
    assert places != [Shuffle(10_000, seed=1).place(number) for number in range(10_000)]


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(k * 7 % 1000, f"text {k}", "own") for k in range(1000)] + [(5, "same", None)] * 600
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = [tuple(row) for row in with_shards(documents, 7).collect()]
    slots = {}
    for *_, shard, slot in found:
        slots.setdefault(shard, []).append(slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {228, 229}
    again = with_shards(documents.repartition(13), 7)
    assert again.columns == ["doc_id", "text", "shard", "slot"]
    assert sorted(map(tuple, again.collect())) == sorted(found)


def test_place_can_be_computed_without_the_data(spark):
    documents = spark.range(50, 250).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    shuffle = Shuffle(200, seed=3)
    for row in with_shards(documents, 8, seed=3).collect():
        assert row["slot"] * 8 + row["shard"] == shuffle.place(row["doc_id"] - 50)


def test_odd_rows(spark):
    schema = "doc_id long, text string, tags map<string,int>"
    rows = [(None, None, None), (None, None, None), (1, "", {"a": 1}), (2, "long " * 50_000, None)]
    found = with_shards(spark.createDataFrame(rows, schema), 16).collect()
    assert sorted((row["shard"], row["slot"]) for row in found) == [(k, 0) for k in range(4)]
    assert with_shards(spark.createDataFrame([], schema), 16).isEmpty()


def test_files_hold_slots_in_order(spark, scratch_dir):
    documents = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    path = os.path.join(scratch_dir, "shards")
    write_shards(with_shards(documents, 3), path, rows_per_file=100)
    for shard in range(3):
        for file in range(4):
            slots = [row["slot"] for row in spark.read.parquet(f"{path}/shard={shard}/file={file}").collect()]
            assert slots == list(range(file * 100, file * 100 + len(slots)))
