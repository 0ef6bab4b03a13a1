"""Text sources and sinks: exact round trips of offsets, parsing and the output formats."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cooccur.operators import graph
from cooccur.operators import itemsets as I
from cooccur.plans import graph_jobs
from cooccur.sources import textio
from tests.oracle import rows


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def write_table_as_text(table: pd.DataFrame, folder: str) -> dict:
    """Write each ``file`` of a (file, offset, line) table as a text file; map new paths to old names."""
    names = {}
    for i, (name, part) in enumerate(table.sort_values(["file", "offset"]).groupby("file")):
        path = os.path.join(folder, f"part-{i:04d}.txt")
        with open(path, "wb") as f:
            for line in part["line"]:
                f.write(line.encode("utf-8") + b"\n")
        names["file:" + path] = name
    return names


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1024")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("table", ["adjacency_lines", "corpus_lines"])
def test_read_lines_reproduces_offsets(spark, base, scratch_dir, small_splits, table):
    raw = pd.read_parquet(f"{base}/{table}.parquet").drop_duplicates(["file", "offset"])
    names = write_table_as_text(raw, scratch_dir)
    got = textio.read_lines(spark, scratch_dir).collect()
    got = sorted((names[r.file], r.offset, r.line) for r in got)
    want = sorted(zip(raw["file"], raw["offset"], raw["line"]))
    assert got == want


def test_read_adjacency_matches_table_friend_lists(spark, base, scratch_dir):
    raw = pd.read_parquet(f"{base}/adjacency_lines.parquet").drop_duplicates(["file", "offset"])
    write_table_as_text(raw, scratch_dir)
    adjacency = textio.read_adjacency(spark, scratch_dir, on_malformed="drop")
    expected = graph_jobs.friend_lists(spark, base).select("user_id", "friends")
    assert rows(adjacency.collect()) == rows(expected.collect())


def test_read_adjacency_fails_on_a_malformed_line(spark, scratch_dir):
    # Made-up lines; the second names a friend that is not a number.
    with open(f"{scratch_dir}/g.txt", "w") as f:
        f.write("1\t2,3\n2\t1,n/a\n")
    with pytest.raises(ValueError, match="malformed"):
        textio.read_adjacency(spark, scratch_dir)
    assert rows(textio.read_adjacency(spark, scratch_dir, on_malformed="drop").collect()) == [(1, (2, 3))]


def test_read_baskets_keeps_items_and_gives_unique_ids(spark, base, scratch_dir):
    sessions = pd.read_parquet(f"{base}/sessions.parquet").drop_duplicates(["session_id"])
    with open(f"{scratch_dir}/browsing.txt", "w", encoding="utf-8") as f:
        for items in sessions["items"]:
            f.write(items.replace("\n", " ") + "\n")
    baskets = textio.read_baskets(spark, scratch_dir)
    assert baskets.select("session_id").distinct().count() == baskets.count()
    table = I.parse_sessions(spark.read.parquet(f"{base}/sessions.parquet"))
    assert sorted(tuple(r.items) for r in baskets.collect()) == sorted(
        tuple(r.items) for r in table.collect()
    )


def test_recommendations_round_trip(spark, base, scratch_dir):
    recs = graph_jobs.recommend_friends(spark, base)
    textio.write_recommendations(recs, f"{scratch_dir}/recs")
    back = spark.read.text(f"{scratch_dir}/recs").select(
        F.split("value", "\t").alias("f")
    ).select(
        F.col("f")[0].cast("bigint").alias("user_id"),
        F.transform(F.split(F.col("f")[1], ","), lambda x: x.cast("bigint")).alias("recommendations"),
    )
    assert rows(back.collect()) == rows(recs.collect())


def test_rule_lines(spark):
    # Made-up rules for the formatting check.
    pairs = spark.createDataFrame(
        [("ab000001", "ab000002", 1.0), ("ab000002", "ab000001", 1 / 3)],
        "antecedent string, consequent string, confidence double",
    )
    triples = spark.createDataFrame(
        [(["ab000001", "ab000002"], "ab000003", 0.25)],
        "antecedent array<string>, consequent string, confidence double",
    )
    assert [r.value for r in textio.format_rules(pairs).collect()] == [
        "ab000001 -> ab000002 1.0",
        "ab000002 -> ab000001 0.333333333333",
    ]
    assert textio.format_rules(triples).first().value == "ab000001, ab000002 -> ab000003 0.25"


def test_word_count_files_are_in_order(spark, scratch_dir):
    # Made-up counts, enough for several files.
    words = [f"{chr(97 + k * 7 % 26)}{k * 7919 % 10000:04d}" for k in range(10_000)] + ["Z", "é", "\U0001f600", "\uffee"]
    counts = spark.createDataFrame([(word, k) for k, word in enumerate(words)], "word string, occurrences bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        textio.write_word_counts(counts.repartition(5), f"{scratch_dir}/wc")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(name for name in os.listdir(f"{scratch_dir}/wc") if name.startswith("part-"))
    lines = [open(f"{scratch_dir}/wc/{name}", encoding="utf-8").read().splitlines() for name in files]
    assert len([own for own in lines if own]) > 1
    found = [line.split("\t") for own in lines for line in own]
    assert [word for word, _ in found] == sorted(words)
    assert {word: int(n) for word, n in found} == {word: k for k, word in enumerate(words)}


def test_friendless_user_kept(spark, scratch_dir):
    # Made-up graph: user 3 has no friends, user 4 has an empty list after the tab.
    with open(f"{scratch_dir}/g.txt", "w") as f:
        f.write("1\t2\n2\t1\n3\n4\t\n")
    adjacency = textio.read_adjacency(spark, scratch_dir)
    assert rows(adjacency.collect()) == [(1, (2,)), (2, (1,)), (3, ()), (4, ())]
    assert graph.recommend_from_edges(graph.friend_edges(adjacency)).count() == 0


def test_empty_recommendation_list_prints_nothing_after_the_tab(spark, scratch_dir):
    # Made-up rows: one user with candidates, one without.
    recs = spark.createDataFrame([(1, [3, 2]), (4, [])], "user_id bigint, recommendations array<bigint>")
    textio.write_recommendations(recs, f"{scratch_dir}/all")
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/all").collect()) == ["1\t3,2", "4\t"]


def test_read_lines_without_offsets_keeps_every_line(spark, scratch_dir):
    # Made-up lines, including an empty one and one ending in a carriage return.
    with open(f"{scratch_dir}/t.txt", "wb") as f:
        f.write(b"alpha beta\n\ngamma\r\nlast")
    got = textio.read_lines(spark, scratch_dir, partitions=3, with_offsets=False)
    assert got.columns == ["file", "line"]
    assert got.rdd.getNumPartitions() == 3
    assert sorted(r.line for r in got.collect()) == sorted(["alpha beta", "", "gamma\r", "last"])
    with_offsets = textio.read_lines(spark, scratch_dir).orderBy("offset").collect()
    assert [(r.offset, r.line) for r in with_offsets] == [(0, "alpha beta"), (11, ""), (12, "gamma\r"), (19, "last")]


def test_offsets_move_no_text(spark, scratch_dir):
    with open(f"{scratch_dir}/t.txt", "w") as f:
        f.write("one\ntwo\n")
    plan = textio.read_lines(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    # What is shuffled are the bytes and lines of each split, before they are broadcast.
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line]
    top = plan[: plan.index("BroadcastExchange")]
    assert shuffled and "Exchange" not in top.replace("BroadcastExchange", "")
    assert "MapInArrow" in plan and "SortMergeJoin" not in plan


def test_basket_ids_of_huge_files(spark):
    # Made-up splits: three files, the first of 3 TiB, as the first scan would count them.
    tib = 1 << 40
    rows = [("a", k * tib, tib + k, 10**10) for k in range(3)] + [("b", 0, 5, 2), ("c", 0, 9, 1)]
    starts = textio.split_starts(spark.createDataFrame(rows, "file string, block bigint, bytes bigint, lines bigint"))
    assert [tuple(r) for r in starts.orderBy("file", "block").collect()] == [
        ("a", 0, 0, 0),
        ("a", tib, tib, 10**10),
        ("a", 2 * tib, 2 * tib + 1, 2 * 10**10),
        ("b", 0, 0, 3 * 10**10),
        ("c", 0, 0, 3 * 10**10 + 2),
    ]


def test_basket_ids_number_the_lines(spark, scratch_dir, small_splits):
    for name in "ba":
        with open(f"{scratch_dir}/{name}.txt", "w") as f:
            f.writelines(f"{name} x{k}\n" if k % 5 else "\n" for k in range(3000))
    got = {r.session_id: r["items"] for r in textio.read_baskets(spark, scratch_dir).collect()}
    assert got == {3000 * f + k: [name, f"x{k}"] for f, name in enumerate("ab") for k in range(3000) if k % 5}
