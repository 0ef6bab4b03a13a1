"""Streaming jobs: several micro-batches, a stop and a restart, and the batch answer at the end.

The inputs are the sf0.001 tables cut into several Parquet files that are
dropped into a source folder in two rounds; the second run resumes from the
first run's checkpoint.
"""

import os

import pandas as pd
import pytest
from cooccur.plans import text_jobs
from cooccur.streaming import jobs
from tests.oracle import rows


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def write_chunks(table: pd.DataFrame, folder: str, parts: list[pd.DataFrame], first: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts, start=first):
        part.to_parquet(f"{folder}/chunk-{i:03d}.parquet", index=False)


def split(table: pd.DataFrame, n: int) -> list[pd.DataFrame]:
    size = -(-len(table) // n)
    return [table.iloc[i : i + size] for i in range(0, len(table), size)]


def run_in_two_rounds(table, folder, parts, run):
    """Deliver the first half of ``parts``, run, deliver the rest, run again."""
    half = len(parts) // 2
    write_chunks(table, folder, parts[:half], 0)
    run()
    write_chunks(table, folder, parts[half:], half)
    return run()


def test_word_count_stream_counts_each_line_once(spark, base, scratch_dir):
    lines = pd.read_parquet(f"{base}/corpus_lines.parquet")
    parts = [g for _, g in lines.groupby("file")]
    source = f"{scratch_dir}/lines"

    def run():
        return jobs.streaming_word_count(
            spark, source, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_files_per_trigger=3
        )

    got = run_in_two_rounds(lines, source, parts, run)
    expected = text_jobs.word_count(spark, base)
    assert rows(got.collect()) == rows(expected.collect())


def test_every_hour_is_published_once_it_is_closed(spark, scratch_dir):
    rows = [(k, pd.Timestamp(f"2026-03-02 {k:02}:10"), pd.Timestamp(f"2026-03-02 {k:02}:20"), "ab000001") for k in range(10)]
    made = pd.DataFrame(rows, columns=["session_id", "started_at", "received_at", "items"])
    spark.createDataFrame(made).write.parquet(f"{scratch_dir}/in")
    folders = (f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
    # An hour closes two hours after its end; the last record arrived at 9:20.
    assert jobs.hourly_item_views(spark, *folders).count() == 7
    assert jobs.hourly_item_views(spark, *folders, complete=True).count() == 10


def test_published_hours_are_corrected_and_reruns_change_nothing(spark, scratch_dir):
    def deliver(name, rows):
        made = [(k, pd.Timestamp(f"2026-03-02 {at}"), pd.Timestamp(f"2026-03-02 {came}"), i) for k, at, came, i in rows]
        frame = pd.DataFrame(made, columns=["session_id", "started_at", "received_at", "items"])
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        frame.astype({"started_at": "datetime64[us]", "received_at": "datetime64[us]"}).to_parquet(f"{scratch_dir}/in/{name}")

    def run():
        found = jobs.hourly_item_views(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck")
        return {(r["window_start"].hour, r["item"]): r["sessions"] for r in found.collect()}

    deliver("a.parquet", [(1, "01:10", "01:20", "a b"), (2, "02:10", "02:20", "a"), (3, "04:10", "04:20", "a")])
    first = run()
    assert {item: n for (_, item), n in first.items()} == {"a": 1, "b": 1}
    # Session 4 arrived in time but is delivered late, session 1 is delivered again, session 5 arrived too late.
    deliver("b.parquet", [(4, "01:30", "01:40", "a"), (1, "01:10", "01:20", "a b"), (5, "01:50", "04:30", "a")])
    second = run()
    assert second == {key: n + (key[1] == "a") for key, n in first.items()}
    assert run() == second
    deliver("c.parquet", [(6, "09:10", "09:20", "a")])
    assert sorted(run().values()) == [1, 1, 1, 2]
