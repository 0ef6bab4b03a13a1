"""Command-line jobs end to end: text written from the sf0.001 tables, text read back."""

import os

import pandas as pd
import pytest

from cooccur import apps
from cooccur.plans import basket_jobs, graph_jobs, text_jobs
from cooccur.operators import graph


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def write_files(table: pd.DataFrame, folder: str, order: str, column: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, (_, part) in enumerate(table.sort_values(["file", order]).groupby("file")):
        with open(os.path.join(folder, f"part-{i:04d}.txt"), "wb") as f:
            for value in part[column]:
                f.write(value.encode("utf-8") + b"\n")


def read_output(spark, path):
    return [r.value for r in spark.read.text(path).collect()]


def test_recommend_friends_job(spark, base, scratch_dir):
    lines = pd.read_parquet(f"{base}/adjacency_lines.parquet").drop_duplicates(["file", "offset"])
    write_files(lines, f"{scratch_dir}/in", "offset", "line")
    report = apps.recommend_friends(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", n=10, partitions=4)
    quarantined = graph.adjacency_quarantine(spark.read.parquet(f"{base}/adjacency_lines.parquet").dropDuplicates(["file", "offset"]))
    assert report == {"malformed_lines": quarantined.count()}
    got = sorted(read_output(spark, f"{scratch_dir}/out"))
    recs = graph_jobs.recommend_friends(spark, base).collect()
    assert got == sorted(f"{r.user_id}\t{','.join(map(str, r.recommendations))}" for r in recs)
    # A second run replaces the output.
    apps.recommend_friends(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", n=2)
    assert all(len(line.split("\t")[1].split(",")) <= 2 for line in read_output(spark, f"{scratch_dir}/out"))


def test_recommend_friends_for_all_users(spark, scratch_dir):
    # Made-up graph: 1 and 3 share friend 2, 4 has no friends, and 5 only lists itself.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/g.txt", "w") as f:
        f.write("1\t2\n2\t1,3\n3\t2\n4\n5\t5\n")
    assert apps.main(["recommend-friends", f"{scratch_dir}/in", f"{scratch_dir}/out", "--all-users"]) == 0
    assert sorted(read_output(spark, f"{scratch_dir}/out")) == ["1\t3", "2\t", "3\t1", "4\t", "5\t"]
    apps.recommend_friends(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert sorted(read_output(spark, f"{scratch_dir}/out")) == ["1\t3", "3\t1"]


def test_association_rules_job(spark, base, scratch_dir):
    sessions = pd.read_parquet(f"{data_dir(base)}/sessions.parquet").drop_duplicates(["session_id"])
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/browsing.txt", "w", encoding="utf-8") as f:
        for items in sessions["items"]:
            f.write(items + "\n")
    report = apps.association_rules(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", support=100)
    got = read_output(spark, f"{scratch_dir}/out")
    expected = basket_jobs.association_rules(spark, data_dir(base)).orderBy("size", "rank").collect()
    assert report == {
        "pair_rules": sum(r["size"] == 2 for r in expected),
        "triple_rules": sum(r["size"] == 3 for r in expected),
    }
    assert [line.rsplit(" ", 1)[0] for line in got] == [
        f"{', '.join(r.antecedent)} -> {r.consequent}" for r in expected
    ]
    for line, r in zip(got, expected):
        assert float(line.rsplit(" ", 1)[1]) == pytest.approx(r.confidence, rel=1e-11)
    with pytest.raises(ValueError):
        apps.association_rules(spark, f"{scratch_dir}/in", f"{scratch_dir}/out2", support=0)


def data_dir(base):
    # The sf0.01 sessions give frequent pairs and triples at support 100.
    return base.replace("sf0.001", "sf0.01")


def test_word_count_job(spark, base, scratch_dir):
    lines = pd.read_parquet(f"{base}/corpus_lines.parquet").drop_duplicates(["file", "offset"])
    write_files(lines, f"{scratch_dir}/in", "offset", "line")
    patterns = pd.read_parquet(f"{base}/skip_patterns.parquet")
    files = []
    for name in text_jobs.PATTERN_FILES:
        path = f"{scratch_dir}/{os.path.basename(name)}"
        part = patterns[patterns["file"] == name].drop_duplicates(["line_no"]).sort_values("line_no")
        with open(path, "w", encoding="utf-8") as f:
            f.writelines(p + "\n" for p in part["pattern"])
        files.append(path)
    report = apps.word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", case_sensitive=False, pattern_files=files)
    expected = text_jobs.word_count_skip_patterns(spark, base)
    got = read_output(spark, f"{scratch_dir}/out")
    assert sorted(got) == sorted(f"{r.word}\t{r.occurrences}" for r in expected.collect())
    assert report == {"input_words": sum(r.occurrences for r in expected.collect())}


def test_word_count_job_rejects_invalid_pattern(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.txt", "w") as f:
        f.write("some words here\n")
    with open(f"{scratch_dir}/bad.txt", "w") as f:
        f.write("ok\n*.bak\n")
    with pytest.raises(ValueError, match=r"bad.txt:2"):
        apps.word_count(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", pattern_files=[f"{scratch_dir}/bad.txt"])


def test_command_line_word_count(spark, scratch_dir, capsys):
    # Made-up text for the command-line check.
    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.txt", "w") as f:
        f.write("One two, two\nTWO three\n")
    assert apps.main(["word-count", f"{scratch_dir}/in", f"{scratch_dir}/out", "--fold-case"]) == 0
    assert capsys.readouterr().out.strip().endswith('{"input_words": 5}')
    assert sorted(read_output(spark, f"{scratch_dir}/out")) == ["one\t1", "three\t1", "two\t2", "two,\t1"]
