"""Suggestions for sessions against a plain computation, and against simpler lists on the given sessions."""

import random
import re
from collections import Counter
from itertools import permutations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cooccur.operators import completion
from cooccur.plans import basket_jobs

SETS = "session_id long, items array<string>"


def expected_suggestions(past, shown, n, min_sessions=3, prior=10.0):
    views = Counter(i for basket in past for i in basket)
    pairs = Counter(p for basket in past for p in permutations(basket, 2))
    found = {}
    for session, items in shown.items():
        scores = {i: count / len(past) for i, count in views.items() if i not in items}
        for i in scores:
            scores[i] += sum(
                pairs[a, i] / (views[a] + prior) for a in items if pairs[a, i] >= min_sessions
            )
        found[session] = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:n]
    return found


@pytest.mark.parametrize("n", [1, 4, 30])
def test_suggestions_match_plain_computation(spark, n):
    chance = random.Random(n)
    letters = "abcdefghijklmnop"
    # Made-up sessions: early letters are the popular ones.  One has viewed nearly all, one only an unknown item.
    past = [sorted({letters[int(16 * chance.random() ** 2)] for _ in range(5)}) for _ in range(80)]
    shown = {k: sorted(chance.sample(letters, 3)) for k in range(20)} | {20: list(letters[:14]), 21: ["new"]}
    model = completion.fit_completion(spark.createDataFrame(list(enumerate(past)), SETS))
    found = completion.suggest_items(model, spark.createDataFrame(list(shown.items()), SETS), n).collect()
    lists = {}
    for row in sorted(found, key=lambda r: r["rank"]):
        lists.setdefault(row["session_id"], []).append(row["item"])
        assert row["rank"] == len(lists[row["session_id"]])
    assert lists == expected_suggestions(past, shown, n)


def test_candidates_of_a_session_are_not_shuffled(spark, monkeypatch):
    # Made-up sessions: 40 with the same 30 items, so that every item leads to 29 others.
    items = [f"i{k}" for k in range(10, 40)]
    model = completion.fit_completion(spark.createDataFrame([(k, items) for k in range(40)], SETS))
    shown = spark.createDataFrame([(k, items[k : k + 2]) for k in range(20)], SETS)
    whole = completion.suggest_items(model, shown, 5)
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(session_id#\w+, (item|suggested|code)", plan)
    monkeypatch.setattr(completion, "SESSIONS_PER_TASK", 3)
    monkeypatch.setattr(completion, "LINKS_PER_TASK", 200)
    split = completion.suggest_items(model, shown, 5)
    assert sorted(whole.collect()) == sorted(split.collect())
    assert whole.count() == 20 * 5


def test_candidates_scored_in_steps_are_the_same(monkeypatch):
    chance = random.Random(1)
    # Made-up links between 12 items; the last session has viewed only an unknown one.
    suggested = pd.DataFrame(
        [(k, 1 / (2 + k), *zip(*((i, chance.random()) for i in range(12) if i != k and i % 3))) for k in range(11)] + [(11, 0.01, None, None)],
        columns=["code", "share", "given", "confidence"],
    )
    shown = pd.DataFrame([(s, c) for s in range(9) for c in chance.sample(range(12), 3)] + [(9, -1)], columns=["session_id", "code"])
    whole = pd.concat(completion.best_candidates(shown, suggested, 4), ignore_index=True)
    monkeypatch.setattr(completion, "CANDIDATES_AT_ONCE", 20)
    steps = list(completion.best_candidates(shown, suggested, 4))
    assert len(steps) > 3 and len(whole) == 10 * 4
    pd.testing.assert_frame_equal(pd.concat(steps, ignore_index=True), whole)


def test_last_item_is_hidden_with_its_copies(spark):
    baskets = spark.createDataFrame([(1, ["a", "b", "a", "c", "a"]), (2, ["a", "a"]), (3, [])], SETS)
    assert [tuple(r) for r in completion.hide_last_item(baskets).collect()] == [(1, ["b", "c"], "a")]


def test_no_sessions(spark, scratch_dir):
    none = spark.createDataFrame([], SETS)
    completion.save_completion(completion.fit_completion(none), f"{scratch_dir}/model")
    model = completion.load_completion(spark, f"{scratch_dir}/model")
    assert completion.suggest_items(model, spark.createDataFrame([(1, ["a"])], SETS)).isEmpty()
    assert completion.suggest_items(model, none).isEmpty()
    with pytest.raises(FileNotFoundError):
        completion.load_completion(spark, f"{scratch_dir}/other")


def test_model_suggests_more_hidden_items_than_popularity(spark, data_root):
    base = f"{data_root}/sf0.01"
    found = basket_jobs.session_completion_model(spark, base)
    baskets = basket_jobs.parse_sessions(spark, base)
    raw = spark.read.parquet(f"{base}/sessions.parquet").select("session_id", "started_at").distinct()
    is_past = F.col("started_at") < basket_jobs.PAST_ENDS
    past = baskets.join(raw.where(is_past), "session_id", "left_semi")
    later = completion.hide_last_item(baskets.join(raw.where(~is_past), "session_id", "left_semi"))
    common = Counter(i for row in past.collect() for i in set(row["items"]))
    ranked = sorted(common, key=lambda i: (-common[i], i))
    hits = total = 0
    for row in later.collect():
        total += 1
        hits += row["hidden"] in [i for i in ranked[: 10 + len(row["items"])] if i not in row["items"]][:10]
    report = completion.hidden_item_report(found, later).first()
    assert report["sessions"] == total == found.select("session_id").distinct().count()
    assert report["hits"] > hits
