"""Near-duplicate documents and repeated lines against brute force."""

from __future__ import annotations

import random
import re

import numpy as np

from cooccur.llm import jaccard
from cooccur.llm.jaccard import Similarity, part_keys, similar_documents
from cooccur.llm.lines import without_repeated_lines

SCHEMA = "doc_id long, text string, n_shingles string"


def made_texts(seed=3):
    """Invented texts with edited copies, and a passage that all of them quote."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(30))
    texts = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice((4, 12, 60, 200)))]
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy) + ("\n" + passage if rng.random() < 0.5 else ""))
    return texts


def shingles(text, n):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def groups(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    group = list(range(len(texts)))
    for b, two in enumerate(sets):
        for a, one in enumerate(sets[:b]):
            if one and two and 100 * len(one & two) >= percent * len(one | two) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_components_match_brute_force(spark):
    texts = [*made_texts(), None, "", " \n", "One", "one", "one two", "\xa0"]
    documents = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], SCHEMA)
    for words, percent in ((3, 90), (5, 80)):
        found = similar_documents(documents, Similarity(words, percent)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == groups(texts, words, percent)


def test_linked_sets_of_distant_sizes_share_a_key():
    large = np.random.default_rng(1).integers(0, 2**64, 150, dtype=np.uint64)
    small, large = np.sort(large[:110]), np.sort(large)
    assert np.intersect1d(part_keys(small, 70), part_keys(large, 70)).size


def test_null_ids_and_empty_tables(spark):
    documents = spark.createDataFrame([(None, "a b c d e f", ""), (2, "a b c d e f", ""), (2, "a b c d e f", "")], SCHEMA)
    found = similar_documents(documents).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (2, 2), (2, 2)]
    assert similar_documents(documents.limit(0)).isEmpty()
    assert without_repeated_lines(documents.limit(0)).isEmpty()


def test_first_of_equal_and_edited_lines_stays(spark):
    rng = random.Random(1)
    line = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    edited = [*line[:50], "other", *line[51:]]
    rows = [
        (1, "short line\nOne two three four five\nkept of the first text only", "own"),
        (2, "one  two three FOUR five\nshort line\nall of this is new here", "own"),
        (3, " ".join(line), "own"),
        (4, " ".join(edited) + "\nshort line", "own"),
        (5, None, "own"),
        (None, "one two three four five", "own"),
        (6, "", "own"),
        (7, "one two three four five", "own"),
    ]
    found = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "n_shingles"]
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts == {k: t for k, t, _ in rows} | {
        2: "all of this is new here",
        4: "",
        7: "",
    }


def word_distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row = row, [i]
        for j, b in enumerate(two, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def kept_lines(lines):
    """By brute force: the first line of every group that edits of a word in ten connect."""
    words = [line.split() for line in lines]
    group = list(range(len(lines)))
    for b, two in enumerate(words):
        for a, one in enumerate(words[:b]):
            edits = max(len(one), len(two)) // 10
            if group[a] != group[b] and abs(len(one) - len(two)) <= edits and word_distance(one, two) <= edits:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {k for k, g in enumerate(group) if k == g}


def found_lines(spark, lines):
    documents = spark.createDataFrame([(k, line, "") for k, line in enumerate(lines)], SCHEMA)
    return {r["doc_id"] for r in without_repeated_lines(documents).collect() if r["text"]}


def test_all_edited_lines_are_found(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10**6)}"
    lines = []
    for _ in range(60):
        words = [word() for _ in range(rng.randint(9, 60))]
        lines.append(" ".join(words))
        for edits in (1, len(words) // 10, len(words) // 10 + 1):
            copy = list(words)
            for _ in range(edits):
                place = rng.randrange(len(copy))
                copy[place : place + rng.randrange(2)] = [word()] * rng.randrange(2)
            lines.append(" ".join(copy))
    assert found_lines(spark, lines) == kept_lines(lines)


def test_many_rows_of_one_template(spark):
    rng = random.Random(6)
    lines = []
    for _ in range(60):
        cells = [f"c{rng.randrange(10**6)}" for _ in range(5)]
        lines.append("| of the table named here | " + " | ".join(cells) + " |")
        cells[rng.randrange(5)] = "other"
        lines.append("| of the table named here | " + " | ".join(cells) + " |")
    assert found_lines(spark, lines) == kept_lines(lines) == set(range(0, 120, 2))


def test_short_lines_and_lines_without_spaces(spark):
    lines = ["All rights reserved.", "all  rights reserved.", "all rights", "一行没有空格的文字", "一行没有空格的文字", "}"]
    assert found_lines(spark, lines) == {0, 2, 3, 5}


def test_only_exact_copies_are_looked_up_among_the_keys(spark, monkeypatch):
    # Invented texts: 20 different ones, and three copies of the first.
    texts = [f"w{k} x{k} y{k} z{k} v{k} u{k}" for k in range(20)]
    rows = [(k, text) for k, text in enumerate(texts + texts[:1] * 3)]
    stored = {}

    def store(df, purpose, *key):
        stored[purpose] = store_table(df, purpose, *key)
        return stored[purpose]

    store_table = jaccard.store_table
    monkeypatch.setattr(jaccard, "store_table", store)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.where("component_id = 0").collect()} == {0, 20, 21, 22}
    assert {r.doc_id for r in stored["exact-copies"].collect()} == {20, 21, 22}
