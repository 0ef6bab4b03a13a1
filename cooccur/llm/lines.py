"""Removal of lines that repeat across documents, exactly or nearly.

Lines are compared as lower-case words.  Equal ones form a class, however short.  Two
classes are near copies if one turns into the other by changing, adding or dropping
at most one word in ten of the longer line.

Every line has a SimHash of its words, and blocks of words as join keys.  By the
pigeonhole principle so few edits leave some block of near copies untouched.  Lines with
a common block and similar SimHashes are gathered, and gathered lines are verified by
the edit distance of their words.  Only verified pairs connect lines to groups.  Of every
group, the first occurrence stays, by document and line.

The blocks are made of words, because bits of the SimHash itself seldom agree: changing
one word in ten flips 9 of its 64 bits on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.batches import text_runs
from cooccur.llm.components import connected_components
from cooccur.llm.shingles import FACTOR, mixed, placed_words, text_bytes
from cooccur.session import store_table

WORDS_PER_EDIT = 10
KEY_WORDS = 4
BIN_WORDS = 500_000
BLOCK_WORDS = 500_000
SHORT_RUN = 16
COMPARED_ROWS = 128
WIDE_SKETCH = 64
LARGEST_DISTANCE = 20  # bits in which SimHashes of near copies differ: 9 on average, with a deviation of 3
BYTE_ONES = np.uint64(0x0101010101010101)
KEYED = np.dtype([("key", "<u4"), ("line", "<i8")])


def line_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first word of every line that has any, and that line's number.

    The texts are joined by line feeds and their lines counted through.
    """
    data = text_bytes("\n".join(texts))
    places, hashes = placed_words(data)
    line = np.searchsorted(np.flatnonzero(data == 0x0A), places)
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    return hashes, starts, line[starts]


def line_contents(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of all words in order, and the number of words, of every line."""
    words = np.diff(np.append(starts, len(hashes)))
    if not len(starts):
        return np.zeros(0, np.int64), words[:0]
    order = (np.arange(len(hashes)) - np.repeat(starts, words) + 1).astype(np.uint64)
    return np.add.reduceat(mixed(hashes + order * FACTOR), starts).view(np.int64), words


def described_lines(texts: list[str]) -> dict[str, np.ndarray | list[bytes]]:
    """For every line with words: its text, number, hash of all words in order, number of words and fingerprints."""
    hashes, starts, line = line_words(texts)
    content, words = line_contents(hashes, starts)
    first = np.cumsum([0] + [text.count("\n") + 1 for text in texts])
    text = np.searchsorted(first, line, side="right") - 1
    return {
        "text": text,
        "number": line - first[text],
        "line": content,
        "words": words,
        "sketch": wide_sketches(hashes, words),
        "simhash": simhashes(hashes, starts, words).view(np.int64) if len(starts) else content,
    }


def wide_sketches(hashes: np.ndarray, words: np.ndarray) -> list[bytes]:
    """As :func:`sketches`, but with at least as many bits as the line has words, in cells of 64."""
    cells = 1 << np.ceil(np.log2(np.maximum(words, 64) / 64)).astype(np.int64)
    ends = np.cumsum(cells)
    bits = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
    cell = (hashes >> np.uint64(40)).astype(np.int64) & np.repeat(cells - 1, words)
    np.bitwise_xor.at(bits, np.repeat(ends - cells, words) + cell, np.uint64(1) << (hashes >> np.uint64(58)))
    data = bits.tobytes()
    return [data[8 * start : 8 * end] for start, end in zip((ends - cells).tolist(), ends.tolist(), strict=True)]


def simhashes(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """64 bits a line, each set if it is set in more than half of the hashes of its words.

    Eight bits at a time are counted in the bytes of one number, which hold up to 255 words.
    """
    pieces = -(-words // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    counts = np.stack([np.add.reduceat(hashes >> np.uint64(k) & BYTE_ONES, cuts) for k in range(8)], axis=1)
    votes = np.add.reduceat(counts.view(np.uint8).reshape(len(cuts), 64).astype(np.int32), first)
    return np.packbits(2 * votes > words[:, None], axis=1).view(np.uint64).ravel()


def untouched_words(words: np.ndarray) -> np.ndarray:
    """The length of a run of words that a line shares with each of its near copies.

    With ``k`` edits in ``10 k`` words or more, ``9 k`` words or more stay, in ``k + 1``
    runs at most, so that one run has at least ``9 k / (k + 1)``.
    """
    unedited = WORDS_PER_EDIT - 1
    return unedited - unedited // (np.maximum(words // WORDS_PER_EDIT, 1) + 1)


def line_keys(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all lines, of which near copies have one in common, and the line of each key.

    A key stands for a block of ``KEY_WORDS`` words in a row.  Of every run of words as long as
    near copies share, the smallest key is taken.  A longer line may take it from a
    longer run, but then it is the smallest of the shorter runs around it, too.
    """
    span = np.repeat(untouched_words(words), words)
    keys = np.zeros(len(hashes), np.uint64)
    for k in range(min(KEY_WORDS, len(keys))):
        keys[: len(keys) - k] = keys[: len(keys) - k] * FACTOR + hashes[k:]
    keys = mixed(keys)
    lowest = keys.copy()
    for k in range(1, WORDS_PER_EDIT - KEY_WORDS):
        np.minimum(lowest[:-k], keys[k:], out=lowest[:-k], where=span[:-k] >= KEY_WORDS + k)
    owner = np.repeat(np.arange(len(starts)), words)
    place = np.arange(len(hashes)) - np.repeat(starts, words)
    taken = place + span <= np.repeat(words, words)
    taken[1:] &= (lowest[1:] != lowest[:-1]) | (place[1:] == 0)
    return lowest[taken], owner[taken]


def sketches(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64 bits a line, each telling if an odd number of words fall on it; an edit flips two at most."""
    return np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), starts)


def told_apart(hashes: np.ndarray, starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes that differ also between the first, second and later occurrences of a word in a line.

    Without that, lines that repeat a few words would have nearly empty sketches.
    """
    owner = np.repeat(np.arange(len(starts)), words)
    order = np.lexsort((hashes, owner))
    first = np.ones(len(order), bool)
    first[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    place = np.arange(len(order))
    occurrence = place - np.maximum.accumulate(np.where(first, place, 0))
    told = np.empty_like(hashes)
    told[order] = mixed(hashes[order] + occurrence.astype(np.uint64) * FACTOR)
    return told


def keyed_lines(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The full keys of all different lines, and a row of ``KEYED`` for each."""
    hashes, starts, _ = line_words(texts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, KEYED)
    content, words = line_contents(hashes, starts)
    keys, owner = line_keys(hashes, starts, words)
    once = np.zeros(len(starts), bool)
    once[np.unique(content, return_index=True)[1]] = True
    once &= words >= WORDS_PER_EDIT - 1  # shorter lines have no near copies
    keys, owner = keys[once[owner]], owner[once[owner]]
    rows = np.empty(len(keys), KEYED)
    rows["key"], rows["line"] = keys >> np.uint64(32), content[owner]
    return keys, rows


def shared_keys(rows: np.ndarray) -> np.ndarray:
    """The different rows of ``KEYED`` whose key belongs to several lines, by key and line."""
    rows = rows[np.argsort(rows["key"])]
    same = rows["key"][1:] == rows["key"][:-1]
    rows = rows[np.append(same, False) | np.append(False, same)] if len(rows) else rows
    rows = rows[np.lexsort((rows["line"], rows["key"]))]
    key, line = rows["key"], rows["line"]
    new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1])) if len(rows) else np.zeros(0, bool)
    rows = rows[new]
    _, times = np.unique(rows["key"], return_counts=True)
    return rows[np.repeat(times > 1, times)]


def few_flips(words: np.ndarray, sketch: np.ndarray, other_words: np.ndarray, other_sketch: np.ndarray) -> np.ndarray:
    """Whether the numbers of words and the sketches of lines allow them to be near copies."""
    edits = np.maximum(words, other_words) // WORDS_PER_EDIT
    flipped = np.bitwise_count(sketch ^ other_sketch)
    return (flipped <= 2 * edits) & (np.abs(words - other_words) <= edits)


class MarkedLines:
    """Lines with the fingerprints that tell which of them may be near copies."""

    def __init__(self, words: np.ndarray, simhash: np.ndarray, sketch: list[bytes]) -> None:
        self.words, self.simhash = words, simhash.view(np.uint64)
        self.cells = np.array([len(own) // 8 for own in sketch], np.int64)
        self.start = np.cumsum(self.cells) - self.cells
        self.bits = np.frombuffer(b"".join(sketch), np.uint64)

    def sketches(self, rows: np.ndarray, cells: int) -> np.ndarray:
        """Sketches with so many cells; those with twice as many are folded."""
        at = self.start[rows, None] + np.arange(cells)
        folded = np.minimum(at + cells, len(self.bits) - 1)
        return self.bits[at] ^ np.where(self.cells[rows, None] > cells, self.bits[folded], np.uint64(0))

    def near(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Whether the lines at these places may be near copies, pair by pair."""
        edits = np.maximum(self.words[one], self.words[two]) // WORDS_PER_EDIT
        near = np.abs(self.words[one] - self.words[two]) <= edits
        near &= np.bitwise_count(self.simhash[one] ^ self.simhash[two]) <= LARGEST_DISTANCE
        left = np.flatnonzero(near)
        cells = np.minimum(self.cells[one[left]], self.cells[two[left]])
        for size in np.unique(cells):
            pair = left[cells == size]
            flipped = np.bitwise_count(self.sketches(one[pair], size) ^ self.sketches(two[pair], size))
            near[pair] = flipped.sum(axis=1, dtype=np.int64) <= 2 * edits[pair]
        return near


def with_company(lines: MarkedLines, rows: np.ndarray) -> np.ndarray:
    """Those of ``rows`` that may be near copies of another one; they come by number of words."""
    words, kept = lines.words[rows], []
    for start in range(0, len(rows), COMPARED_ROWS):
        own = rows[start : start + COMPARED_ROWS]
        low = np.searchsorted(words, lines.words[own[0]] * (WORDS_PER_EDIT - 1) // WORDS_PER_EDIT)
        high = np.searchsorted(words, lines.words[own[-1]] * WORDS_PER_EDIT // (WORDS_PER_EDIT - 1), "right")
        near = lines.near(np.repeat(own, high - low), np.tile(rows[low:high], len(own)))
        kept.append(own[np.count_nonzero(near.reshape(len(own), -1), axis=1) > 1])
    return np.concatenate(kept)


def gathered_lines(key: np.ndarray, line: np.ndarray, lines: MarkedLines) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of lines that connect all those with a common key that may be near copies.

    Few lines with one key are compared pair by pair.  Among many, groups grow line by
    line, which gives one pair a line however many are alike.
    """
    order = np.lexsort((line, lines.words, key))
    key = key[order]
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    length = np.diff(np.append(starts, len(key)))
    short = np.flatnonzero(np.repeat(length <= SHORT_RUN, length))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SHORT_RUN):
        a, b = short[:-step], short[step:]
        together = key[a] == key[b]
        if not together.any():
            break
        a, b = order[a[together]], order[b[together]]
        near = lines.near(a, b)
        left.append(line[a[near]])
        right.append(line[b[near]])
    for start, size in zip(starts[length > SHORT_RUN], length[length > SHORT_RUN], strict=True):
        free = with_company(lines, order[start : start + size])
        waiting: list[int] = []
        while len(free):
            if not waiting:
                waiting, free = [int(free[0])], free[1:]
            row = waiting.pop()
            near = lines.near(free, np.full(len(free), row))
            if near.any():
                found, free = free[near], free[~near]
                left.append(np.full(len(found), line[row]))
                right.append(line[found])
                waiting += found.tolist()
    return np.concatenate(left), np.concatenate(right)


def word_edits(one: list[int], two: list[int]) -> int:
    """The edit distance of two lists of words.

    A column of the distance table is held as the bits of two numbers: where it rises
    by one from the row above, and where it falls.
    """
    places: dict[int, int] = {}
    for k, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << k
    every, last = (1 << len(one)) - 1, 1 << len(one) >> 1
    rises, falls, distance = every, 0, len(one)
    for word in two:
        same = places.get(word, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        more, less = falls | ~(level | rises), rises & level
        distance += bool(more & last) - bool(less & last)
        more = more << 1 | 1
        rises = (less << 1 | ~(level | more)) & every
        falls = more & level & every
    return distance


def near_copies(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two lines of hashed words differ in at most one word in ten of the longer one."""
    edits = max(len(one), len(two)) // WORDS_PER_EDIT
    if len(one) == len(two) and np.count_nonzero(one != two) <= edits:
        return True
    return word_edits(one.tolist(), two.tolist()) <= edits


def linked_lines(texts: list[str], gathering: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different lines that connect all near copies of each gathering.

    Groups grow line by line.  A line leaves the free ones only when its edit distance
    from a line of the group has been found small enough.
    """
    hashes, starts, _ = line_words(texts)
    line, words = line_contents(hashes, starts)
    ends = starts + words
    told = told_apart(hashes, starts, words)
    sketch = sketches(told, starts)
    # Long lines, whose 64 bits are all in use, are also told apart by wider sketches.
    cell = (told >> np.uint64(40) & np.uint64(WIDE_SKETCH - 1)).astype(np.int64)
    wide = np.zeros(len(starts) * WIDE_SKETCH, np.uint64)
    own_cell = np.repeat(np.arange(len(starts)) * WIDE_SKETCH, words) + cell
    np.bitwise_xor.at(wide, own_cell, np.uint64(1) << (told >> np.uint64(34) & np.uint64(63)))
    wide = wide.reshape(-1, WIDE_SKETCH)
    wider = (np.bitwise_xor.reduce(wide.reshape(len(starts), -1, 8), axis=1), wide)
    order = np.argsort(gathering, kind="stable")
    left, right = [], []
    for free in np.split(order, np.flatnonzero(np.diff(gathering[order])) + 1):
        waiting: list[int] = []
        while len(free):
            if not waiting:
                waiting, free = [int(free[0])], free[1:]
            row = waiting.pop()
            near = np.flatnonzero(few_flips(words[free], sketch[free], words[row], sketch[row]))
            for bits_of in wider:
                flipped = np.bitwise_count(bits_of[free[near]] ^ bits_of[row]).sum(axis=1, dtype=np.int64)
                near = near[flipped <= 2 * (np.maximum(words[free[near]], words[row]) // WORDS_PER_EDIT)]
            own = hashes[starts[row] : ends[row]]
            near = [k for k in near if near_copies(own, hashes[starts[free[k]] : ends[free[k]]])]
            if near:
                found, free = free[near].tolist(), np.delete(free, near)
                left += [row] * len(found)
                right += found
                waiting += found
    return line[np.array(left, np.int64)], line[np.array(right, np.int64)]


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``removed``, the numbers of its lines that an earlier occurrence repeats.

    Documents that keep all lines are left out, as are those with a null ``doc_id``.
    Lines count from 0 and end at a line feed; those without words are never repeats.
    Words end at white space.  So lines of fewer than nine words, and those of scripts
    that put no spaces between words, repeat only lines with the same words.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in text_runs(batch["text"]):
                rows = pd.DataFrame(described_lines(texts))
                yield rows.assign(doc_id=batch["doc_id"].to_numpy()[done + rows.pop("text")])
                done += len(texts)

    texts = documents.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    schema = "number int, line long, words int, sketch binary, simhash long, doc_id "
    schema += documents.schema["doc_id"].dataType.simpleString()
    lines = store_table(texts.mapInPandas(describe, schema), "lines")
    first = F.min(F.struct("doc_id", "number")).alias("first")
    about = [F.first(name).alias(name) for name in ("words", "sketch", "simhash")]
    classes = lines.groupBy("line").agg(first, F.count("*").alias("n"), *about)
    classes = store_table(classes, "line-classes")
    groups = connected_components(_edited_copies(texts, classes))
    grouped = classes.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn(
        "component", F.coalesce("component", "line")
    )
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"), F.sum("n").alias("n"))
    kept = grouped.select("line", "component").join(kept.filter("n > 1"), "component").select("line", "kept")
    return (
        lines.join(kept, "line")
        .filter((F.col("doc_id") != F.col("kept.doc_id")) | (F.col("number") != F.col("kept.number")))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("number")).alias("removed"))
    )


def _gatherings(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``component`` of lines that common keys connect with possible near copies.

    Keys are dealt to bins, and each run of texts sends a bin all of its keys in one row.
    """
    bins = 1 + (classes.agg(F.sum("words")).first()[0] or 0) // BIN_WORDS

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for run in text_runs(batch["text"]):
                keys, rows = keyed_lines(run)
                number = (keys % np.uint64(bins)).astype(np.int64)
                order = np.argsort(number, kind="stable")
                used, first = np.unique(number[order], return_index=True)
                parts = np.split(rows[order], first[1:]) if len(used) else []
                yield pd.DataFrame({"bin": used, "keyed": [part.tobytes() for part in parts]})

    def share(dealt: pd.DataFrame) -> pd.DataFrame:
        rows = shared_keys(np.frombuffer(b"".join(dealt["keyed"]), KEYED))
        return pd.DataFrame({"key": rows["key"].astype(np.int64) + (int(dealt["bin"].iloc[0]) << 32), "line": rows["line"]})

    def gather(shared: pd.DataFrame) -> pd.DataFrame:
        words, simhash = shared["words"].to_numpy(), shared["simhash"].to_numpy()
        lines = MarkedLines(words, simhash, shared["sketch"].tolist())
        left, right = gathered_lines(shared["key"].to_numpy(), shared["line"].to_numpy(), lines)
        return pd.DataFrame({"left": np.minimum(left, right), "right": np.maximum(left, right)}).drop_duplicates()

    dealt = texts.select("text").mapInPandas(deal, "bin long, keyed binary")
    shared = dealt.groupBy("bin").applyInPandas(share, "key long, line long")
    marked = shared.join(classes.select("line", "words", "sketch", "simhash"), "line")
    marked = marked.withColumn("bin", F.pmod("key", F.lit(1 + bins // 8)))
    return connected_components(marked.groupBy("bin").applyInPandas(gather, "left long, right long"))


def _edited_copies(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs of lines that connect all near copies.

    Small gatherings share a block.  One with more words than a block may hold is
    split, and each pair of its splits is a block of its own.
    """
    gathered = _gatherings(texts, classes)
    gathered = gathered.union(gathered.select("component", "component").distinct())
    sized = store_table(gathered.join(classes.withColumnRenamed("line", "node"), "node"), "gathered-lines")
    weights = sized.groupBy("component").agg(F.ceil(F.sum("words") / BLOCK_WORDS).cast("int").alias("splits"))
    total = sized.agg(F.sum("words")).first()[0] or 0
    blocks = (
        sized.join(weights, "component")
        .withColumn("split", F.pmod(F.xxhash64("node"), F.col("splits")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
        .filter((F.col("other") != F.col("split")) | (F.col("splits") == 1))
        .select(
            "first.*",
            "component",
            F.when(F.col("splits") == 1, F.pmod(F.xxhash64("component"), F.lit(1 + 8 * total // BLOCK_WORDS)))
            .otherwise(F.col("component"))
            .alias("block"),
            F.least("split", "other").alias("row"),
            F.greatest("split", "other").alias("column"),
        )
    )

    def link(block: pd.DataFrame) -> pd.DataFrame:
        left, right = linked_lines(block["text"].tolist(), block["component"].to_numpy())
        return pd.DataFrame({"left": left, "right": right})

    places = store_table(blocks, "line-blocks")
    return (
        texts.join(places, "doc_id")
        .withColumn("text", F.get(F.split("text", "\n"), F.col("number")))
        .filter(F.col("text").rlike(r"[^ \t-\r]"))
        .groupBy("block", "row", "column")
        .applyInPandas(link, "left long, right long")
    )


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with every repeated line taken out of ``text``.

    All rows and columns stay, in any number of copies.  A text of which every line
    occurs earlier becomes empty; a null text stays null.  Rows with one ``doc_id``
    count as one document, and rows without one keep their text.
    """
    removed = repeated_lines(documents).select(F.col("doc_id").alias("_doc_id"), F.col("removed").alias("_removed"))
    left = F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_removed", k))
    return (
        documents.join(removed, F.col("doc_id") == F.col("_doc_id"), "left")
        .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
        .drop("_doc_id", "_removed")
        .select(*documents.columns)
    )
