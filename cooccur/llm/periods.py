"""Passages that repeat the same words over and over, found in a grammar of the text.

A run is a stretch of words in which every word equals the one ``period`` words on, at
least four times over, and that no word next to it continues.

Words that occur fewer than four times between two such words cannot lie in a run.
They are taken out first, which leaves little of ordinary text.  What is left is
compressed by recursive pairing (Re-Pair): neighbouring symbols are replaced by a new
one, the most frequent pairs first.  Pairs that do not overlap with more frequent ones
are replaced in the same round, so a few rounds lead to one symbol for each stretch.

Every symbol stands for two parts.  A run lies across the boundary of the parts of some
symbol, and equal symbols have equal runs there.  So each symbol is searched once, and
its runs are copied to all places where it stands.  Runs cut off at the end of a symbol
are part of a longer one, found in a larger symbol, and only the longest stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.shingles import mixed, powers

LEAST_TIMES = 4
LEAST_WORDS = 6
CHARS_AT_ONCE = 1 << 22
FOUND = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def repetitive_words(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Places of all words that may lie in a run, and some more.

    Words are taken out until only few more would go, so that no text needs many passes.
    """
    at = np.arange(len(word))
    while len(at):
        piece = pieces(at, text)
        _, same, times = np.unique(piece * (word.max() + 1) + word[at], return_inverse=True, return_counts=True)
        kept = (times[same] >= LEAST_TIMES) & (np.bincount(piece)[piece] >= LEAST_WORDS)
        at = at[kept]
        if np.count_nonzero(~kept) * 16 <= len(kept):
            break
    return at


def pieces(at: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A number for each stretch of neighbouring places in one text."""
    new = np.append(False, (np.diff(at) != 1) | (np.diff(text[at]) != 0)) if len(at) else np.zeros(0, bool)
    return np.cumsum(new)


def paired(word: np.ndarray, piece: np.ndarray) -> np.ndarray:
    """Symbol, start, length and length of the left part, a row for each place where a symbol stands."""
    symbol, start, length = word.astype(np.int64), np.arange(len(word)), np.ones(len(word), np.int64)
    symbols = int(symbol.max(initial=0)) + 1
    rows = []
    while True:
        joined = piece[1:] == piece[:-1]
        if not joined.any():
            return np.concatenate(rows, axis=1) if rows else np.zeros((4, 0), np.int64)
        code = symbol[:-1] * symbols + symbol[1:]
        pair, own, times = np.unique(code[joined], return_inverse=True, return_counts=True)
        # Pairs by how frequent they are; equally frequent ones in an arbitrary, fixed order.
        place = np.empty(len(pair), np.int64)
        place[np.lexsort((mixed(pair.view(np.uint64)), times))] = np.arange(len(pair))
        rank = np.full(len(joined) + 2, -1)
        rank[1:-1][joined] = place[own]
        rank, before, after = rank[1:-1], rank[:-2], rank[2:]
        # Of overlapping equal pairs, as in "a a a", every second one is taken.
        begin = np.maximum.accumulate(np.where(rank != before, np.arange(len(rank)), 0))
        odd = (np.arange(len(rank)) - begin) % 2 == 1
        taken = np.flatnonzero((rank >= 0) & (rank >= before) & (rank >= after) & ~odd)
        new = np.unique(rank[taken], return_inverse=True)[1] + symbols
        total = length[taken] + length[taken + 1]
        rows.append(np.stack([new, start[taken], total, length[taken]]))
        symbol[taken], length[taken] = new, total
        symbols = int(new.max()) + 1
        left = np.ones(len(symbol), bool)
        left[taken + 1] = False
        symbol, start, length, piece = symbol[left], start[left], length[left], piece[left]


def crossing_runs(word: np.ndarray, sums: np.ndarray, low: int, middle: int, high: int) -> list[tuple[int, int, int]]:
    """Start, length and period of the runs between ``low`` and ``high`` that lie across ``middle``.

    Such a run repeats its period on one side of the middle at once.  ``sums`` are running
    sums of hashes, which show all periods for which this may be so.
    """
    factors = powers(int(high - low).bit_length())
    found = []
    for side, room in ((1, high - middle), (-1, middle - low)):
        period = np.arange(1, min((high - low) // LEAST_TIMES, room // 2) + 1)
        begin = middle if side > 0 else middle - 2 * period
        first, second = sums[begin + period] - sums[begin], sums[begin + 2 * period] - sums[begin + period]
        period = period[first * factors[period - 1] == second]
        while len(period):
            q, period = int(period[0]), period[1:]
            at = (middle if side > 0 else middle - 2 * q) - low
            broken = np.flatnonzero(word[low : high - q] != word[low + q : high])
            k = int(np.searchsorted(broken, at))
            end = int(broken[k]) if k < len(broken) else high - low - q
            if end < at + q:
                continue  # different words with equal hashes
            start, end = low + (int(broken[k - 1]) + 1 if k else 0), low + end + q
            if end - start >= max(LEAST_WORDS, LEAST_TIMES * q) and start < middle < end:
                found.append((start - low, end - start, q))
            within = 2 * period <= (end - middle if side > 0 else middle - start)
            period = period[(period % q != 0) | ~within]
    return found


def periodic_runs(text: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Start, length and period of all runs, by start and period; ``text`` and ``word`` number every word."""
    at = repetitive_words(text, word)
    left = word[at]
    symbol, start, length, part = paired(left, pieces(at, text))
    sums = np.append(np.uint64(0), np.cumsum(mixed(left.astype(np.uint64) + np.uint64(1)) * powers(len(left).bit_length())[: len(left)]))
    order = np.argsort(symbol, kind="stable")
    symbol, start = symbol[order], start[order]
    begins = np.flatnonzero(np.diff(symbol, prepend=-1, append=-1))
    runs = []
    for begin, end in zip(begins, begins[1:]):
        total, low = length[order[begin]], start[begin]
        if total >= LEAST_WORDS:
            for offset, size, period in crossing_runs(left, sums, low, low + part[order[begin]], low + total):
                places = at[start[begin:end] + offset]
                runs.append(np.stack([places, np.full_like(places, size), np.full_like(places, period)]))
    if not runs:
        return np.zeros((3, 0), np.int64)
    start, length, period = np.concatenate(runs, axis=1)
    order = np.lexsort((-length, start, period))
    reach = (period * (len(word) + 1) + start + length)[order]
    longest = order[np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])]
    longest = longest[np.lexsort((period[longest], start[longest]))]
    return np.stack([start[longest], length[longest], period[longest]])


def collapsed_texts(texts: pa.Array) -> pa.StructArray:
    """The runs of every text, and its words without the repeats in them."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat = words.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # an empty text is split into one empty word
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())[filled]
    flat = flat.filter(pa.array(filled))
    start, length, period = periodic_runs(text, flat.dictionary_encode().indices.to_numpy().astype(np.int64))
    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change)[:-1] == 0
    numbers = np.arange(len(texts) + 1)
    left = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(text[kept], numbers), pa.int32()), flat.filter(pa.array(kept))
    )
    of = text[start]
    own = pa.StructArray.from_arrays(
        [pa.array(start - np.searchsorted(text, of)), pa.array(length), pa.array(period)], ["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, numbers), pa.int32()), own)
    return pa.StructArray.from_arrays([runs, pc.binary_join(left, " ")], ["runs", "collapsed"])


def with_periodic_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs``, the repeated passages of ``text``, and ``collapsed``, the text without repeats.

    Words end at white space and are compared exactly.  Runs have ``start`` (the number of
    their first word, from 0), ``length`` and ``period``, and come by start, then period.
    Only the first period of a run stays in ``collapsed``, whose words are joined by single
    spaces.  A null text has no runs and becomes an empty one.  Columns of the same names
    are replaced; all others, and repeated rows, stay.
    """

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            window = np.cumsum(pc.binary_length(pc.fill_null(texts, "")).to_numpy()) // CHARS_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(window)) + 1), len(texts)]
            yield pa.concat_arrays([collapsed_texts(texts[a:b]) for a, b in zip(edges, edges[1:])])

    found = documents.drop("runs", "collapsed").withColumn("_found", search(F.col("text")))
    return found.select("*", "_found.runs", "_found.collapsed").drop("_found")
