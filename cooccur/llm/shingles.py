"""Word shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close ones end up far apart."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def powers(bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``FACTOR``."""
    return np.multiply.accumulate(np.full(1 << bits, FACTOR))


def text_bytes(text: str | None) -> np.ndarray:
    """The text in UTF-8 with A-Z in lower case."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of every word, split at ASCII white space, with A-Z in lower case."""
    return placed_words(text_bytes(text))[1]


def placed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every word begins, and its hash."""
    inside = ~SPACES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    # A byte counts by its place in the word; the spaces after a word count nothing.
    place = np.arange(len(data)) - np.maximum.accumulate(np.where(first, np.arange(len(data)), 0))
    values = BYTE_VALUES[data] * powers(int(place.max()).bit_length())[place]
    values[~inside] = 0
    return starts, mixed(np.add.reduceat(values, starts))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct hashes of all runs of ``words`` words, ascending.

    A shorter text counts as one run; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - words + 1)
    total = np.full(runs, np.uint64(min(len(hashes), words)))
    for k in range(min(words, len(hashes))):
        total = mixed(total * FACTOR + hashes[k : k + runs])
    return np.unique(total)
