"""Toxicity by averaged subword embeddings and a linear softmax.

Text is cut into windows of a few words.  A window is the mean of the embeddings
of its character n-grams, which a linear softmax turns into a probability; both
are trained jointly.  Misspelt words share most n-grams with known ones, so they
are recognised without ever having been seen.  A text is as toxic as its worst
window, however long the rest is.

Softmax and mean are linear in the embeddings.  After training, each n-gram thus
needs a single number, and a text is scored by array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.folding import SPACE, folded_bytes
from cooccur.llm.logistic import fit_logistic, probability
from cooccur.llm.sampling import labelled_texts

BUCKET_BITS = 18
NGRAM_SIZES = (3, 4, 5, 6)
WINDOW_WORDS = 4
DIMENSIONS = 8
CHUNK = 1 << 18


@dataclass
class ToxicityModel:
    """``weight`` of every n-gram bucket, and the calibration of the worst window."""

    weight: np.ndarray
    beta: np.ndarray


def window_ngrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and window of every character n-gram that lies inside one word.

    The spaces around a word belong to it, which marks its ends.
    """
    space = data == SPACE
    starts = ~space[1:] & space[:-1]
    word = np.concatenate([[0], np.cumsum(starts)])
    gaps = np.concatenate([[0], np.cumsum(space)])
    code = data.astype(np.uint32)
    buckets, windows = [], []
    rolling = code
    for size in range(2, max(NGRAM_SIZES) + 1):
        if len(data) < size:
            break
        rolling = rolling[:-1] * np.uint32(0x01000193) ^ code[size - 1 :]
        if size in NGRAM_SIZES:
            inner = gaps[size - 1 : len(data)] == gaps[1 : len(data) - size + 2]
            at = np.flatnonzero(inner)
            buckets.append((rolling[at] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
            windows.append(np.maximum(word[at + 1] - 1, 0) // WINDOW_WORDS)
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets).astype(np.int64), np.concatenate(windows)


def chunks(text: str) -> Iterator[np.ndarray]:
    """The folded text in bounded pieces that end with a word."""
    data = b" " + folded_bytes(text) + b" "
    start = 0
    while start < len(data) - 1:
        end = data.rfind(b" ", start + 1, start + CHUNK) if len(data) - start > CHUNK else len(data) - 1
        end = end if end > start else min(start + CHUNK, len(data) - 1)
        yield np.frombuffer(data, np.uint8, end + 1 - start, start)
        start = end


def worst_window(weight: np.ndarray, text: str) -> float:
    """The highest mean n-gram weight of any window of the whole text; 0 without words."""
    worst = -np.inf
    for data in chunks(text):
        buckets, windows = window_ngrams(data)
        if len(buckets):
            count = np.bincount(windows)
            total = np.bincount(windows, weight[buckets])
            worst = max(worst, (total[count > 0] / count[count > 0]).max())
    return float(worst) if np.isfinite(worst) else 0.0


def train_embeddings(
    buckets: np.ndarray, bags: np.ndarray, truth: np.ndarray, seed: int, epochs: int = 8
) -> np.ndarray:
    """Train embeddings and softmax on bags of n-grams; return the weight of every bucket.

    ``bags`` is the sorted bag number of each n-gram; ``truth`` has a 0 or 1 per
    bag.  Both classes count alike.  Steps are scaled per bucket (Adagrad).
    """
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    table_seen = np.full(1 << BUCKET_BITS, 1e-6, np.float32)
    soft = np.zeros((DIMENSIONS, 2), np.float32)
    soft[:, 1], soft[:, 0] = 1, -1
    soft_seen = np.full(soft.shape, 1e-6, np.float32)
    first = np.searchsorted(bags, np.arange(len(truth) + 1))
    share = 0.5 / np.maximum(1, np.bincount(truth, minlength=2))[truth] * len(truth)
    for _ in range(epochs):
        order = rng.permutation(len(truth))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            size = first[batch + 1] - first[batch]
            batch, size = batch[size > 0], size[size > 0]
            if not len(batch):
                continue
            offset = np.concatenate([[0], np.cumsum(size)[:-1]])
            grams = buckets[np.repeat(first[batch] - offset, size) + np.arange(size.sum())]
            mean = np.add.reduceat(table[grams], offset, axis=0) / size[:, None]
            logits = mean @ soft
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), truth[batch]] -= 1
            p *= share[batch, None] / len(batch)
            soft_slope = mean.T @ p
            pulled = np.repeat((p @ soft.T) / size[:, None], size, axis=0)
            used, slot = np.unique(grams, return_inverse=True)
            slope = np.stack([np.bincount(slot, pulled[:, k]) for k in range(DIMENSIONS)], axis=1)
            table_seen[used] += (slope**2).mean(1)
            table[used] -= (0.3 * slope / np.sqrt(table_seen[used])[:, None]).astype(np.float32)
            soft_seen += soft_slope**2
            soft -= 0.05 * soft_slope / np.sqrt(soft_seen)
    weight = table @ (soft[:, 1] - soft[:, 0])
    weight[np.bincount(buckets, minlength=len(weight)) == 0] = 0  # n-grams never seen say nothing
    return weight


def train_toxicity(
    texts: list[str], toxic: np.ndarray, weights: np.ndarray, rounds: int = 4, seed: int = 7
) -> ToxicityModel:
    """Learn which windows make a text toxic, though only whole texts are labelled.

    The first round takes every window of a toxic text as toxic.  Later rounds
    keep the windows that the model finds worst, in toxic and clean texts alike.
    A fifth of the texts is left out and calibrates the scores.
    """
    fit = np.arange(len(texts)) % 5 != 0
    buckets, bags, owner, first = [], [], [], 0
    for k in np.flatnonzero(fit):
        for data in chunks(texts[k]):
            grams, windows = window_ngrams(data)
            if len(grams):
                order = np.argsort(windows, kind="stable")
                buckets.append(grams[order].astype(np.int32))
                bags.append((first + windows[order]).astype(np.int32))
                owner.append(np.full(windows.max() + 1, k))
                first += windows.max() + 1
    weight = np.zeros(1 << BUCKET_BITS, np.float32)
    if buckets:
        grams, bag, text = np.concatenate(buckets), np.concatenate(bags), np.concatenate(owner)
        kept = np.ones(len(text), bool)
        for turn in range(rounds):
            inside = kept[bag]
            number = np.cumsum(kept) - 1
            weight = train_embeddings(
                grams[inside], number[bag[inside]], toxic[text[kept]], seed, 2 if turn == 0 else 8
            )
            score = np.bincount(bag, weight[grams], minlength=len(text))
            score /= np.maximum(1, np.bincount(bag, minlength=len(text)))
            ranked = np.lexsort((-score, text))
            place = np.arange(len(text)) - np.searchsorted(text[ranked], text[ranked])
            kept = np.zeros(len(text), bool)
            kept[ranked] = place < np.where(toxic[text[ranked]] == 1, 1, 4)
    rest = [t for t, f in zip(texts, fit, strict=True) if not f]
    raw = np.array([worst_window(weight, t) for t in rest]).reshape(-1, 1)
    return ToxicityModel(weight.astype(np.float32), fit_logistic(raw, toxic[~fit], weights[~fit], ridge=1e-4))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, per_class: int = 1500, max_chars: int = 2000
) -> ToxicityModel:
    """Train on about ``per_class`` documents for each value of ``labels.toxic``.

    Texts over ``max_chars`` characters are not used for training.  Without any
    labelled text every score is one half.
    """
    return train_toxicity(*labelled_texts(documents, labels, "toxic", per_class, max_chars))


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``: the probability that the whole text is toxic.

    A null text counts as an empty one.  A column named ``score`` is replaced;
    all others, and repeated rows, stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            raw = np.array([worst_window(model.weight, t or "") for t in texts]).reshape(-1, 1)
            yield pd.Series(probability(raw, model.beta))

    return documents.withColumn("score", score(F.col("text")))
