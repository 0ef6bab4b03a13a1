"""Text quality by compression with dictionaries of good and of bad text.

Two zstandard dictionaries are built from texts labelled good and bad.  A text
that resembles the good ones shrinks more with the good dictionary.  The
difference of both compressed sizes, taken per byte of text and per compressed
byte, is calibrated to a probability on labelled texts that built neither
dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.logistic import fit_logistic, probability
from cooccur.llm.sampling import labelled_texts

LEVEL = 3
DICTIONARY_BYTES = 110_000


@dataclass
class QualityModel:
    """Dictionary contents for good and bad text, and the calibration of their difference."""

    good: bytes
    bad: bytes
    beta: np.ndarray

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known))
        return made

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "beta": self.beta}


def build_dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of the texts, or their plain bytes if they are too few to train one."""
    samples = [text.encode("utf-8", "replace") for text in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-DICTIONARY_BYTES:]


def size_features(model: QualityModel, texts: list[str]) -> np.ndarray:
    """How much smaller the good dictionary makes each whole text, and how small it gets at all."""
    rows = np.zeros((len(texts), 4))  # with products, as the difference means less for short or repetitive texts
    for row, text in zip(rows, texts, strict=True):
        data = text.encode("utf-8", "replace")
        good, bad = (len(c.compress(data)) for c in model.compressors)
        length = len(data) + 20
        row[:] = (
            10 * (bad - good) / length,
            10 * (bad - good) / max(good, bad),
            4 * min(good, bad) / length,
            np.log(length) / 4,
        )
    difference, relative, smallness, length = rows.T
    products = (difference * smallness, relative * smallness, difference * length, smallness * length)
    return np.column_stack([rows, rows**2, *products])


def train_quality(texts: list[str], good: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Build the dictionaries from every other text and calibrate on the rest."""
    turn = np.arange(len(texts)) % 2 == 0
    pick = lambda label: [t for t, g, u in zip(texts, good, turn, strict=True) if u and g == label]
    model = QualityModel(build_dictionary(pick(1)), build_dictionary(pick(0)), np.zeros(13))
    rest = [t for t, u in zip(texts, turn, strict=True) if not u]
    model.beta = fit_logistic(size_features(model, rest), good[~turn], weights[~turn])
    return model


def fit_quality(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000
) -> QualityModel:
    """Train on about ``per_class`` documents for each value of ``labels.quality``.

    Texts over ``max_chars`` characters are not used for training.  Without any
    labelled text every score is one half.
    """
    return train_quality(*labelled_texts(documents, labels, "quality", per_class, max_chars))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score``: the probability that the whole text is good.

    A null text counts as an empty one.  A column named ``score`` is replaced;
    all others, and repeated rows, stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = size_features(shared.value, ["" if t is None else t for t in texts])
            yield pd.Series(probability(rows, shared.value.beta))

    return documents.withColumn("score", score(F.col("text")))
