"""Bounded, repeatable samples of labelled rows for training small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 30


def class_counts(rows: DataFrame, class_col: str) -> dict:
    """Rows of every class; rows without a class are left out."""
    known = rows.filter(F.col(class_col).isNotNull())
    return {label: count for label, count in known.groupBy(class_col).count().collect()}


def sample_per_class(
    rows: DataFrame, class_col: str, key_col: str, counts: dict, per_class: int
) -> DataFrame:
    """About ``per_class`` rows of every class in ``counts``, chosen by a hash of ``key_col``.

    The choice depends on the keys alone, so reruns pick the same rows.  A class
    with fewer rows is kept whole.
    """
    limit = F.lit(0)
    for label, count in counts.items():
        share = min(1.0, per_class / count)
        limit = F.when(F.col(class_col) == F.lit(label), int(share * HASH_RANGE)).otherwise(limit)
    return rows.filter(F.pmod(F.xxhash64(key_col), F.lit(HASH_RANGE)) < limit)


def labelled_texts(
    documents: DataFrame, labels: DataFrame, class_col: str, per_class: int, max_chars: int
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts, 0/1 labels and weights of a bounded sample, ready for training in numpy.

    The weights give both classes their share among all labels again.  The
    sampled keys are a few thousand at most, so they are broadcast to the
    documents and no text is shuffled.  Texts over ``max_chars`` characters are
    not used for training, which bounds the memory of the sample.
    """
    counts = class_counts(labels, class_col)
    keys = sample_per_class(labels, class_col, "doc_id", counts, per_class)
    rows = (
        documents.select("doc_id", "text")
        .filter(F.length("text").between(1, max_chars))
        .join(F.broadcast(keys.select("doc_id", class_col)), "doc_id")
        .collect()
    )
    rows.sort(key=lambda row: row["doc_id"])
    truth = np.array([row[class_col] for row in rows], dtype=np.int64)
    share = {label: count / max(1, (truth == label).sum()) for label, count in counts.items()}
    weights = np.array([share[label] for label in truth.tolist()], dtype=np.float64)
    return [row["text"] for row in rows], truth, weights / max(1e-9, weights.mean() if len(rows) else 1)
