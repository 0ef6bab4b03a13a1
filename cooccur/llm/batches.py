"""Python functions over the texts of a table, with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_CHARS = 1 << 20


def text_runs(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in order, in runs of about a million characters; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= RUN_CHARS:
            yield run
            run, size = [], 0
    yield run


def with_fields(documents: DataFrame, about: Callable[..., Column], fields: list[str]) -> DataFrame:
    """``documents`` with the ``fields`` of the struct that a Python function returns for ``text``.

    Columns of the same names are replaced.  Spark copies a deterministic function into
    every filter on its result, and each copy runs in Python processes of its own with
    their own model; so the function is marked as one to evaluate once.
    """
    held = "about"
    while held in map(str.lower, documents.columns):
        held += "_"
    found = documents.withColumn(held, about.asNondeterministic()(F.col("text")))
    return found.withColumns({name: F.col(held)[name] for name in fields}).drop(held)
