"""Language identification by prediction by partial matching.

Every language gets a variable-order context tree over the bytes of its
training texts.  A byte costs ``-log2`` of its probability in the longest known
context; a byte unseen there pays for an escape to the next shorter context,
where bytes already ruled out no longer count.  The statistics are frozen after
training, so the code length of a text under each language is exact, and the
language with the shortest code wins.

All trees share one table of contexts.  A row of that table holds the cost of
every byte class in every language, so a text is scored by array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.llm.batches import with_fields
from cooccur.llm.folding import LETTER, folded_bytes
from cooccur.llm.sampling import class_counts, sample_per_class

UNDETERMINED = "und"
CHUNK = 1 << 18


@dataclass
class LanguageModel:
    """Frozen code lengths of all languages.

    ``classes`` maps a byte to its class.  ``steps[k]`` leads from a context of
    up to ``k`` bytes and the next older byte to a context of up to ``k + 1``.
    ``costs[context * n_classes + class]`` has the bits for each language.
    """

    languages: list[str]
    classes: np.ndarray
    n_classes: int
    steps: list[np.ndarray]
    costs: np.ndarray


def train_language_model(
    texts: dict[str, list[str]], order: int = 3, min_count: int = 2
) -> LanguageModel:
    """Count the context trees of all languages and freeze their code lengths.

    ``order`` is the longest context in bytes; contexts seen fewer than
    ``min_count`` times in all languages together are left out of the trees.
    """
    languages = sorted(texts)
    streams = [
        np.frombuffer(b" " * order + b" ".join(map(folded_bytes, texts[k])) + b" ", np.uint8)
        for k in languages
    ]
    seen = np.flatnonzero(sum((np.bincount(s, minlength=256) for s in streams), np.zeros(256)))
    classes = np.zeros(256, np.int64)  # class 0 stands for all bytes never seen
    classes[seen] = np.arange(1, len(seen) + 1)
    n = len(seen) + 1
    coded = [classes[s] for s in streams]
    target = [c[order:] for c in coded]

    def counts(context: list[np.ndarray], size: int) -> np.ndarray:
        return np.stack(
            [
                np.bincount(c * n + t, minlength=size * n).reshape(size, n)
                for c, t in zip(context, target, strict=True)
            ],
            axis=-1,
        ).astype(np.float32)

    context = [np.zeros(len(t), np.int64) for t in target]
    here = counts(context, 1)
    total, kinds = here.sum(1, keepdims=True), (here > 0).sum(1, keepdims=True)
    uniform = np.full_like(here, np.log2(n))
    costs = np.where(here > 0, _bits(here, total + kinds), _bits(kinds, total + kinds) + uniform)
    escaped = uniform
    steps = []
    for depth in range(1, order + 1):
        # A context grows by the next older byte if that longer context was seen often enough.
        older = [c[order - depth : len(c) - depth] for c in coded]
        longer = [c * n + o for c, o in zip(context, older, strict=True)]
        often = sum(np.bincount(x, minlength=len(here) * n) for x in longer) >= min_count
        step = np.repeat(np.arange(len(here)), n)
        grown = np.flatnonzero(often)
        step[grown] = len(here) + np.arange(len(grown))
        parent = np.concatenate([np.arange(len(here)), grown // n])
        context = [step[x] for x in longer]
        own = counts(context, len(parent))
        own[: len(here)] = here  # contexts that stay short keep the statistics that they had
        new = slice(len(here), None)
        up = parent[new]
        costs_new, escaped_new = _child_costs(own[new], here[up], costs[up], escaped[up])
        costs = np.concatenate([costs, costs_new])
        escaped = np.concatenate([escaped, escaped_new])
        here = own
        steps.append(step.astype(np.int32))
    return LanguageModel(
        languages, classes, n, steps, costs.reshape(-1, len(languages)).astype(np.float32)
    )


def _bits(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Code length of an event of weight ``part`` of ``whole``; certain events are free."""
    return -np.log2(np.maximum(part, 1e-9) / np.maximum(whole, 1e-9))


def _child_costs(
    own: np.ndarray, above: np.ndarray, above_costs: np.ndarray, above_escaped: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Costs in longer contexts, and the costs after an escape from them.

    After an escape, the shorter context counts only bytes that the longer one
    has never seen.  A language without the longer context uses the shorter one.
    """
    left = np.where(own > 0, 0, above)
    total, kinds = left.sum(1, keepdims=True), (left > 0).sum(1, keepdims=True)
    after = np.where(left > 0, _bits(left, total + kinds), above_escaped)
    after = after + np.where((left == 0) & (kinds > 0), _bits(kinds, total + kinds), 0)
    total, kinds = own.sum(1, keepdims=True), (own > 0).sum(1, keepdims=True)
    costs = np.where(own > 0, _bits(own, total + kinds), _bits(kinds, total + kinds) + after)
    known = total > 0
    return np.where(known, costs, above_costs), np.where(known, after, above_escaped)


def code_lengths(model: LanguageModel, text: str) -> np.ndarray:
    """Bits that the whole text takes under each language, read in bounded chunks."""
    order = len(model.steps)
    data = np.frombuffer(b" " * order + folded_bytes(text), np.uint8)
    bits = np.zeros(len(model.languages))
    for start in range(order, len(data), CHUNK):
        coded = model.classes[data[start - order : start + CHUNK]]
        context = np.zeros(len(coded) - order, np.int64)
        for depth, step in enumerate(model.steps, 1):
            context = step[context * model.n_classes + coded[order - depth : len(coded) - depth]]
            context = context.astype(np.int64)
        rows = model.costs.take(context * model.n_classes + coded[order:], axis=0)
        bits += rows.sum(axis=0, dtype=np.float64)
    return bits


def identify(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language and its probability if all languages are equally common."""
    if not text or not model.languages or not LETTER.search(text):
        return UNDETERMINED, 0.0
    bits = code_lengths(model, text)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def fit_languages(
    documents: DataFrame, per_language: int = 400, max_chars: int = 20_000
) -> LanguageModel:
    """Train on about ``per_language`` documents of every value of ``lang``.

    Texts over ``max_chars`` characters are not used, which bounds the sample.
    Rows without text or language teach nothing.  Without any usable row the
    model has no language and predicts ``und``.
    """
    usable = documents.filter(F.length("text").between(1, max_chars)).select("doc_id", "text", "lang")
    sample = sample_per_class(usable, "lang", "doc_id", class_counts(usable, "lang"), per_language)
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda row: row["doc_id"]):
        texts.setdefault(row["lang"], []).append(row["text"])
    if not texts:
        return LanguageModel([], np.zeros(256, np.int64), 1, [], np.zeros((1, 0)))
    return train_language_model(texts)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, read from the whole ``text`` alone.

    A null text, an empty one and one without any letter give ``und`` with score
    0.  Columns of the same names are replaced; all others, and repeated rows, stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [identify(shared.value, text) for text in texts]
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return with_fields(documents, predict, ["lang_pred", "score"])
