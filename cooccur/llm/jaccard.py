"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Documents with the same set of n-grams form a class, and one of each class goes on.
The others are compared as a sparse matrix of documents by n-grams, multiplied with
itself block by block: a row's product counts the n-grams that it shares with all
rows of the block, and counts below the bound given by both sizes are discarded.

Blocks hold only documents that may be similar enough.  Two similar sets differ in
a limited number of n-grams.  Cut the range of hashes into more parts than that,
and some part must be equal in both.  So documents are gathered that agree on all
n-grams of a part.  Passages that many texts quote do not gather them, because a
part mixes n-grams from the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cooccur.llm.components import connected_components
from cooccur.llm.shingles import FACTOR, mixed, shingle_set
from cooccur.session import store_table

BAND = 1.3
BLOCK_SHINGLES = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Runs of ``words`` words; sets are linked if they share ``percent`` of their union."""

    words: int = 5
    percent: int = 80


def band_of(size: int) -> int:
    """The band of set sizes that ``size`` lies in; each is ``BAND`` times as wide as the last."""
    return int(np.floor(np.log(size) / np.log(BAND) + 1e-9))


@lru_cache(maxsize=256)
def parts_of(band: int, percent: int) -> tuple[int, int]:
    """The number of hash parts for sets up to the top of a band, and how many are spare.

    Linked sets of up to ``u`` n-grams have a union of at most ``200 u / (100 + percent)``
    and differ in ``100 - percent`` per cent of it.  With one part more, some part is
    equal; the spare ones on top allow every set to leave out that many.  No parts are
    needed where linked sets cannot differ at all.
    """
    largest = int(np.ceil(BAND ** (band + 1) - 1e-9))
    differ = 2 * largest * (100 - percent) // (100 + percent)
    spare = differ // 2
    return (differ + 1 + spare, spare) if differ else (0, 0)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One key for the contents of every hash part of a set, in each band it is compared in.

    A set is compared in its own band, and in every higher one if it is large enough
    to be linked with a set from there.  Parts of few n-grams match by chance, so the
    smallest ones are left out, as many as there are spare parts.  Of the equal parts
    of two linked sets, the largest comes after more others than that in both, so it
    is always kept.
    """
    if not len(shingles):
        return np.zeros(0, np.int64)
    own = band_of(len(shingles))
    keys = []
    bands = [own, own + 1]
    while 100 * len(shingles) >= percent * np.ceil(BAND ** (bands[-1] + 1) - 1e-9):
        bands.append(bands[-1] + 1)
    for band in bands:
        parts, spare = parts_of(band, percent)
        if not parts or (band > own and 100 * len(shingles) < percent * np.floor(BAND**band)):
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        edges = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles * FACTOR))])
        content = total[edges[1:]] - total[edges[:-1]]
        key = mixed(content + mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append(key[np.argsort(np.diff(edges), kind="stable")[spare:]])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the first row of the group that links connect it with.

    Groups are grown row by row.  A row's overlaps are counted only with rows that no
    group holds yet, so a large group of near copies is not compared pair by pair.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1] if len(sets) else np.zeros(0, int)
    owner = np.repeat(np.arange(len(sets)), sizes)
    group = np.full(len(sets), -1)
    covered = 0  # rows in the matrix that still were free when it was built

    def free_columns() -> tuple[np.ndarray, np.ndarray]:
        free = np.flatnonzero(group[owner] < 0)
        free = free[np.argsort(column[free], kind="stable")]
        return owner[free], np.searchsorted(column[free], np.arange(column.max() + 2))

    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start] = start
        waiting = [start] if sizes[start] else []
        while waiting:
            row = waiting.pop()
            open_rows = int((group < 0).sum())
            if not open_rows:
                break
            if not covered or open_rows < covered / 2:
                members, first = free_columns()
                covered = open_rows
            own = column[ends[row] : ends[row + 1]]
            length = first[own + 1] - first[own]
            offset = np.repeat(first[own] - np.cumsum(length) + length, length)
            touched, shared = np.unique(members[offset + np.arange(length.sum())], return_counts=True)
            union = sizes[row] + sizes[touched] - shared
            near = touched[(100 * shared >= percent * union) & (group[touched] < 0)]
            group[near] = start
            waiting += near.tolist()
    return group


def similar_documents(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the row itself
    included.  A null text, and one without words, has no n-grams and is linked with
    nothing; a text with fewer words than an n-gram is one n-gram.  Rows with one
    ``doc_id`` count as one document.  A null ``doc_id`` has no component.
    """
    words, percent = similarity.words, similarity.percent

    @F.pandas_udf("n_shingles long, content binary, keys array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, words)
                digest = np.array([shingles.sum(), mixed(shingles ^ FACTOR).sum()], np.uint64)
                rows.append((len(shingles), digest.tobytes(), part_keys(shingles, percent)))
            yield pd.DataFrame(rows, columns=["n_shingles", "content", "keys"])

    texts = documents.select("doc_id", "text")
    described = store_table(
        texts.withColumn("about", describe(F.col("text"))).select("doc_id", "about.*"), "shingle-keys"
    )
    filled = described.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Classes are stored without their keys, so that few documents are looked up by broadcast.
    classes = filled.groupBy("n_shingles", "content").agg(F.min("doc_id").alias("first_id"))
    classes = store_table(classes, "shingle-classes")
    first = classes.withColumnRenamed("first_id", "doc_id")
    # Keys take more room than texts.  There are few copies, so Spark can broadcast them and
    # leave the keys of the others where they are.
    row = ["n_shingles", "content", "doc_id"]
    copies = store_table(filled.select(*row).join(first, row, "left_anti"), "exact-copies")
    keyed = filled.join(copies, row, "left_anti")
    keyed = keyed.select(F.col("doc_id").alias("first_id"), F.explode("keys").alias("key"))
    low = F.min("first_id").over(Window.partitionBy("key"))
    candidates = connected_components(
        keyed.select("first_id", low.alias("low")).filter("first_id > low").distinct()
    )
    links = connected_components(_links(texts, candidates, classes, similarity))
    members = classes.select("n_shingles", "content", "first_id").join(
        links.withColumnRenamed("node", "first_id"), "first_id", "left"
    )
    found = members.select(
        "n_shingles", "content", F.coalesce("component", "first_id").alias("component_id")
    )
    return (
        described.drop("keys")
        .join(found, ["n_shingles", "content"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def _links(
    texts: DataFrame, candidates: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pairs of ids that connect all linked documents among the gathered ones.

    Small gatherings share a block.  A gathering with more n-grams than a block may
    hold is split, and each pair of its splits is a block of its own.  Blocks are
    stored before the texts join them, so that Spark knows their size and leaves the
    texts where they are if few are gathered.
    """
    words, percent = similarity.words, similarity.percent
    gathered = candidates.select("node", "component").union(
        candidates.select("component", "component").distinct()
    )
    sized = gathered.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node")
    sized = store_table(sized, "gathered")
    weights = sized.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    weights = weights.withColumn("splits", F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int"))
    shared_block = F.pmod(F.xxhash64("component"), F.lit(1 + total // BLOCK_SHINGLES))
    own_split = F.pmod(F.xxhash64("node"), F.col("splits")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("splits") - 1, F.lit(0))))
    blocks = (
        sized.join(weights, "component")
        .withColumn("split", own_split)
        .withColumn("other", other)
        .filter((F.col("other") != F.col("split")) | (F.col("splits") == 1))
        .select(
            F.col("node").alias("doc_id"),
            F.when(F.col("splits") == 1, -1 - shared_block).otherwise(F.col("component")).alias("block"),
            F.least("split", "other").alias("row"),
            F.greatest("split", "other").alias("column"),
        )
    )

    def multiply(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["doc_id"].to_numpy()
        group = ids[linked_rows([shingle_set(t, words) for t in block["text"]], percent)]
        return pd.DataFrame({"doc_id": ids, "linked": group})[ids != group]

    # The ids alone are small enough to broadcast for longer than the blocks.
    texts = texts.join(sized.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    return (
        texts.join(store_table(blocks, "blocks"), "doc_id")
        .groupBy("block", "row", "column")
        .applyInPandas(multiply, "doc_id long, linked long")
    )
