"""Suggestions of further items for a session, from what it has viewed so far.

An item scores the sum of its confidences given each viewed item, plus its share of
all past sessions.  Confidences of rarely viewed items are shrunk towards zero.  So
items that follow from several viewed ones come first, and popular ones fill the
list of a session about which little is known.

The model is two tables: ``links`` (item, suggested, confidence, share) and
``popular`` (item, share).

A session has hundreds of candidates, of which it keeps a few.  So candidates are never
shuffled: sessions are dealt over tasks, and each task gets the links as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cooccur.operators import itemsets as I
from cooccur.operators.rules import both_ways
from cooccur.session import store_table

SESSIONS_PER_TASK = 500_000  # that get their suggestions together, on average
LINKS_PER_TASK = 8_000_000  # that sessions meet at once, on average
CANDIDATES_AT_ONCE = 2_000_000  # that a task scores in one step


def fit_completion(
    sets: DataFrame, min_sessions: int = 3, prior: float = 10.0, neighbours: int = 200
) -> tuple[DataFrame, DataFrame]:
    """The tables ``links`` and ``popular`` learnt from past sessions' distinct items.

    Pairs seen in fewer than ``min_sessions`` sessions are taken for chance.  ``prior``
    sessions without any other item are added to each item's own.  An item keeps its
    ``neighbours`` most confident links, which bounds what one viewed item can suggest.
    """
    total = float(max(1, sets.count()))
    counts = I.item_session_counts(sets)
    popular = counts.select("item", (F.col("sessions") / total).alias("share"))
    viewed = counts.select(F.col("item").alias("antecedent"), F.col("sessions").alias("viewed"))
    best = Window.partitionBy("item").orderBy(F.desc("confidence"), "suggested")
    links = (
        both_ways(I.frequent_pairs(sets, min_sessions))
        .join(viewed, "antecedent")
        .select(
            F.col("antecedent").alias("item"),
            F.col("consequent").alias("suggested"),
            (F.col("sessions") / (F.col("viewed") + prior)).alias("confidence"),
        )
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= neighbours)
        .drop("place")
        .join(popular.withColumnRenamed("item", "suggested"), "suggested")
    )
    return links.select("item", "suggested", "confidence", "share"), popular


def save_completion(model: tuple[DataFrame, DataFrame], folder: str) -> None:
    """Write the model's tables below a new ``folder``."""
    for name, table in zip(("links", "popular"), model, strict=True):
        table.write.parquet(f"{folder}/{name}")


def load_completion(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    try:
        return spark.read.parquet(f"{folder}/links"), spark.read.parquet(f"{folder}/popular")
    except AnalysisException as error:
        raise FileNotFoundError(f"no complete model in {folder}") from error


def hide_last_item(baskets: DataFrame) -> DataFrame:
    """(session_id, items, hidden): the last viewed item apart from the other distinct ones.

    All its copies are taken out.  Baskets without another item are left out.
    """
    hidden = F.element_at("items", -1)
    return baskets.where(F.size("items") > 0).select(
        "session_id", F.array_remove(F.array_distinct("items"), hidden).alias("items"), hidden.alias("hidden")
    ).where(F.size("items") > 0)


def suggest_items(model: tuple[DataFrame, DataFrame], sets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best new items for every session: (session_id, item, rank).

    ``sets`` has the distinct items that each session viewed.  Ties go to the smaller
    item.  A session gets fewer only if the model knows fewer items that it has not viewed.
    """
    links, popular = model
    # Codes follow the order of the items, so that ties go to the smaller code.
    codes = store_table(popular.orderBy("item").select("*", F.monotonically_increasing_id().alias("code")), "suggestion-codes")
    parts = max(sets.sparkSession.sparkContext.defaultParallelism, -(-sets.count() // SESSIONS_PER_TASK))
    blocks = max(1, -(-links.count() // LINKS_PER_TASK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shown = sets.select("session_id", F.explode_outer("items").alias("item")).join(codes, "item", "left")
    part = F.pmod(F.xxhash64("session_id"), F.lit(parts)).cast("int").alias("part")
    shown = shown.select("session_id", F.coalesce("code", F.lit(-1)).alias("code"), part, every(blocks).alias("block"))

    linked = links.join(codes.select("item", "code"), "item").groupBy("suggested").agg(
        F.collect_list(F.struct("code", "confidence")).alias("links")
    )
    block = F.pmod(F.xxhash64("code"), F.lit(blocks)).cast("int").alias("block")
    suggested = codes.join(linked.withColumnRenamed("suggested", "item"), "item", "left").select(
        "code", "share", F.col("links.code").alias("given"), F.col("links.confidence").alias("confidence"), block, every(parts).alias("part")
    )

    def best_of_block(shown: pd.DataFrame, suggested: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=["session_id", "code", "score"]), *best_candidates(shown, suggested, n)]
        return pd.concat(found[1:] or found)

    found = shown.groupBy("part", "block").cogroup(suggested.groupBy("part", "block"))
    scored = found.applyInPandas(best_of_block, "session_id long, code long, score double")
    best = Window.partitionBy("session_id").orderBy(F.desc("score"), F.asc("code"))
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .join(codes, "code")
        .select("session_id", "item", "rank")
    )


def best_candidates(shown: pd.DataFrame, suggested: pd.DataFrame, n: int) -> Iterator[pd.DataFrame]:
    """(session_id, code, score) of the ``n`` best of the ``suggested`` items for each session in ``shown``.

    ``shown`` is (session_id, code), with code -1 for unknown items.  ``suggested`` is (code,
    share, given, confidence): the last two list the items that an item is linked from.
    """
    if shown.empty or suggested.empty:
        return
    suggested = suggested.sort_values("code")
    codes, share = suggested["code"].to_numpy(), suggested["share"].to_numpy()
    is_linked = suggested["given"].notna().to_numpy()
    lists = suggested[is_linked]
    given = np.concatenate([np.empty(0, "int64"), *lists["given"]])
    confidence = np.concatenate([np.empty(0), *lists["confidence"]])
    target = np.repeat(np.flatnonzero(is_linked), lists["given"].str.len().to_numpy("int64"))
    order = np.argsort(given, kind="stable")
    given, confidence, target = given[order], confidence[order], target[order]
    popular = np.lexsort((codes, -share))

    shown = shown.sort_values("session_id")
    sessions, first, viewed = np.unique(shown["session_id"].to_numpy(), return_index=True, return_counts=True)
    items = shown["code"].to_numpy()
    start = np.searchsorted(given, items)
    links = np.searchsorted(given, items, "right") - start
    # Of the items without a link, only the n most popular that a session has not viewed can
    # be among its best.  They lie in the first n + k places if it viewed k items.
    filled = np.minimum(n + viewed, len(codes))
    step = (np.cumsum(np.add.reduceat(links, first) + filled) - 1) // CANDIDATES_AT_ONCE
    for low, high in zip(*(np.searchsorted(step, np.unique(step), side) for side in ("left", "right")), strict=True):
        rows = slice(first[low], first[high - 1] + viewed[high - 1])
        session = np.repeat(np.arange(high - low), viewed[low:high])
        at = ranges(start[rows], links[rows])
        places = ranges(np.zeros(high - low, "int64"), filled[low:high])
        key = np.concatenate([np.repeat(session, links[rows]), np.repeat(np.arange(high - low), filled[low:high])]) * len(codes)
        key += np.concatenate([target[at], popular[places]])
        key, entry = np.unique(key, return_inverse=True)
        score = np.bincount(entry[: len(at)], confidence[at], len(key)) + share[key % len(codes)]
        own = np.minimum(np.searchsorted(codes, items[rows]), len(codes) - 1)
        is_new = ~np.isin(key, (session * len(codes) + own)[codes[own] == items[rows]])
        # Sums of doubles depend on their order, so the last digits are cut off before ranking.
        key, score = key[is_new], np.round(score[is_new], 12)
        order = np.lexsort((key, -score, key // len(codes)))
        session = key[order] // len(codes)
        best = order[np.arange(len(order)) - np.searchsorted(session, session) < n]
        yield pd.DataFrame(
            {"session_id": sessions[low + key[best] // len(codes)], "code": codes[key[best] % len(codes)], "score": score[best]}
        )


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them, one range after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def hidden_item_report(suggestions: DataFrame, hidden: DataFrame) -> DataFrame:
    """One row (sessions, hits, hit_share): how often the ``hidden`` item was suggested."""
    found = suggestions.select("session_id", F.col("item").alias("hidden"), F.lit(1).alias("hit"))
    return (
        hidden.select("session_id", "hidden")
        .join(found, ["session_id", "hidden"], "left")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count("hit").alias("hits"))
        .withColumn("hit_share", F.try_divide("hits", "sessions"))
    )
