"""Basket operators: parse sessions, count items, pairs, triples and larger itemsets.

Data model:

* ``Baskets``  (session_id, items array<string>) items as written, repeats kept;
* ``Sets``     (session_id, items array<string>) distinct items sorted by code point;
* ``Itemsets`` (itemset array<string>, support bigint) or flat item_a/item_b/...

Support of one item is its number of occurrences, repeats inside a basket
included; support of two or more items is the number of baskets containing
all of them.  Thresholds are absolute and inclusive.

Scale notes.  Baskets are cut down to items that can still be frequent (Apriori
pruning).  Then each item travels with the others of its basket to the task that
counts its pairs, so that single pairs are never shuffled.  A very wide basket is
cut into slices first, which are taken apart by different tasks.  Larger levels extend the stored occurrences of the
previous level instead of re-enumerating subsets.  Membership tests against
the frequent sets are semi joins; adaptive execution broadcasts them when the
measured side is small and keeps a shuffle join otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.functions.columns import ASCII_SPACES, ITEM_CODE_PATTERN, strip_chars
from cooccur.session import cut_lineage, store_table

PAIR = ["item_a", "item_b"]
TRIPLE = ["item_a", "item_b", "item_c"]
SLICE_ITEMS = 512  # baskets with more items are cut before pairs are made
PAIRS_PER_TASK = 2_000_000  # that one task counts, on average


def check_support(min_support: int) -> int:
    """Reject thresholds below one, which would make every itemset frequent."""
    if int(min_support) < 1:
        raise ValueError(f"support must be at least 1, got {min_support}")
    return int(min_support)


# --------------------------------------------------------------------------
# Parsing


def split_items(items):
    """Item entries of a raw session string: edge white space removed, split at single spaces."""
    return F.array_remove(F.split(strip_chars(items, ASCII_SPACES), " "), "")


def parse_sessions(sessions: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Baskets from raw session rows, one per session_id (redeliveries collapse).

    Entries keep case, inner tabs and short codes exactly as written.  Blank
    sessions are dropped unless ``keep_empty``.
    """
    baskets = sessions.select("session_id", split_items(F.col("items")).alias("items"))
    baskets = baskets.dropDuplicates(["session_id"])
    return baskets if keep_empty else baskets.where(F.size("items") > 0)


def distinct_basket_items(baskets: DataFrame) -> DataFrame:
    """Sets: each basket's distinct items sorted ascending by code point."""
    return baskets.withColumn("items", F.array_sort(F.array_distinct("items")))


def malformed_items(baskets: DataFrame) -> DataFrame:
    """Per session, entries that are not two lower-case letters and six digits, counted."""
    return (
        baskets.select("session_id", F.explode("items").alias("item"))
        .where(~F.col("item").rlike(ITEM_CODE_PATTERN))
        .groupBy("session_id", "item")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# --------------------------------------------------------------------------
# Single items


def item_counts(baskets: DataFrame) -> DataFrame:
    """Occurrences of each item over all baskets, repeats inside a basket included."""
    return (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def item_session_counts(sets: DataFrame) -> DataFrame:
    """Number of baskets containing each item (``sets`` must hold distinct items)."""
    return (
        sets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def filter_min_support(counts: DataFrame, min_support: int, column: str = "support") -> DataFrame:
    """Rows whose ``column`` is at least ``min_support``."""
    return counts.where(F.col(column) >= check_support(min_support))


def restrict_baskets(sets: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the items listed in ``items`` (column ``item``); emptied baskets drop out.

    A semi join on exploded entries followed by a regroup per session; the
    output sets stay sorted and distinct.
    """
    kept = sets.select("session_id", F.explode("items").alias("item")).join(
        items.select("item"), "item", "left_semi"
    )
    return kept.groupBy("session_id").agg(F.array_sort(F.collect_list("item")).alias("items"))


# --------------------------------------------------------------------------
# Combinations inside a basket


def basket_combinations(sets: DataFrame, k: int) -> DataFrame:
    """Every sorted k-subset of each basket as (session_id, itemset).

    Chains k generators, each over the part of the set after the previous
    pick, so each subset appears once and nothing is built per basket beyond
    the subsets themselves.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = sets.select(
        "session_id",
        F.array().cast("array<string>").alias("itemset"),
        F.col("items").alias("rest"),
    )
    for _ in range(k):
        rows = rows.select(
            "session_id", "itemset", "rest", F.posexplode("rest").alias("pos", "item")
        ).select(
            "session_id",
            F.concat("itemset", F.array("item")).alias("itemset"),
            F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
        )
    return rows.select("session_id", "itemset")


def basket_partners(sets: DataFrame, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """``item_a`` and ``later``, the items after it, for each item of a sorted set, with the columns beside ``items``.

    Ordinary baskets are taken apart where they are.  A basket of more than
    ``slice_items`` items is cut into slices, and every two slices go to a task of
    their own, so that no task makes more than ``slice_items`` squared pairs of it.
    """
    other = [name for name in sets.columns if name != "items"]
    size = F.size("items")
    first = sets.where(size <= slice_items).select(*other, "items", F.posexplode("items").alias("pos", "item_a"))
    ordinary = first.select(
        *other, "item_a", F.slice("items", F.col("pos") + 2, size - F.col("pos") - 1).alias("later")
    )
    starts = F.sequence(F.lit(1), size, F.lit(slice_items))
    slices = F.transform(starts, lambda start: F.slice("items", start, slice_items))
    rows = sets.where(size > slice_items).select(*other, slices.alias("slices"))
    rows = rows.select(*other, "slices", F.posexplode("slices").alias("row", "left"))
    later = F.slice("slices", F.col("row") + 1, F.size("slices") - F.col("row"))
    cells = rows.select(*other, "row", "left", F.posexplode(later).alias("column", "right"))
    # A fixed number of partitions, because slices are small and would be put together again.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wide = (
        cells.repartition(tasks, *other, "row", "column")
        .select(*other, F.explode("left").alias("item_a"), "right")
        .select(*other, "item_a", F.filter("right", lambda item: item > F.col("item_a")).alias("later"))
    )
    return ordinary.union(wide).where(F.size("later") > 0)


def basket_pairs(sets: DataFrame, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """``item_a`` < ``item_b`` for each pair inside a sorted set, with the columns beside ``items``."""
    partners = basket_partners(sets, slice_items)
    return partners.withColumn("item_b", F.explode("later")).drop("later")


def item_codes(sets: DataFrame, min_support: int) -> DataFrame:
    """(item, code) for the items of at least ``min_support`` baskets; the rarer an item, the smaller its code."""
    counts = item_session_counts(sets).where(F.col("sessions") >= min_support)
    codes = counts.orderBy("sessions", "item").select("item", F.monotonically_increasing_id().alias("code"))
    return store_table(codes, "item-codes")


def coded_baskets(sets: DataFrame, codes: DataFrame) -> DataFrame:
    """``sets`` with codes for items, ascending; items without a code are left out."""
    other = [name for name in sets.columns if name != "items"]
    coded = sets.select(*other, F.explode("items").alias("item")).join(codes, "item")
    return store_table(coded.groupBy(*other).agg(F.array_sort(F.collect_list("code")).alias("items")), "coded-baskets")


def count_pairs(sets: DataFrame, min_support: int = 1) -> DataFrame:
    """(item_a, item_b, sessions) for every pair occurring in at least ``min_support`` baskets.

    ``sets`` are read twice, so they should be a stored table.
    """
    codes = item_codes(sets, min_support)
    counts = count_coded_pairs(coded_baskets(sets, codes), min_support)
    for code, name in zip(PAIR, ("rarer", "other"), strict=True):
        counts = counts.join(codes.select(F.col("code").alias(code), F.col("item").alias(name)), code)
    return counts.select(
        F.least("rarer", "other").alias("item_a"), F.greatest("rarer", "other").alias("item_b"), "sessions"
    )


def count_coded_pairs(coded: DataFrame, min_support: int) -> DataFrame:
    """Like :func:`count_pairs`, for the codes in :func:`coded_baskets`.

    Pairs are made after the shuffle, not before: each item of a basket travels once,
    with the more frequent ones beside it, to the task that counts all its pairs.  No
    item is the rarer one of very many pairs, and the number of tasks follows the
    number of pairs, so that a task's counts fit in memory.
    """
    return (
        basket_partners(coded.select("items"))
        .repartition(pair_tasks(coded), "item_a")
        .select("item_a", F.explode("later").alias("item_b"))
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= min_support)
    )


def pair_tasks(sets: DataFrame) -> int:
    """Tasks for counting all pairs inside ``sets``, at least one a core."""
    size = F.size("items").cast("long")
    pairs = sets.agg(F.sum(size * (size - 1))).first()[0] or 0
    return max(sets.sparkSession.sparkContext.defaultParallelism, -(-pairs // (2 * PAIRS_PER_TASK)))


def frequent_pairs(sets: DataFrame, min_support: int) -> DataFrame:
    """Pairs contained in at least ``min_support`` baskets.

    Items seen in fewer baskets than the threshold cannot be part of a
    frequent pair, so baskets are cut down to the remaining items before any
    pair is enumerated.
    """
    return count_pairs(sets, check_support(min_support))


def frequent_triples(sets: DataFrame, min_support: int, pairs: DataFrame | None = None) -> DataFrame:
    """Triples contained in at least ``min_support`` baskets, as (item_a, item_b, item_c, sessions).

    Only a basket's frequent pairs leave its row.  Those with the same first item are
    gathered again, and every two of them make a triple if their other items are a
    frequent pair as well.
    """
    s = check_support(min_support)
    fp = frequent_pairs(sets, s) if pairs is None else pairs
    fp = fp.select(*PAIR)
    partners = (
        basket_pairs(restrict_baskets(sets, pair_items(fp)))
        .join(fp, PAIR, "left_semi")
        .groupBy("session_id", "item_a")
        .agg(F.array_sort(F.collect_list("item_b")).alias("items"))
        .where(F.size("items") > 1)
    )
    first = partners.select(F.col("item_a").alias("first"), "items")
    triples = basket_pairs(first).join(fp, PAIR, "left_semi")
    return (
        triples.groupBy("first", *PAIR)
        .agg(F.count(F.lit(1)).alias("sessions"))
        .where(F.col("sessions") >= s)
        .toDF(*TRIPLE, "sessions")
    )


def pair_items(pairs: DataFrame) -> DataFrame:
    """Distinct items appearing in any pair, as column ``item``."""
    return pairs.select(F.explode(F.array(*PAIR)).alias("item")).distinct()


def itemset_members(itemsets: DataFrame) -> DataFrame:
    """Distinct items appearing in any itemset, as column ``item``."""
    return itemsets.select(F.explode("itemset").alias("item")).distinct()


def grown_prefixes(rows: DataFrame) -> DataFrame:
    """``rows`` (prefix, items) with each of the items moved to the prefix, and those after it left in ``items``."""
    after = F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1)
    return rows.select("prefix", "items", F.posexplode("items").alias("pos", "item")).select(
        F.concat("prefix", F.array("item")).alias("prefix"), after.alias("items")
    )


def continuations(itemsets: DataFrame) -> DataFrame:
    """(prefix, next): the last items of the ``itemsets`` that agree in all others."""
    prefix = F.slice("itemset", 1, F.size("itemset") - 1).alias("prefix")
    last = itemsets.select(prefix, F.element_at("itemset", -1).alias("item"))
    return last.groupBy("prefix").agg(F.collect_list("item").alias("next"))


def count_itemsets(sets: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Baskets containing each of the candidates, sorted sets of up to ``k`` items; those found nowhere get 0.

    The candidates form a prefix tree, which all baskets walk down together.  A basket
    reaches the sets of the next size by adding one of its later items to those that it
    has reached, as far as some candidate begins so.  Its later items travel with the set
    as one list, so other subsets are never made.
    Each size is stored once in the shared folder.
    """
    wanted = cut_lineage(candidates.select("itemset").distinct())
    entries = restrict_baskets(sets, itemset_members(wanted))
    reached = grown_prefixes(entries.select(F.array().cast("array<string>").alias("prefix"), "items"))
    found = []
    for size in range(1, k + 1):
        if size > 1:
            begins = wanted.where(F.size("itemset") >= size).select(F.slice("itemset", 1, size).alias("itemset"))
            reached = (
                reached.join(continuations(begins.distinct()), "prefix")
                .select("prefix", "items", F.explode(F.array_intersect("items", "next")).alias("item"))
                .select(F.concat("prefix", F.array("item")).alias("prefix"), F.filter("items", lambda x: x > F.col("item")).alias("items"))
            )
        reached = cut_lineage(reached)
        found.append(reached.groupBy(F.col("prefix").alias("itemset")).agg(F.count(F.lit(1)).alias("support")))
    if not found:
        return wanted.withColumn("support", F.lit(0).cast("bigint"))
    return wanted.join(reduce(DataFrame.unionByName, found), "itemset", "left").select(
        "itemset", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def candidate_itemsets(frequent: DataFrame, k: int) -> DataFrame:
    """The sets of ``k`` items all of whose subsets of ``k - 1`` items are in ``frequent``.

    Returns (itemset, prefix, item) with ``itemset`` = ``prefix`` and ``item``, for
    ``k`` of 3 or more.  Two frequent sets that differ in their last item only are
    joined; the result stays if each of its other subsets is frequent too.
    """
    known = frequent.select("itemset")
    sides = known.select(F.slice("itemset", 1, k - 2).alias("start"), F.col("itemset").alias("prefix"))
    other = known.select(F.slice("itemset", 1, k - 2).alias("start"), F.element_at("itemset", -1).alias("item"))
    joined = sides.join(other, "start").where(F.col("item") > F.element_at("prefix", -1))
    candidates = joined.select(F.concat("prefix", F.array("item")).alias("itemset"), "prefix", "item")
    for left_out in range(1, k - 1):
        subset = F.concat(F.slice("itemset", 1, left_out - 1), F.slice("itemset", left_out + 1, k - left_out))
        candidates = candidates.withColumn("subset", subset).join(
            known.withColumnRenamed("itemset", "subset"), "subset", "left_semi"
        )
    return candidates.select("itemset", "prefix", "item")


def counted_levels(sets: DataFrame, min_support: int, max_size: int | None = None) -> Iterator[DataFrame]:
    """(itemset, size, support) of each level of the search, from pairs on, until none is frequent.

    Pairs are listed if frequent; from triples on, all candidates are, near misses
    and sets that no basket contains included.

    All sets that differ in their last two items only are counted by one task.  A basket
    sends it those items as one list, cut down to the ones that are frequent with the
    rest, and sets are made there.  The lists are stored once per level in the shared
    folder, so plans do not grow with the number of levels.
    """
    s = check_support(min_support)
    codes = item_codes(sets, s)
    coded = coded_baskets(sets.select("session_id", "items"), codes)
    level = cut_lineage(
        count_coded_pairs(coded, s).select(F.array(*PAIR).alias("itemset"), F.lit(2).alias("size"), F.col("sessions").alias("support"))
    )
    lists = coded.select(F.array().cast("array<bigint>").alias("prefix"), "items")
    k = 2
    while not level.isEmpty():
        yield cut_lineage(named_itemsets(level, codes))
        frequent = level.where(F.col("support") >= s)
        k += 1
        if max_size is not None and k > max_size:
            return
        candidates = cut_lineage(candidate_itemsets(frequent, k).select("itemset"))
        if candidates.isEmpty():
            return
        lists = cut_lineage(
            grown_prefixes(lists)
            .where(F.size("items") > 1)
            .join(continuations(frequent).where(F.size("next") > 1), "prefix")
            .select("prefix", F.array_intersect("items", "next").alias("items"))
            .where(F.size("items") > 1)
        )
        after = F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1)
        found = (
            lists.repartition(pair_tasks(lists), "prefix")
            .select("prefix", "items", F.posexplode("items").alias("pos", "item_a"))
            .select("prefix", "item_a", F.explode(after).alias("item_b"))
            .groupBy("prefix", *PAIR)
            .agg(F.count(F.lit(1)).alias("support"))
            .select(F.concat("prefix", F.array(*PAIR)).alias("itemset"), "support")
        )
        level = cut_lineage(
            candidates.select("itemset", F.lit(k).alias("size"))
            .join(found, "itemset", "left")
            .withColumn("support", F.coalesce("support", F.lit(0).cast("bigint")))
        )


def named_itemsets(itemsets: DataFrame, codes: DataFrame) -> DataFrame:
    """``itemsets`` (itemset, size, support) of codes with the items instead, sorted by code point."""
    members = itemsets.select("*", F.explode("itemset").alias("code")).join(codes, "code")
    named = members.groupBy("itemset", "size", "support").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return named.select(F.col("items").alias("itemset"), "size", "support")


def frequent_itemsets_all_levels(
    baskets: DataFrame, min_support: int, max_size: int | None = None
) -> DataFrame:
    """Frequent itemsets of every size as (itemset, size, support), level by level.

    Level 1 counts occurrences (repeats included), larger ones count baskets.
    """
    s = check_support(min_support)
    baskets = cut_lineage(baskets)
    result = item_counts(baskets).select(
        F.array("item").alias("itemset"), F.lit(1).alias("size"), F.col("occurrences").alias("support")
    )
    if max_size is None or max_size > 1:
        for level in counted_levels(distinct_basket_items(baskets), s, max_size):
            result = result.unionByName(level)
    return result.where(F.col("support") >= s)


# --------------------------------------------------------------------------
# Approximate pair counts


def pair_sampling_rate(min_support: int, rel_error: float = 0.2, z: float = 4.5) -> float:
    """Fraction of baskets to keep so that pairs near the threshold keep ``rel_error``.

    A pair in c baskets is seen Binomial(c, p) times in the sample; its scaled
    estimate has relative standard deviation sqrt((1 - p) / (c p)).  Asking for
    ``z`` standard deviations within ``rel_error`` at the smallest count that
    matters, c = (1 - rel_error) * min_support, gives p.  Large thresholds
    therefore sample few baskets; small ones keep almost all of them.
    """
    c = (1 - rel_error) * check_support(min_support)
    return min(1.0, z * z / (z * z + rel_error * rel_error * c))


def sample_baskets(sets: DataFrame, rate: float, seed: int = 0) -> DataFrame:
    """Keep each basket with probability ``rate``, decided by a hash of its session id.

    The decision depends on the id alone, so recomputed partitions and
    redelivered copies give the same sample.
    """
    if rate >= 1.0:
        return sets
    buckets = 1 << 30
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("session_id")), F.lit(buckets)) < int(rate * buckets)
    return sets.where(keep)


def approx_frequent_pairs(
    sets: DataFrame, min_support: int, rel_error: float = 0.2, z: float = 4.5, seed: int = 0
) -> DataFrame:
    """Pairs whose estimated basket count is at least ``min_support``.

    Counts pairs in a hash-chosen sample of baskets and scales them up by the
    sampling rate.  Items are pruned on the sample: a pair can only reach the
    threshold when both of its items are in at least rate * min_support
    sampled baskets.
    """
    s = check_support(min_support)
    rate = pair_sampling_rate(s, rel_error, z)
    sample = sample_baskets(sets, rate, seed)
    floor = math.ceil(rate * s)
    singles = item_session_counts(sample).where(F.col("sessions") >= floor)
    pairs = count_pairs(restrict_baskets(sample, singles))
    scaled = F.col("sessions") / F.lit(rate)
    return pairs.where(scaled >= s).select(*PAIR, F.round(scaled).cast("bigint").alias("sessions"))


# --------------------------------------------------------------------------
# Day-by-day pair counts

DAY = "day"
DAY_FILES = 16  # tasks, and files, that a day's counts are spread over at most, unless it has very many pairs


def session_days(sessions: DataFrame) -> DataFrame:
    """Raw session rows with ``day``, the UTC date of ``started_at``."""
    days_since_epoch = F.floor(F.unix_seconds("started_at") / 86400).cast("int")
    return sessions.withColumn(DAY, F.date_from_unix_date(days_since_epoch))


def finished_days(spark, store: str) -> list:
    """The days whose counts are complete in ``store``, in order; none before the first run."""
    try:
        marks = spark.read.parquet(store).where(F.col("item_a").isNull())
    except AnalysisException:  # nothing was stored yet
        return []
    return sorted(row[0] for row in marks.select(DAY).distinct().collect())


def day_pair_counts(sets: DataFrame) -> DataFrame:
    """(day, item_a, item_b, sessions) for every pair in the stored ``sets`` (day, items).

    Lists of items are shuffled instead of pairs, to the tasks that also write the counts.
    """
    tasks = pair_tasks(sets)
    days = max(1, sets.select(DAY).distinct().count())
    file = F.pmod(F.xxhash64("item_a"), F.lit(max(DAY_FILES, -(-2 * tasks // days)))).alias("file")
    return (
        basket_partners(sets)
        .select("*", file)
        .repartition(tasks, DAY, "file")
        .select(DAY, "file", "item_a", F.explode("later").alias("item_b"))
        .groupBy(DAY, "file", *PAIR)
        .agg(F.count(F.lit(1)).alias("sessions"))
        .drop("file")
    )


def fold_day_pair_counts(sessions: DataFrame, store: str, days: list | None = None) -> None:
    """Count the pairs of the given days' sessions and store them, replacing those days.

    ``sessions`` are raw rows (session_id, started_at, items).  Only the
    listed UTC days are read (all days when ``days`` is None); their pair
    counts replace whatever ``store`` held for them, so a day can be
    processed again after late data or a failure, in any order.  The store is
    partitioned by day and written with dynamic partition overwrite, so other
    days are left untouched.  A redelivered session has the same start time
    as the original, falls on the same day and is counted once.

    Every day also gets a row without items.  It replaces a day that has no pairs
    any more, and marks the day as finished (see :func:`finished_days`).
    """
    spark = sessions.sparkSession
    dated = session_days(sessions)
    if days is None:
        finished = dated.select(DAY).distinct()
    else:
        dated = dated.where(F.col(DAY).isin(list(days)))
        finished = spark.createDataFrame([(day,) for day in days], f"{DAY} date")
    baskets = (
        dated.select("session_id", DAY, split_items(F.col("items")).alias("items"))
        .dropDuplicates(["session_id", DAY])
        .where(F.size("items") > 1)
    )
    sets = store_table(distinct_basket_items(baskets).select(DAY, "items"), "daily-sets")
    counts = day_pair_counts(sets)
    none = F.lit(None).cast("string")
    marks = finished.select(DAY, none.alias("item_a"), none.alias("item_b"), F.lit(0).cast("long").alias("sessions"))
    (
        counts.unionByName(marks.coalesce(1))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(store)
    )


def stored_frequent_pairs(spark, store: str, min_support: int) -> DataFrame:
    """Pairs whose stored per-day counts add up to at least ``min_support``."""
    s = check_support(min_support)
    return (
        spark.read.parquet(store)
        .where(F.col("item_a").isNotNull())
        .groupBy(*PAIR)
        .agg(F.sum("sessions").cast("bigint").alias("sessions"))
        .where(F.col("sessions") >= s)
    )
