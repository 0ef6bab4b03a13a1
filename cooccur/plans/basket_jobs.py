"""Frequent-itemset and association-rule jobs over the ``sessions`` table.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame.  The support
threshold is an absolute number of sessions (occurrences for single items).
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
``sessions`` table; the test suite compares both.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import completion as C
from cooccur.operators import itemsets as I
from cooccur.operators import rules as R
from cooccur.operators import sketches as S
from cooccur.operators import visitors as V
from cooccur.session import cut_lineage, fresh_dir, store_table
from cooccur.sources.tables import SESSIONS, read_table

log = logging.getLogger(__name__)

SUPPORT = 100
TOP_RULES = 15
TOP_ITEMS = 5
# Sessions before this moment are the past that rules are learnt from.
PAST_ENDS = datetime(2026, 4, 13, tzinfo=timezone.utc)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SESSIONS)


def _baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.parse_sessions(_raw(spark, base_dir).select("session_id", "items"))


def _sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.distinct_basket_items(_baskets(spark, base_dir))


def _stored_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baskets stored once in the shared folder, for jobs that read them several times."""
    return store_table(_baskets(spark, base_dir), "baskets")


def _stored_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_table(_sets(spark, base_dir), "item-sets")


def _frequent_items(baskets: DataFrame, s: int) -> DataFrame:
    return I.filter_min_support(I.item_counts(baskets), s, "occurrences")


def parse_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One basket per session: item entries as written, repeats kept."""
    return _baskets(spark, base_dir)


def session_item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each basket as a sorted set of distinct items."""
    return _sets(spark, base_dir)


def malformed_session_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries that are not well-formed item codes, counted per session."""
    return I.malformed_items(_baskets(spark, base_dir))


def item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views per item, repeat views inside a session included."""
    return I.item_counts(_baskets(spark, base_dir))


def item_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions viewing each item at least once."""
    return I.item_session_counts(_sets(spark, base_dir))


def frequent_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items viewed at least ``SUPPORT`` times."""
    return _frequent_items(_baskets(spark, base_dir), SUPPORT)


def item_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions containing each pair of items that occur together."""
    return I.count_pairs(_stored_sets(spark, base_dir))


def frequent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs viewed together in at least ``SUPPORT`` sessions."""
    return I.frequent_pairs(_stored_sets(spark, base_dir), SUPPORT)


def frequent_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples viewed together in at least ``SUPPORT`` sessions."""
    sets = _stored_sets(spark, base_dir)
    return I.frequent_triples(sets, SUPPORT, cut_lineage(I.frequent_pairs(sets, SUPPORT)))


def _pair_rules(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = store_table(I.frequent_pairs(sets, SUPPORT), "frequent-pairs")
    return R.pair_rules(_frequent_items(baskets, SUPPORT), pairs)


def pair_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rules A -> B from frequent pairs with support and confidence."""
    baskets = _stored_baskets(spark, base_dir)
    return _pair_rules(baskets, I.distinct_basket_items(baskets))


def triple_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rules (A, B) -> C from frequent triples with support and confidence."""
    sets = _stored_sets(spark, base_dir)
    pairs = cut_lineage(I.frequent_pairs(sets, SUPPORT))
    return R.triple_rules(pairs, I.frequent_triples(sets, SUPPORT, pairs))


def association_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen most confident pair rules and triple rules, ranked per size."""
    baskets = _baskets(spark, base_dir)
    return association_rules_from_baskets(baskets, SUPPORT, TOP_RULES)


def association_rules_from_baskets(baskets: DataFrame, support: int, top: int) -> DataFrame:
    """Top pair and triple rules of ``baskets`` as (size, rank, antecedent, consequent, confidence).

    The parsed baskets feed four counts and the frequent pairs feed three
    steps, so both are stored once in the shared folder instead of being
    parsed and counted again by every branch of the plan.
    """
    baskets = cut_lineage(baskets)
    sets = I.distinct_basket_items(baskets)
    pairs = cut_lineage(I.frequent_pairs(sets, support))
    pair = R.pair_rules(_frequent_items(baskets, support), pairs).select(
        F.array("antecedent").alias("antecedent"), "consequent", "confidence"
    )
    triple = R.triple_rules(pairs, I.frequent_triples(sets, support, pairs)).select(
        "antecedent", "consequent", "confidence"
    )
    ranked = [
        R.top_rules(rules, top).withColumn("size", F.lit(size))
        for size, rules in ((2, pair), (3, triple))
    ]
    return ranked[0].unionByName(ranked[1]).select(
        F.col("size").cast("int").alias("size"),
        F.col("rank").cast("int").alias("rank"),
        "antecedent",
        "consequent",
        "confidence",
    )


def pair_rule_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair rule with its lift: confidence relative to how common the consequent is."""
    baskets = _stored_baskets(spark, base_dir)
    sets = I.distinct_basket_items(baskets)
    rules = _pair_rules(baskets, sets)
    return R.with_lift(rules, I.item_session_counts(sets), baskets.count()).select(
        "antecedent", "consequent", "support", "confidence", "lift"
    )


def frequent_itemsets_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent itemsets of every size, searched level by level."""
    return I.frequent_itemsets_all_levels(_baskets(spark, base_dir), SUPPORT)


def candidate_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every set of three or more items that the level-wise search counts, near misses included."""
    sets = _stored_sets(spark, base_dir)
    result = spark.createDataFrame([], "itemset array<string>, size int, support bigint")
    for level in I.counted_levels(sets, SUPPORT):
        result = result.unionByName(level.where(F.col("size") > 2))
    return result.withColumnRenamed("support", "sessions")


def pair_rule_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the pair rules of the first six weeks do in the weeks after."""
    raw = _raw(spark, base_dir)
    past, later = (
        cut_lineage(I.parse_sessions(raw.where(when))) for when in (F.col("started_at") < PAST_ENDS, F.col("started_at") >= PAST_ENDS)
    )
    return R.backtest(_pair_rules(past, I.distinct_basket_items(past)), later)


def itemset_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item sets of two and more that were frequent in the first six weeks, with their sessions then and later.

    ``lasting`` tells if a set keeps its share of all sessions, or gains.  Sets that no later
    session holds stay, with 0 sessions.
    """
    raw = _raw(spark, base_dir)
    past, later = (
        cut_lineage(I.distinct_basket_items(I.parse_sessions(raw.where(when))))
        for when in (F.col("started_at") < PAST_ENDS, F.col("started_at") >= PAST_ENDS)
    )
    frequent = cut_lineage(I.frequent_itemsets_all_levels(past, SUPPORT).where(F.col("size") > 1))
    largest = frequent.agg(F.max("size")).first()[0] or 0
    counted = I.count_itemsets(later, frequent, largest).withColumnRenamed("support", "later_sessions")
    before, after = past.count(), later.count()
    return frequent.join(counted, "itemset").select(
        "itemset",
        "size",
        F.col("support").alias("past_sessions"),
        "later_sessions",
        (F.col("later_sessions") * before >= F.col("support") * after).alias("lasting"),
    )


def session_completion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten more items for every later session, from a model of the first six weeks.

    The last item of each later session is hidden, to see how often it is suggested.  That
    share is logged and stored with the model and the suggestions below a fresh folder of
    the shared checkpoint folder.
    """
    run = fresh_dir(spark, "session-completion")
    raw = _raw(spark, base_dir)
    is_past = F.coalesce(F.col("started_at") < PAST_ENDS, F.lit(False))
    past = store_table(I.distinct_basket_items(I.parse_sessions(raw.where(is_past))), "past-sets")
    later = store_table(C.hide_last_item(I.parse_sessions(raw.where(~is_past))), "later-sets")
    C.save_completion(C.fit_completion(past), f"{run}/model")
    C.suggest_items(C.load_completion(spark, f"{run}/model"), later).write.parquet(f"{run}/suggestions")
    suggestions = spark.read.parquet(f"{run}/suggestions")
    C.hidden_item_report(suggestions, later).write.parquet(f"{run}/report")
    report = spark.read.parquet(f"{run}/report").first()
    log.info("%d of %d hidden items suggested; model and report in %s", report["hits"], report["sessions"], run)
    return suggestions


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(session_id, visitor_id, started_at, items), one row per session."""
    return _raw(spark, base_dir).dropDuplicates(["session_id"]).select(
        "session_id", "visitor_id", "started_at", I.split_items(F.col("items")).alias("items")
    )


def later_view_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items that at least ``SUPPORT`` visitors viewed in a later session than another item."""
    known = _visits(spark, base_dir).where(F.col("visitor_id").isNotNull())
    return R.later_view_rules(known.select("visitor_id", "started_at", F.explode("items").alias("item")), SUPPORT)


def automated_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visitors who view very many items, at more hours of the day than a person is awake."""
    return V.automated_visitors(_visits(spark, base_dir))


def association_rules_all_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-consequent rules from frequent itemsets of every size."""
    return R.rules_all_levels(I.frequent_itemsets_all_levels(_baskets(spark, base_dir), SUPPORT))


def item_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Viewed this, also viewed': the five most confident consequents per item."""
    return R.item_recommendations(pair_rules(spark, base_dir), TOP_ITEMS)


def visitor_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five unseen items per known visitor, scored by pair rules from seen items."""
    raw = _raw(spark, base_dir)
    baskets = _stored_baskets(spark, base_dir)
    visitors = raw.select("session_id", "visitor_id").where(F.col("visitor_id").isNotNull())
    visits = (
        baskets.join(visitors.dropDuplicates(["session_id"]), "session_id")
        .select("visitor_id", F.explode("items").alias("item"))
        .distinct()
    )
    rules = _pair_rules(baskets, I.distinct_basket_items(baskets))
    return R.visitor_recommendations(visits, rules, TOP_ITEMS)


# --------------------------------------------------------------------------
# The same results in DuckDB SQL, over a view ``sessions``.

_WS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_BASKET_CTE = f"""
raw AS (SELECT DISTINCT session_id, items FROM sessions),
baskets AS (
    SELECT session_id, items FROM (
        SELECT session_id,
               list_filter(string_split(trim(items, {_WS}), ' '), lambda x: x <> '') AS items
        FROM raw)
    WHERE len(items) > 0
),
sets AS (SELECT session_id, list_sort(list_distinct(items)) AS items FROM baskets),
entries AS (SELECT session_id, unnest(items) AS item FROM baskets),
set_entries AS (SELECT session_id, unnest(items) AS item FROM sets),
item_counts AS (SELECT item, count(*) AS occurrences FROM entries GROUP BY item),
frequent_items AS (SELECT * FROM item_counts WHERE occurrences >= {SUPPORT}),
pair_counts AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS sessions
    FROM set_entries a JOIN set_entries b ON a.session_id = b.session_id AND a.item < b.item
    GROUP BY 1, 2
),
frequent_pairs AS (SELECT * FROM pair_counts WHERE sessions >= {SUPPORT}),
frequent_triples AS (
    SELECT a.item AS item_a, b.item AS item_b, c.item AS item_c, count(*) AS sessions
    FROM set_entries a
    JOIN set_entries b ON a.session_id = b.session_id AND a.item < b.item
    JOIN set_entries c ON a.session_id = c.session_id AND b.item < c.item
    GROUP BY 1, 2, 3 HAVING count(*) >= {SUPPORT}
),
pair_rules AS (
    SELECT r.antecedent, r.consequent, r.sessions AS support,
           CAST(r.sessions AS DOUBLE) / CAST(f.occurrences AS DOUBLE) AS confidence
    FROM (SELECT item_a AS antecedent, item_b AS consequent, sessions FROM frequent_pairs
          UNION ALL
          SELECT item_b, item_a, sessions FROM frequent_pairs) r
    JOIN frequent_items f ON f.item = r.antecedent
),
triple_rules AS (
    SELECT [r.x, r.y] AS antecedent, r.z AS consequent, r.sessions AS support,
           CAST(r.sessions AS DOUBLE) / CAST(p.sessions AS DOUBLE) AS confidence
    FROM (SELECT item_a AS x, item_b AS y, item_c AS z, sessions FROM frequent_triples
          UNION ALL SELECT item_a, item_c, item_b, sessions FROM frequent_triples
          UNION ALL SELECT item_b, item_c, item_a, sessions FROM frequent_triples) r
    JOIN frequent_pairs p ON p.item_a = r.x AND p.item_b = r.y
)"""

PARSE_SESSIONS_SQL = f"WITH {_BASKET_CTE} SELECT session_id, items FROM baskets"

SESSION_ITEM_SETS_SQL = f"WITH {_BASKET_CTE} SELECT session_id, items FROM sets"

MALFORMED_SESSION_ITEMS_SQL = f"""WITH {_BASKET_CTE}
SELECT session_id, item, count(*) AS occurrences FROM entries
WHERE NOT regexp_full_match(item, '[a-z]{{2}}[0-9]{{6}}')
GROUP BY session_id, item"""

ITEM_COUNTS_SQL = f"WITH {_BASKET_CTE} SELECT item, occurrences FROM item_counts"

ITEM_SESSION_COUNTS_SQL = f"""WITH {_BASKET_CTE}
SELECT item, count(*) AS sessions FROM set_entries GROUP BY item"""

FREQUENT_ITEMS_SQL = f"WITH {_BASKET_CTE} SELECT item, occurrences FROM frequent_items"

ITEM_PAIR_COUNTS_SQL = f"WITH {_BASKET_CTE} SELECT item_a, item_b, sessions FROM pair_counts"

FREQUENT_PAIRS_SQL = f"WITH {_BASKET_CTE} SELECT item_a, item_b, sessions FROM frequent_pairs"

FREQUENT_TRIPLES_SQL = f"""WITH {_BASKET_CTE}
SELECT item_a, item_b, item_c, sessions FROM frequent_triples"""

PAIR_RULES_SQL = f"WITH {_BASKET_CTE} SELECT * FROM pair_rules"

TRIPLE_RULES_SQL = f"WITH {_BASKET_CTE} SELECT * FROM triple_rules"

ASSOCIATION_RULES_SQL = f"""WITH {_BASKET_CTE}, all_rules AS (
    SELECT 2 AS size, [antecedent] AS antecedent, consequent, confidence FROM pair_rules
    UNION ALL
    SELECT 3, antecedent, consequent, confidence FROM triple_rules
)
SELECT CAST(size AS INTEGER) AS size,
       CAST(row_number() OVER (PARTITION BY size
            ORDER BY confidence DESC, antecedent, consequent) AS INTEGER) AS rank,
       antecedent, consequent, confidence
FROM all_rules
QUALIFY rank <= {TOP_RULES}"""

ITEM_RECOMMENDATIONS_SQL = f"""WITH {_BASKET_CTE}
SELECT antecedent AS item, consequent AS recommended,
       CAST(row_number() OVER (PARTITION BY antecedent
            ORDER BY confidence DESC, consequent) AS INTEGER) AS rank,
       confidence
FROM pair_rules
QUALIFY rank <= {TOP_ITEMS}"""

INCREMENTAL_FREQUENT_PAIRS_SQL = FREQUENT_PAIRS_SQL

PAIR_RULE_LIFT_SQL = f"""WITH {_BASKET_CTE}, shares AS (
    SELECT item, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM baskets) AS share
    FROM set_entries GROUP BY item
)
SELECT r.antecedent, r.consequent, r.support, r.confidence, r.confidence / s.share AS lift
FROM pair_rules r JOIN shares s ON s.item = r.consequent"""

VISITOR_RECOMMENDATIONS_SQL = f"""WITH {_BASKET_CTE},
visitors AS (SELECT DISTINCT session_id, visitor_id FROM sessions WHERE visitor_id IS NOT NULL),
visits AS (
    SELECT DISTINCT v.visitor_id, e.item
    FROM entries e JOIN visitors v USING (session_id)
),
scored AS (
    SELECT v.visitor_id, r.consequent AS item, max(r.confidence) AS score
    FROM visits v JOIN pair_rules r ON r.antecedent = v.item
    WHERE NOT EXISTS (SELECT 1 FROM visits s
                      WHERE s.visitor_id = v.visitor_id AND s.item = r.consequent)
    GROUP BY 1, 2
)
SELECT visitor_id, item,
       CAST(row_number() OVER (PARTITION BY visitor_id ORDER BY score DESC, item) AS INTEGER)
         AS rank,
       score
FROM scored
QUALIFY rank <= {TOP_ITEMS}"""


PAIR_RULE_BACKTEST_SQL = f"""WITH dated AS (
    SELECT DISTINCT session_id, started_at < TIMESTAMP '2026-04-13' AS past,
           list_filter(string_split(trim(items, {_WS}), ' '), lambda x: x <> '') AS items
    FROM sessions
), entries AS (SELECT session_id, past, unnest(items) AS item FROM dated
), singles AS (
    SELECT item, count(*) FILTER (past) AS before, count(*) FILTER (NOT past) AS later
    FROM entries GROUP BY item
), once AS (SELECT DISTINCT * FROM entries
), pairs AS (
    SELECT a.item AS antecedent, b.item AS consequent,
           count(*) FILTER (a.past) AS before, count(*) FILTER (NOT a.past) AS later
    FROM once a JOIN once b ON a.session_id = b.session_id AND a.item <> b.item
    GROUP BY 1, 2
)
SELECT antecedent, consequent, p.before / s.before AS past_confidence, p.later AS later_sessions,
       s.later AS later_occurrences, p.later / nullif(s.later, 0) AS later_confidence
FROM pairs p JOIN singles s ON s.item = p.antecedent WHERE p.before >= {SUPPORT}"""

LATER_VIEW_RULES_SQL = f"""WITH views AS (
    SELECT visitor_id, item, min(started_at) AS first_seen, max(started_at) AS last_seen
    FROM (SELECT visitor_id, started_at,
                 unnest(list_filter(string_split(trim(items, {_WS}), ' '), lambda x: x <> '')) AS item
          FROM sessions WHERE visitor_id IS NOT NULL)
    GROUP BY 1, 2
), visitors AS (SELECT item, count(*) AS n FROM views GROUP BY item HAVING count(*) >= {SUPPORT}
), common AS (SELECT views.*, n FROM views JOIN visitors USING (item))
SELECT a.item AS antecedent, b.item AS consequent, count(*) AS visitors,
       count(*) / any_value(a.n) AS confidence
FROM common a JOIN common b ON a.visitor_id = b.visitor_id AND a.item <> b.item AND a.first_seen < b.last_seen
GROUP BY 1, 2 HAVING count(*) >= {SUPPORT}"""


# --------------------------------------------------------------------------
# Approximate summaries

# Count-min error bound as a fraction of all item occurrences, and the
# probability that one item's estimate exceeds it.
ITEM_COUNT_EPSILON = 0.0001
ITEM_COUNT_DELTA = 0.01


def approx_frequent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with an estimated ``SUPPORT`` sessions or more, from a sample of sessions."""
    return I.approx_frequent_pairs(_stored_sets(spark, base_dir), SUPPORT)


def approx_item_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct known visitors per item, from HyperLogLog sketches."""
    raw = _raw(spark, base_dir).select("session_id", "visitor_id", "items")
    sets = I.distinct_basket_items(
        raw.select("session_id", "visitor_id", I.split_items(F.col("items")).alias("items"))
        .dropDuplicates(["session_id"])
    )
    entries = sets.select("visitor_id", F.explode("items").alias("item"))
    return S.distinct_estimate_by(entries, "item", "visitor_id", name="visitors")


def approx_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated views per item from a count-min sketch of all item entries."""
    entries = _baskets(spark, base_dir).select(F.explode("items").alias("item"))
    sketch = S.count_min_sketch(entries, "item", ITEM_COUNT_EPSILON, ITEM_COUNT_DELTA)
    estimates = S.count_min_estimates(entries, "item", sketch, ITEM_COUNT_EPSILON, ITEM_COUNT_DELTA)
    return estimates.select("item", F.col("estimate").alias("occurrences"))


# --------------------------------------------------------------------------
# Incremental counts


def incremental_frequent_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequent pairs from per-day pair counts folded into a store, all days processed."""
    store = fresh_dir(spark, "daily-pair-counts")
    raw = _raw(spark, base_dir).select("session_id", "started_at", "items")
    I.fold_day_pair_counts(raw, store)
    return I.stored_frequent_pairs(spark, store, SUPPORT)
