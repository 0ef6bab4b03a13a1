"""Friend-graph operators: parse friend lists, count mutual friends, rank candidates.

Data model (all plain DataFrames):

* ``Lines``      (file, offset, line) raw ``user<TAB>f1,f2,...`` text lines;
* ``Adjacency``  (user_id, friends array<bigint>) one merged friend set per user;
* ``Edges``      (user_id, friend_id) one row per directed listing;
* ``Pairs``      (user_id, candidate_id) a bag, one copy per shared friend;
* ``Scores``     (user_id, candidate_id, mutual_friends);
* ``Recs``       (user_id, recommendations array<bigint>).

``L(m)`` below is the friend set of user ``m``.  Two users ``u`` and ``c`` share
``m`` when both are in ``L(m)``; only ``u``'s own listing decides whether ``c``
is already a friend, and no reverse listings are invented.

Scale notes.  The number of two-hop pairs is the sum of ``|L(m)|^2``, so a hub
account with a huge friend list dominates the work.  A huge list is therefore
never gathered into one row or one task.  :func:`stranger_pair_sums` sends lists, in
slices, to the tasks that count for their members, so that pairs are not shuffled.
:func:`co_listed_pairs` returns single pairs: it self-joins the edge table on the
shared friend, and splits each hub's pairs over a grid of join keys so that every
task produces a bounded number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooccur.functions.columns import is_long, parse_long, strip_chars
from cooccur.session import store_table

# Status values of a parsed friend-list line.
KEPT = "kept"
IGNORED = "ignored"
BAD_USER = "bad_user"
BAD_FRIEND = "bad_friend"

# Largest number of members of one friend list handled by a single grid cell;
# a cell then yields at most this many squared pairs.
DEFAULT_CELL = 2048

# Pairs that one task of the pair join should make, on average.
PAIRS_PER_TASK = 4_000_000


# --------------------------------------------------------------------------
# Parsing


def _entry(x: Column) -> Column:
    return strip_chars(x, " \r")


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Parse every line and label it ``kept``, ``ignored``, ``bad_user`` or ``bad_friend``.

    Fields are separated by tabs: the first is the user, the second (if any)
    the comma-separated friend list, later fields are ignored.  Spaces and
    carriage returns around an id do not matter, and empty list entries are
    dropped.  A single-field line names a friendless user when that field is
    an integer and is ignored otherwise; a line with an empty user field is
    ignored.  Adds the columns ``status``, ``user_id`` and ``friends``.
    """
    fields = F.split(F.col("line"), "\t")
    user_tok = _entry(F.get(fields, 0))
    n_fields = F.size(fields)
    entries = F.filter(
        F.transform(F.split(F.coalesce(F.get(fields, 1), F.lit("")), ","), _entry),
        lambda x: x != "",
    )
    status = (
        F.when(user_tok == "", F.lit(IGNORED))
        .when((n_fields == 1) & ~is_long(user_tok), F.lit(IGNORED))
        .when(~is_long(user_tok), F.lit(BAD_USER))
        .when(F.exists(entries, lambda x: ~is_long(x)), F.lit(BAD_FRIEND))
        .otherwise(F.lit(KEPT))
    )
    return (
        lines.withColumn("status", status)
        .withColumn("user_id", F.when(F.col("status") == KEPT, parse_long(user_tok)))
        .withColumn(
            "friends",
            F.when(F.col("status") == KEPT, F.transform(entries, parse_long)),
        )
    )


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as (file, offset, user_id, friends) with friends as listed.

    Repeated entries and a user listing itself are kept here; they are removed
    when lines are merged by :func:`friend_lists`.
    """
    return (
        classify_adjacency_lines(lines)
        .where(F.col("status") == KEPT)
        .select("file", "offset", "user_id", "friends")
    )


def adjacency_quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines with the reason (``bad_user`` or ``bad_friend``)."""
    return (
        classify_adjacency_lines(lines)
        .where(F.col("status").isin(BAD_USER, BAD_FRIEND))
        .select("file", "offset", "line", F.col("status").alias("reason"))
    )


# --------------------------------------------------------------------------
# Edges and friend sets


def adjacency_to_edges(adjacency: DataFrame) -> DataFrame:
    """One directed (user_id, friend_id) row per listed friend, repeats kept."""
    return adjacency.select("user_id", F.explode("friends").alias("friend_id"))


def friend_edges(parsed: DataFrame) -> DataFrame:
    """Distinct directed listings of parsed lines, without self listings.

    Accepts parsed lines or an ``Adjacency`` table.  The de-duplication
    shuffles on the whole pair, so a hub's listings spread over all tasks.
    """
    return (
        adjacency_to_edges(parsed)
        .where(F.col("user_id") != F.col("friend_id"))
        .distinct()
    )


def friend_lists(parsed: DataFrame) -> DataFrame:
    """One row per user with a kept line: sorted distinct friends and line count."""
    per_user_lines = parsed.groupBy("user_id").agg(F.count(F.lit(1)).alias("lines"))
    friends = friend_edges(parsed).groupBy("user_id").agg(
        F.sort_array(F.collect_list("friend_id")).alias("friends")
    )
    return per_user_lines.join(friends, "user_id", "left").select(
        "user_id",
        F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends"),
        "lines",
    )


def asymmetric_friendships(parsed: DataFrame) -> DataFrame:
    """Listings (u, f) whose reverse (f, u) is missing, and whether f has a line."""
    edges = friend_edges(parsed)
    reverse = edges.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")
    )
    one_sided = edges.join(reverse, ["user_id", "friend_id"], "left_anti")
    with_line = parsed.select(F.col("user_id").alias("friend_id")).distinct()
    return one_sided.join(
        with_line.withColumn("friend_has_line", F.lit(True)), "friend_id", "left"
    ).select(
        "user_id", "friend_id", F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line")
    )


def friend_counts(parsed: DataFrame) -> DataFrame:
    """Out-degree, in-degree and the ordered pairs each user's appearances create.

    ``listed_by`` is the number of friend lists naming the user; a user named
    by d lists takes part in d(d-1) two-hop pairs, which flags hub accounts
    before any pair is generated.
    """
    edges = friend_edges(parsed)
    out_deg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    in_deg = edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listed_by")
    )
    users = parsed.select("user_id").distinct()
    listed_by = F.coalesce("listed_by", F.lit(0)).cast("bigint")
    return (
        users.join(out_deg, "user_id", "full")
        .join(in_deg, "user_id", "full")
        .select(
            "user_id",
            F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
            listed_by.alias("listed_by"),
            (listed_by * (listed_by - 1)).alias("co_listed_pairs"),
        )
    )


# --------------------------------------------------------------------------
# Two-hop pairs


def co_listed_pairs(
    edges: DataFrame,
    cell: int = DEFAULT_CELL,
    with_list_size: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Ordered pairs (user_id, candidate_id) of distinct members of one list, one per list.

    Self-joins ``edges`` on the list owner ``m``.  A list of d members is cut
    into a k x k grid with k = ceil(d / cell): each member gets a row bucket
    from a hash of its id and is copied to the k cells of its row (as left
    side) and of its column (as right side).  Every pair of members then meets
    in exactly one cell, each cell holds at most about cell^2 pairs, and the
    copies grow with k * d rather than d^2.  For ordinary lists k = 1 and the
    plan is a plain equi-join.  Also returns the shared friend as ``via``
    and, if ``with_list_size``, the length of its list as ``list_size``.
    With ``users`` (a ``user_id`` column) only pairs whose first id is one of
    them are made; the grid still bounds every cell.

    ``edges`` are read once before the join, to size it by its pairs, so they should
    be a stored table.
    """
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("list_size")).withColumn(
        "k", F.greatest(F.lit(1), F.ceil(F.col("list_size") / F.lit(cell))).cast("int")
    )
    # Shuffled join on the list owner; adaptive execution splits a hub's
    # partition, since the size side has one row per owner.
    members = edges.join(sizes, "user_id").select(
        F.col("user_id").alias("via"), F.col("friend_id").alias("member"), "k", "list_size"
    )
    bucket = F.pmod(F.xxhash64("member"), F.col("k")).cast("int")
    spread = F.explode(F.sequence(F.lit(0), F.col("k") - 1))
    left = members.select(
        "via",
        F.col("member").alias("user_id"),
        bucket.alias("row"),
        spread.alias("col"),
        *(["list_size"] if with_list_size else []),
    )
    if users is not None:
        left = left.join(users.select("user_id"), "user_id", "left_semi")
    right = members.select(
        "via",
        F.col("member").alias("candidate_id"),
        spread.alias("row"),
        bucket.alias("col"),
    )
    # The join is where the rows multiply, which adaptive execution cannot
    # see from the size of its inputs.  The lengths of the lists tell it.
    parts = pair_tasks(sizes)
    keys = ["via", "row", "col"]
    return (
        left.repartition(parts, *keys)
        .join(right.repartition(parts, *keys), keys)
        .where(F.col("user_id") != F.col("candidate_id"))
        .select("user_id", "candidate_id", "via", *(["list_size"] if with_list_size else []))
    )


def _at_most(count: str, most: int | None) -> Column:
    return F.col(count) if most is None else F.least(F.col(count), F.lit(most))


def pair_tasks(sizes: DataFrame, most: int | None = None) -> int:
    """Tasks for pairing the ``list_size`` members of lists, at least one a core.

    Each member meets all others, or about ``most`` of them.
    """
    pairs = sizes.agg(F.sum(F.col("list_size") * (_at_most("list_size", most) - 1))).first()[0] or 0
    return max(sizes.sparkSession.sparkContext.defaultParallelism, -(-pairs // PAIRS_PER_TASK))


def co_friend_pairs(adjacency: DataFrame) -> DataFrame:
    """Every ordered pair within one friend list, built inside each row.

    Suitable for small lists; :func:`co_listed_pairs` is the skew-safe form.
    """
    return drop_self_pairs(
        adjacency.select(F.explode("friends").alias("user_id"), "friends").select(
            "user_id", F.explode("friends").alias("candidate_id")
        )
    )


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Remove (x, x) pairs."""
    return pairs.where(F.col("user_id") != F.col("candidate_id"))


def two_hop_pairs(edges: DataFrame) -> DataFrame:
    """Plain equi self-join on the shared friend; self pairs are still present."""
    a = edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("user_id"))
    b = edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("candidate_id"))
    return a.join(b, "via").select("user_id", "candidate_id")


def exclude_friends(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Anti join: drop every copy of a pair that is a listing, keep all copies of the rest."""
    listed = edges.select("user_id", F.col("friend_id").alias("candidate_id"))
    return pairs.join(listed, ["user_id", "candidate_id"], "left_anti")


def flag_existing_friends(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``is_friend``: whether the pair is a listing of the user."""
    listed = edges.select(
        "user_id", F.col("friend_id").alias("candidate_id"), F.lit(True).alias("is_friend")
    )
    return pairs.join(listed, ["user_id", "candidate_id"], "left").withColumn(
        "is_friend", F.coalesce("is_friend", F.lit(False))
    )


def tagged_relations(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """UNION ALL of listings (tag 0) and two-hop pairs (tag 1)."""
    return edges.select(
        "user_id", F.col("friend_id").alias("candidate_id"), F.lit(0).alias("tag")
    ).unionByName(pairs.select("user_id", "candidate_id", F.lit(1).alias("tag")))


def direct_friend_pairs(tagged: DataFrame) -> DataFrame:
    """The listings inside a tagged relation, as edges."""
    return tagged.where(F.col("tag") == 0).select(
        "user_id", F.col("candidate_id").alias("friend_id")
    )


def exclude_tagged_friends(tagged: DataFrame) -> DataFrame:
    """Two-hop pairs of a tagged relation whose pair has no tag-0 row."""
    return tagged.where(F.col("tag") == 1).select("user_id", "candidate_id").join(
        direct_friend_pairs(tagged).withColumnRenamed("friend_id", "candidate_id"),
        ["user_id", "candidate_id"],
        "left_anti",
    )


# --------------------------------------------------------------------------
# Counting and ranking


def count_pairs(pairs: DataFrame) -> DataFrame:
    """Scores: the number of copies of each ordered pair, with map-side partial counts."""
    return pairs.groupBy("user_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("mutual_friends")
    )


def mutual_friend_counts(edges: DataFrame, cell: int = DEFAULT_CELL) -> DataFrame:
    """(user_id, candidate_id, mutual_friends, is_friend) for every pair sharing a friend.

    Both orders of a pair share the same friends, so they are counted as one and
    told apart afterwards.  Listings and two-hop pairs go through one tagged
    aggregation, so the friend flags cost no join: ``way`` is 0 for a two-hop pair,
    1 if the smaller id lists the larger one and 2 for the reverse.
    """
    pairs = co_listed_pairs(edges, cell).where("user_id < candidate_id").select(
        F.col("user_id").alias("lo"), F.col("candidate_id").alias("hi"), F.lit(0).alias("way")
    )
    listings = edges.select(
        F.least("user_id", "friend_id").alias("lo"),
        F.greatest("user_id", "friend_id").alias("hi"),
        F.when(F.col("user_id") < F.col("friend_id"), 1).otherwise(2).alias("way"),
    )
    counted = (
        pairs.unionByName(listings)
        .groupBy("lo", "hi")
        .agg(
            F.count_if(F.col("way") == 0).alias("mutual_friends"),
            F.max(F.col("way") == 1).alias("lo_lists"),
            F.max(F.col("way") == 2).alias("hi_lists"),
        )
        .where(F.col("mutual_friends") > 0)
    )
    orders = [
        F.struct(F.col(user).alias("user_id"), F.col(other).alias("candidate_id"), F.col(lists).alias("is_friend"))
        for user, other, lists in (("lo", "hi", "lo_lists"), ("hi", "lo", "hi_lists"))
    ]
    return counted.select("mutual_friends", F.explode(F.array(*orders)).alias("pair")).select(
        "pair.user_id", "pair.candidate_id", "mutual_friends", "pair.is_friend"
    )


def stranger_pair_sums(
    edges: DataFrame,
    value: Column,
    cell: int = DEFAULT_CELL,
    users: DataFrame | None = None,
    sample: tuple[int, Column] | None = None,
) -> DataFrame:
    """(user_id, candidate_id, total): ``value`` summed over the lists that name both, without listings.

    ``value`` may use ``list_size``, the length of the shared list.  With ``users``
    (a ``user_id`` column) only pairs whose first id is one of them are made.  A ``sample``
    names the candidates to take from a list: about how many, and a condition on its owner
    ``via``, ``friend_id`` and ``list_size``.

    Pairs are made by the task that sums them and are never shuffled.  Each task has
    some of the users and gets every list that names one of them once, as an array, and
    their own lists too, which tell friends from strangers.  Lists of more than about
    ``cell`` members travel in slices.  The candidates of a user with more pairs than a
    task should make are dealt over several tasks.

    ``edges`` are read several times, so they should be a stored table.
    """
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("list_size")).select(
        F.col("user_id").alias("via"), "list_size", F.ceil(F.col("list_size") / F.lit(cell)).cast("int").alias("k")
    )
    most, taken = sample or (None, F.lit(True))
    tasks = pair_tasks(sizes, most)
    members = edges.withColumnRenamed("user_id", "via").join(sizes, "via")
    slices = members.groupBy("via", F.pmod(F.xxhash64("friend_id"), "k").cast("int").alias("slice")).agg(
        F.collect_list("friend_id").alias("friends"),
        *([F.collect_list(F.when(taken, F.col("friend_id"))).alias("taken")] if sample else []),
    )

    named = members.select("via", "list_size", "k", F.col("friend_id").alias("user_id"), F.lit(False).alias("own"))
    readers = named.unionByName(sizes.select("*", F.col("via").alias("user_id"), F.lit(True).alias("own")))
    if users is not None:
        readers = readers.join(users.select("user_id"), "user_id", "left_semi")
    parts = F.ceil(F.sum(_at_most("list_size", most)) / F.lit(PAIRS_PER_TASK)).cast("int").alias("parts")
    # Few users are this busy, so the stored table is broadcast instead of shuffling all readers.
    busy = store_table(named.groupBy("user_id").agg(parts).where(F.col("parts") > 1), "busy-users")
    readers = (
        readers.join(busy, "user_id", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("task", F.pmod(F.xxhash64("user_id", "part"), F.lit(tasks)).cast("int"))
        .groupBy("via", "list_size", "k", "own", "parts", "part", "task")
        .agg(F.collect_list("user_id").alias("users"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("k") - 1)))
    )
    candidates = F.when(F.col("own"), F.col("friends")).otherwise(F.col("taken")) if sample else F.col("friends")
    in_part = F.filter(candidates, lambda c: F.pmod(F.xxhash64(c), F.col("parts")) == F.col("part"))
    keys = ["via", "slice"]
    sent = readers.repartition(tasks, *keys).join(slices.repartition(tasks, *keys), keys).select(
        "task", "list_size", "own", "users", F.when(F.col("parts") == 1, candidates).otherwise(in_part).alias("candidates")
    )
    return (
        sent.repartitionById(tasks, "task")
        .select("task", "list_size", "own", "candidates", F.explode("users").alias("user_id"))
        .select("task", "list_size", "own", "user_id", F.explode("candidates").alias("candidate_id"))
        .where(F.col("user_id") != F.col("candidate_id"))
        .groupBy("task", "user_id", "candidate_id")
        .agg(F.sum(F.when(~F.col("own"), value)).alias("total"), F.max("own").alias("own"))
        .where(~F.col("own"))
        .select("user_id", "candidate_id", "total")
    )


def stranger_pair_scores(edges: DataFrame, cell: int = DEFAULT_CELL, users: DataFrame | None = None) -> DataFrame:
    """Mutual-friend counts of pairs that are not yet listings, of all users or of the given ones."""
    return stranger_pair_sums(edges, F.lit(1), cell, users).withColumnRenamed("total", "mutual_friends")


def top_n_candidates(scores: DataFrame, n: int = 10) -> DataFrame:
    """Best ``n`` candidates per user by count descending, then id ascending, with ``rank``.

    Written as a rank filter so Spark plans a partial ``WindowGroupLimit``
    before the shuffle: at most ``n`` rows per user leave each task, which
    also tames users with very many candidates.
    """
    order = Window.partitionBy("user_id").orderBy(
        F.desc("mutual_friends"), F.asc("candidate_id")
    )
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def collect_candidates(ranked: DataFrame) -> DataFrame:
    """Gather each user's ranked candidates into one array in rank order."""
    return ranked.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "candidate_id", "mutual_friends"))).alias(
            "candidates"
        )
    )


def recommendations_from_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    """Recs: the top ``n`` candidate ids per user, in rank order."""
    collected = collect_candidates(top_n_candidates(scores, n))
    return collected.select(
        "user_id",
        F.transform("candidates", lambda c: c["candidate_id"]).alias("recommendations"),
    )


def recommend_from_edges(edges: DataFrame, n: int = 10, cell: int = DEFAULT_CELL) -> DataFrame:
    """Recs for a graph given as distinct directed listings."""
    return recommendations_from_scores(stranger_pair_scores(edges, cell), n)


def with_all_users(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Add an empty recommendation list for every user in ``users`` without one."""
    return users.select("user_id").distinct().join(recs, "user_id", "full").select(
        "user_id",
        F.coalesce("recommendations", F.array().cast("array<bigint>")).alias("recommendations"),
    )


def mutual_count_histogram(scores: DataFrame) -> DataFrame:
    """Number of ordered pairs per mutual-friend count."""
    return scores.groupBy("mutual_friends").agg(F.count(F.lit(1)).alias("pairs"))


def mutual_friends_explained(
    edges: DataFrame, n: int = 10, cell: int = DEFAULT_CELL
) -> DataFrame:
    """For each top-``n`` candidate, the sorted ids of the friends both share.

    The ranked pairs (at most n per user) are joined with the lists that name the
    user, and those that also name the candidate stay.  That work grows with the
    listings, not with the pairs inside the lists.
    """
    ranked = top_n_candidates(stranger_pair_scores(edges, cell), n)
    naming = edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("user_id"))
    also_naming = edges.select(F.col("user_id").alias("via"), F.col("friend_id").alias("candidate_id"))
    return (
        ranked.select("user_id", "candidate_id", "rank")
        .join(naming, "user_id")
        .join(also_naming, ["via", "candidate_id"], "left_semi")
        .groupBy("user_id", "candidate_id", "rank")
        .agg(F.sort_array(F.collect_list("via")).alias("mutual_friends"))
    )


# --------------------------------------------------------------------------
# Sampled counts for very long lists

# Lists longer than this are sampled by :func:`sampled_pair_scores`.
DEFAULT_FULL_LIST = 64


def sampled_pair_scores(edges: DataFrame, full_list: int = DEFAULT_FULL_LIST, seed: int = 0) -> DataFrame:
    """Estimated stranger-pair scores that sample the members of long lists.

    A list of d <= ``full_list`` members contributes all its pairs.  A longer
    list keeps each member as a candidate with probability q = full_list / d
    (decided by a hash of list owner and member, so reruns agree) and each
    kept pair counts 1 / q, which keeps every score unbiased while a hub
    yields about d * full_list pairs instead of d^2.  Returns (user_id,
    candidate_id, score) with ``score`` a double.
    """
    q = F.least(F.lit(1.0), F.lit(float(full_list)) / F.col("list_size"))
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("via"), F.col("friend_id")), F.lit(buckets)) / F.lit(
        float(buckets)
    )
    sums = stranger_pair_sums(edges, 1.0 / q, sample=(full_list, draw < q))
    return sums.withColumnRenamed("total", "score")


def recommend_by_score(scores: DataFrame, n: int = 10) -> DataFrame:
    """Recs from (user_id, candidate_id, score): best ``n`` by score, then smaller id."""
    return recommendations_from_scores(
        scores.select("user_id", "candidate_id", F.col("score").alias("mutual_friends")), n
    )


def adamic_adar_scores(edges: DataFrame, cell: int = DEFAULT_CELL, digits: int = 9) -> DataFrame:
    """Stranger pairs scored by the sum over shared friends m of 1 / ln |L(m)|.

    A shared friend with a short list says more than a hub that lists
    everyone (Adamic and Adar, 2003).  The score is rounded to ``digits``
    decimals so that equal sums added in a different order rank the same.
    Returns (user_id, candidate_id, score).
    """
    sums = stranger_pair_sums(edges, 1.0 / F.log(F.col("list_size")), cell)
    return sums.select("user_id", "candidate_id", F.round("total", digits).alias("score"))


# Lower bounds of the friend-count bands used by :func:`recommendation_coverage`.
DEGREE_BANDS = (0, 1, 2, 5, 10, 20, 50, 100)


def recommendation_coverage(
    friend_lists: DataFrame, recs: DataFrame, bands: tuple[int, ...] = DEGREE_BANDS
) -> DataFrame:
    """Per band of friend count: users, users with a recommendation, and mean list length.

    ``friend_lists`` is (user_id, friends); ``recs`` is (user_id,
    recommendations).  A band is named by its smallest friend count.
    """
    size = F.size("friends")
    band = F.lit(bands[0])
    for lower in bands[1:]:
        band = F.when(size >= lower, F.lit(lower)).otherwise(band)
    lengths = recs.select("user_id", F.size("recommendations").alias("length"))
    joined = friend_lists.select("user_id", band.alias("band_start")).join(lengths, "user_id", "left")
    return joined.groupBy("band_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("length").alias("users_with_recommendations"),
        F.avg(F.coalesce("length", F.lit(0))).alias("mean_recommendations"),
    ).select(F.col("band_start").cast("int"), "users", "users_with_recommendations", "mean_recommendations")
