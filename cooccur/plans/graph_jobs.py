"""Friend-graph jobs over the ``adjacency_lines`` table.

Each job takes ``(spark, base_dir)``, reads the raw friend-list lines stored as
Parquet under ``base_dir`` and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over the raw tables; the test
suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooccur.operators import communities, graph
from cooccur.session import cut_lineage, store_table
from cooccur.sources.tables import ADJACENCY_LINES, read_table

TOP_N = 10


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ADJACENCY_LINES).select("file", "offset", "line")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.parse_adjacency_lines(_lines(spark, base_dir))


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.friend_edges(_parsed(spark, base_dir))


def _stored_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listings stored once in the shared folder, for jobs that read them several times."""
    return store_table(_edges(spark, base_dir), "friend-edges")


def parse_adjacency_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept friend-list lines: file, offset, user_id and the friends as listed."""
    return _parsed(spark, base_dir)


def adjacency_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed friend-list lines with the reason they were set aside."""
    return store_table(graph.adjacency_quarantine(_lines(spark, base_dir)), "adjacency-quarantine")


def friend_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's merged, de-duplicated friend set and number of lines."""
    return store_table(graph.friend_lists(_parsed(spark, base_dir)), "friend-lists", "user_id")


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct directed listings (user_id, friend_id)."""
    return _edges(spark, base_dir)


def asymmetric_friendships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose reverse is missing."""
    return graph.asymmetric_friendships(_parsed(spark, base_dir))


def friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out- and in-degree per user and the pairs each user's appearances create."""
    return graph.friend_counts(_parsed(spark, base_dir))


def mutual_friend_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual-friend counts of all pairs sharing a friend, flagged if already friends."""
    return graph.mutual_friend_counts(_stored_edges(spark, base_dir))


def stranger_pair_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mutual-friend counts of pairs that are not yet friends."""
    return graph.stranger_pair_scores(_stored_edges(spark, base_dir))


def ranked_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten candidates per user with rank and count."""
    ranked = graph.top_n_candidates(graph.stranger_pair_scores(_stored_edges(spark, base_dir)), TOP_N)
    return ranked.select(
        "user_id", "candidate_id", F.col("rank").cast("int").alias("rank"), "mutual_friends"
    )


def recommend_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten recommended non-friends per user, in rank order."""
    return graph.recommend_from_edges(_stored_edges(spark, base_dir), TOP_N)


def recommend_friends_all_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recommendations with a row (maybe an empty list) for every user with a line."""
    parsed = _parsed(spark, base_dir)
    recs = graph.recommend_from_edges(cut_lineage(graph.friend_edges(parsed)), TOP_N)
    return graph.with_all_users(recs, parsed)


def mutual_count_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stranger pairs have each mutual-friend count."""
    return graph.mutual_count_histogram(graph.stranger_pair_scores(_stored_edges(spark, base_dir)))


def mutual_friends_explained(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared friends behind every top-ten recommendation."""
    explained = graph.mutual_friends_explained(_stored_edges(spark, base_dir), TOP_N)
    return explained.select(
        "user_id", "candidate_id", F.col("rank").cast("int").alias("rank"), "mutual_friends"
    )


def approx_recommend_friends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ten recommendations from scores that sample the members of very long lists."""
    return graph.recommend_by_score(graph.sampled_pair_scores(_stored_edges(spark, base_dir)), TOP_N)


def friend_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The community of every user in the friend graph."""
    parsed = _parsed(spark, base_dir)
    return communities.friend_communities(graph.friend_counts(parsed), graph.friend_edges(parsed))


def recommendation_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users in each friend-count band get recommendations, and how many."""
    parsed = _parsed(spark, base_dir)
    lists = graph.friend_lists(parsed)
    recs = graph.recommend_from_edges(_stored_edges(spark, base_dir), TOP_N)
    return graph.recommendation_coverage(lists, recs)


def adamic_adar_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten non-friends per user, ranked by shared friends weighted by 1 / ln(list length)."""
    return graph.recommend_by_score(graph.adamic_adar_scores(_stored_edges(spark, base_dir)), TOP_N)


# --------------------------------------------------------------------------
# The same results in DuckDB SQL, over a view ``adjacency_lines``.

_INTEGER = "'[+-]?[0-9]+'"

_CLASSIFIED_CTE = f"""
split_lines AS (
    SELECT file, "offset", line, string_split(line, chr(9)) AS fs
    FROM adjacency_lines
), fields AS (
    SELECT file, "offset", line, len(fs) AS n,
           trim(fs[1], ' ' || chr(13)) AS u,
           list_filter(
               list_transform(string_split(coalesce(fs[2], ''), ','),
                              lambda x: trim(x, ' ' || chr(13))),
               lambda x: x <> '') AS es
    FROM split_lines
), checked AS (
    SELECT *,
           regexp_full_match(u, {_INTEGER}) AND try_cast(u AS BIGINT) IS NOT NULL AS u_ok,
           len(list_filter(es, lambda x: NOT (regexp_full_match(x, {_INTEGER})
                                         AND try_cast(x AS BIGINT) IS NOT NULL))) = 0 AS f_ok
    FROM fields
), classified AS (
    SELECT *,
           CASE WHEN u = '' THEN 'ignored'
                WHEN n = 1 AND NOT u_ok THEN 'ignored'
                WHEN NOT u_ok THEN 'bad_user'
                WHEN NOT f_ok THEN 'bad_friend'
                ELSE 'kept' END AS status
    FROM checked
)"""

_PARSED_CTE = f"""{_CLASSIFIED_CTE}, parsed AS (
    SELECT file, "offset", CAST(u AS BIGINT) AS user_id,
           list_transform(es, lambda x: CAST(x AS BIGINT)) AS friends
    FROM classified WHERE status = 'kept'
), edges AS (
    SELECT DISTINCT user_id, friend_id
    FROM (SELECT user_id, unnest(friends) AS friend_id FROM parsed)
    WHERE user_id <> friend_id
)"""


def scores_cte(edges: str) -> str:
    """CTEs mfc, strangers, ranked and recs over a directed listing table named ``edges``."""
    return f"""mfc AS (
    SELECT p.user_id, p.candidate_id, p.mutual_friends,
           e.user_id IS NOT NULL AS is_friend
    FROM (SELECT a.friend_id AS user_id, b.friend_id AS candidate_id,
                 count(*) AS mutual_friends
          FROM {edges} a JOIN {edges} b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
          GROUP BY 1, 2) p
    LEFT JOIN {edges} e ON e.user_id = p.user_id AND e.friend_id = p.candidate_id
), strangers AS (
    SELECT user_id, candidate_id, mutual_friends FROM mfc WHERE NOT is_friend
), ranked AS (
    SELECT user_id, candidate_id, mutual_friends,
           CAST(row_number() OVER (PARTITION BY user_id
                                   ORDER BY mutual_friends DESC, candidate_id) AS INTEGER) AS rank
    FROM strangers
    QUALIFY rank <= {TOP_N}
), recs AS (
    SELECT user_id, list(candidate_id ORDER BY rank) AS recommendations
    FROM ranked GROUP BY user_id
)"""


_GRAPH_CTE = f"{_PARSED_CTE}, {scores_cte('edges')}"

PARSE_ADJACENCY_LINES_SQL = f"WITH {_GRAPH_CTE} SELECT * FROM parsed"

ADJACENCY_QUARANTINE_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT file, "offset", line, status AS reason
FROM classified WHERE status IN ('bad_user', 'bad_friend')"""

FRIEND_LISTS_SQL = f"""WITH {_GRAPH_CTE}
SELECT l.user_id, coalesce(f.friends, CAST([] AS BIGINT[])) AS friends, l.lines
FROM (SELECT user_id, count(*) AS lines FROM parsed GROUP BY user_id) l
LEFT JOIN (SELECT user_id, list(friend_id ORDER BY friend_id) AS friends
           FROM edges GROUP BY user_id) f USING (user_id)"""

FRIEND_EDGES_SQL = f"WITH {_GRAPH_CTE} SELECT user_id, friend_id FROM edges"

ASYMMETRIC_FRIENDSHIPS_SQL = f"""WITH {_GRAPH_CTE}
SELECT e.user_id, e.friend_id,
       e.friend_id IN (SELECT user_id FROM parsed) AS friend_has_line
FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM edges r
                  WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""

FRIEND_COUNTS_SQL = f"""WITH {_GRAPH_CTE}, ids AS (
    SELECT user_id FROM parsed UNION SELECT friend_id FROM edges
)
SELECT i.user_id,
       (SELECT count(*) FROM edges e WHERE e.user_id = i.user_id) AS listed,
       (SELECT count(*) FROM edges e WHERE e.friend_id = i.user_id) AS listed_by,
       (SELECT count(*) FROM edges e WHERE e.friend_id = i.user_id)
         * ((SELECT count(*) FROM edges e WHERE e.friend_id = i.user_id) - 1) AS co_listed_pairs
FROM ids i"""

MUTUAL_FRIEND_COUNTS_SQL = f"WITH {_GRAPH_CTE} SELECT * FROM mfc"

STRANGER_PAIR_SCORES_SQL = f"WITH {_GRAPH_CTE} SELECT * FROM strangers"

RANKED_CANDIDATES_SQL = f"""WITH {_GRAPH_CTE}
SELECT user_id, candidate_id, rank, mutual_friends FROM ranked"""

RECOMMEND_FRIENDS_SQL = f"WITH {_GRAPH_CTE} SELECT * FROM recs"

RECOMMEND_FRIENDS_ALL_USERS_SQL = f"""WITH {_GRAPH_CTE}, everyone AS (
    SELECT user_id FROM parsed UNION SELECT user_id FROM recs
)
SELECT e.user_id, coalesce(r.recommendations, CAST([] AS BIGINT[])) AS recommendations
FROM everyone e LEFT JOIN recs r USING (user_id)"""

MUTUAL_COUNT_HISTOGRAM_SQL = f"""WITH {_GRAPH_CTE}
SELECT mutual_friends, count(*) AS pairs FROM strangers GROUP BY mutual_friends"""

MUTUAL_FRIENDS_EXPLAINED_SQL = f"""WITH {_GRAPH_CTE}
SELECT r.user_id, r.candidate_id, r.rank,
       list(a.user_id ORDER BY a.user_id) AS mutual_friends
FROM ranked r
JOIN edges a ON a.friend_id = r.user_id
JOIN edges b ON b.user_id = a.user_id AND b.friend_id = r.candidate_id
GROUP BY r.user_id, r.candidate_id, r.rank"""

ADAMIC_ADAR_RECOMMENDATIONS_SQL = f"""WITH {_GRAPH_CTE}, sizes AS (
    SELECT user_id, count(*) AS d FROM edges GROUP BY user_id
), weighted AS (
    SELECT a.friend_id AS user_id, b.friend_id AS candidate_id,
           round(sum(1.0 / ln(s.d)), 9) AS score
    FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.friend_id <> b.friend_id
    JOIN sizes s ON s.user_id = a.user_id
    GROUP BY 1, 2
), top AS (
    SELECT w.user_id, w.candidate_id,
           row_number() OVER (PARTITION BY w.user_id ORDER BY w.score DESC, w.candidate_id) AS rank
    FROM weighted w
    WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = w.user_id AND e.friend_id = w.candidate_id)
    QUALIFY rank <= {TOP_N}
)
SELECT user_id, list(candidate_id ORDER BY rank) AS recommendations FROM top GROUP BY user_id"""

RECOMMENDATION_COVERAGE_SQL = f"""WITH {_GRAPH_CTE}, lists AS (
    SELECT l.user_id, coalesce(f.n, 0) AS n
    FROM (SELECT DISTINCT user_id FROM parsed) l
    LEFT JOIN (SELECT user_id, count(*) AS n FROM edges GROUP BY user_id) f USING (user_id)
)
SELECT CAST(CASE WHEN n >= 100 THEN 100 WHEN n >= 50 THEN 50 WHEN n >= 20 THEN 20
                 WHEN n >= 10 THEN 10 WHEN n >= 5 THEN 5 WHEN n >= 2 THEN 2
                 WHEN n >= 1 THEN 1 ELSE 0 END AS INTEGER) AS band_start,
       count(*) AS users, count(r.user_id) AS users_with_recommendations,
       avg(coalesce(len(r.recommendations), 0)) AS mean_recommendations
FROM lists l LEFT JOIN recs r USING (user_id)
GROUP BY 1"""
