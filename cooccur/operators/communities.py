"""Communities of the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooccur.session import store_table

ROUNDS = 10


def friend_communities(users: DataFrame, edges: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(user_id, community): groups with many friendships inside and few to the outside.

    Labels spread along friendships, whichever side lists them.  Each user starts
    with its own id and, ``rounds`` times, takes the label most frequent among its
    friends, the smallest of equally frequent ones.  Labels are counted with partial
    aggregation, so a user with very many friends is no single task's work.  A user
    without friends is alone.
    """
    links = edges.select("user_id", "friend_id").union(edges.select("friend_id", "user_id")).distinct()
    links = store_table(links, "friend-links")
    labels = links.select("user_id", F.col("user_id").alias("community")).distinct()
    for _ in range(rounds):
        friends = labels.withColumnRenamed("user_id", "friend_id")
        votes = links.join(friends, "friend_id").groupBy("user_id", "community").count()
        best = F.max_by("community", F.struct("count", F.bitwise_not("community")))
        labels = store_table(votes.groupBy("user_id").agg(best.alias("community")), "labels")
    return users.select("user_id").distinct().join(labels, "user_id", "left").select(
        "user_id", F.coalesce("community", "user_id").alias("community")
    )
