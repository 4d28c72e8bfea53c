"""Recommend places that a user has not visited."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.communities import find_communities
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import top_per_group, with_rank
from dinemart.operators.suggestions import top_unvisited_places
from dinemart.plans.models.splits import CUT_OFF, is_before
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import checkpoint, materialise

NUM_RECOMMENDATIONS = 10


def place_recommendations(
    spark: SparkSession, location: str, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend ten unvisited places per user, based on the visits before ``cut_off``.

    Users are grouped into communities by the places they visit. A place's score is the share of the
    user's community that has visited it. Users with too few community candidates fall back to the most
    popular places overall, with scores of 0 or less. Users are never cross-joined with all places.
    """
    history = read_visits_with_non_null(spark, location, "user_id", "place_id").filter(
        is_before(cut_off)
    )
    visited = materialise(history.select("user_id", "place_id").distinct())
    members = find_communities(visited).users.select("user_id", "label")
    community_recs = checkpoint(_recommend_popular_in_group(members, members, visited))

    all_users = members.withColumn("label", F.lit(0))
    users_with_enough_recs = (
        community_recs.groupBy("user_id")
        .count()
        .filter(F.col("count") == NUM_RECOMMENDATIONS)
    )
    fallback_users = checkpoint(
        all_users.join(users_with_enough_recs, "user_id", "left_anti")
    )
    candidates = community_recs
    if not fallback_users.isEmpty():
        global_recs = _recommend_popular_in_group(
            all_users, fallback_users, visited
        ).withColumn("score", F.col("score") - 1)
        candidates = (
            union_all([community_recs, global_recs])
            .groupBy("user_id", "place_id")
            .agg(F.max("score").alias("score"))
        )
    ranked = top_per_group(
        candidates,
        ["user_id"],
        [F.desc("score"), "place_id"],
        NUM_RECOMMENDATIONS,
        "suggestion_rank",
    )
    return ranked.select("user_id", "suggestion_rank", "place_id", "score")


def _recommend_popular_in_group(
    members: DataFrame, target_users: DataFrame, visited: DataFrame
) -> DataFrame:
    """Return each target user's top unvisited places, scored by the share of their ``label`` group that visited."""
    group_sizes = members.groupBy("label").agg(F.count("*").alias("members"))
    visitor_counts = (
        join_lookup(visited, members, "user_id").groupBy("label", "place_id").count()
    )
    scores = join_lookup(visitor_counts, group_sizes, "label").select(
        "label", "place_id", (F.col("count") / F.col("members")).alias("score")
    )
    rankings = with_rank(
        checkpoint(scores), ["label"], [F.desc("score"), "place_id"], "position"
    )
    return top_unvisited_places(
        target_users, rankings, visited, "label", NUM_RECOMMENDATIONS
    ).select("user_id", "place_id", "score")
