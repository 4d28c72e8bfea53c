"""Local markets: communities of places that share guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero
from dinemart.operators.communities import find_communities
from dinemart.operators.joins import join_lookup
from dinemart.plans.views import read_user_place_pairs, read_visits_with_non_null
from dinemart.session import materialise


def place_communities(spark: SparkSession, location: str) -> DataFrame:
    """Assign each visited place to one community, identified by its lowest place id.

    ``local_guest_share`` is the share of a place's guests who belong to the same community; it is low
    for a place whose guests span many communities. A place with no known guests is a singleton community.
    """
    labelled_places = find_communities(
        materialise(read_user_place_pairs(spark, location))
    ).places
    communities = labelled_places.groupBy("label").agg(
        F.min("place_id").alias("community_id"), F.count("*").alias("size")
    )
    places = (
        read_visits_with_non_null(spark, location, "place_id")
        .select("place_id")
        .distinct()
    )
    return places.join(
        join_lookup(labelled_places, communities, "label"), "place_id", "left"
    ).select(
        "place_id",
        F.coalesce("community_id", "place_id").alias("community_id"),
        F.coalesce("size", F.lit(1)).alias("community_size"),
        coalesce_zero("degree").alias("guest_count"),
        (F.col("inside") / F.col("degree")).alias("local_guest_share"),
    )
