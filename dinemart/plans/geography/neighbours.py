"""Local demand analysis: nearby users who share a favourite cuisine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.operators.overlaps import sum_overlap_weights
from dinemart.operators.proximity import (
    SMALL_CELL_THRESHOLD,
    Neighbourhoods,
    find_neighbourhoods,
)
from dinemart.plans.views import read_home_locations, read_value_sets
from dinemart.schemas import USER_CUISINES
from dinemart.session import materialise

RADIUS_KM = 1.0

# Users with the same home location and favourite cuisines have identical counts, so they are grouped.
_PROFILE_KEY = ("latitude", "longitude", "favourites")


def nearby_cuisine_fans(
    spark: SparkSession,
    location: str,
    radius_km: float = RADIUS_KM,
    small_cell: int = SMALL_CELL_THRESHOLD,
) -> DataFrame:
    """Count neighbours within ``radius_km`` of each user with a known home, and those sharing a favourite cuisine."""
    residents = materialise(
        read_home_locations(spark, location)
        .join(
            read_value_sets(spark, location, USER_CUISINES, "favourites"),
            "user_id",
            "left",
        )
        .withColumn("favourites", F.coalesce("favourites", F.array()))
    )
    neighbourhoods = find_neighbourhoods(
        residents.groupBy(*_PROFILE_KEY).agg(F.count("*").alias("weight")),
        radius_km,
        small_cell,
    )
    partial_counts = _pairwise_counts(neighbourhoods).unionByName(
        _grouped_counts(neighbourhoods)
    )
    counts = partial_counts.groupBy(*_PROFILE_KEY).agg(
        F.sum("everyone").alias("everyone"), F.sum("fans").alias("fans")
    )
    # Subtract 1 to exclude each user's self-match.
    return join_lookup(residents, counts, _PROFILE_KEY).select(
        "user_id",
        (F.col("everyone") - 1).alias("neighbour_count"),
        F.when(F.size("favourites") > 0, F.col("fans") - 1)
        .otherwise(0)
        .alias("like_minded_count"),
    )


def _pairwise_counts(neighbourhoods: Neighbourhoods) -> DataFrame:
    weight = F.col("b.weight")
    overlap_weight = F.when(F.arrays_overlap("a.favourites", "b.favourites"), weight)
    return neighbourhoods.pairs.select(
        *(f"a.{name}" for name in _PROFILE_KEY),
        weight.alias("everyone"),
        overlap_weight.alias("fans"),
    )


def _grouped_counts(neighbourhoods: Neighbourhoods) -> DataFrame:
    query_points, members = (
        df.select("crowd", "point.*").withColumn("values", F.col("favourites"))
        for df in (neighbourhoods.crowds, neighbourhoods.members)
    )
    overlap_counts = join_lookup(
        query_points, sum_overlap_weights(query_points, members), ["crowd", "values"]
    )
    return overlap_counts.select(
        *_PROFILE_KEY, "everyone", F.col("overlapping").alias("fans")
    )
