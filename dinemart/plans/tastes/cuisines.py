"""Favourite cuisine reports: visit match rates, supply and demand, suggestions and frequent itemsets."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import total_sales, valid_rating
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import top_per_group, with_rank
from dinemart.operators.suggestions import top_unvisited_places
from dinemart.plans.sales.rankings import sales_rank_order
from dinemart.plans.views import (
    join_place_cuisines,
    read_user_place_pairs,
    read_known_rows,
    read_known_values,
    read_value_sets,
    read_visits_with_non_null,
)
from dinemart.schemas import PLACE_CUISINES, USER_CUISINES
from dinemart.session import checkpoint

NUM_SUGGESTIONS = 3

# An itemset is frequent if at least 5 users, and at least 1 in 200 users, like all of its cuisines.
MIN_SET_USERS = 5
MIN_SUPPORT_DIVISOR = 200


def with_taste_match(pairs: DataFrame, location: str) -> DataFrame:
    """Add ``is_match``: whether the place serves one of the user's favourites; null if either has no known cuisine."""
    spark = pairs.sparkSession
    with_favorites = join_lookup(
        pairs,
        read_value_sets(spark, location, USER_CUISINES, "liked"),
        "user_id",
        "left",
    )
    joined = join_lookup(
        with_favorites,
        read_value_sets(spark, location, PLACE_CUISINES, "served"),
        "place_id",
        "left",
    )
    return joined.select(
        *pairs.columns, F.arrays_overlap("liked", "served").alias("is_match")
    )


def favorite_cuisine_match(spark: SparkSession, location: str) -> DataFrame:
    """Compute each user's favourite-cuisine match rate and average ratings for matching and other visits."""
    rating = valid_rating("rest_rating")
    is_match = F.col("is_match")
    pair_stats = (
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .groupBy("user_id", "place_id")
        .agg(
            F.count("*").alias("visits"),
            F.sum(rating).alias("points"),
            F.count(rating).alias("ratings"),
        )
    )

    def avg_rating_if(condition: Column) -> Column:
        return F.try_divide(
            F.sum(F.when(condition, F.col("points"))),
            F.sum(F.when(condition, F.col("ratings"))),
        )

    match_count = F.sum(F.when(is_match, F.col("visits")).otherwise(0))
    return (
        with_taste_match(pair_stats, location)
        .filter(is_match.isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("visits").alias("visit_count"),
            match_count.alias("match_count"),
            (match_count / F.sum("visits")).alias("match_share"),
            avg_rating_if(is_match).alias("avg_rating_match"),
            avg_rating_if(~is_match).alias("avg_rating_other"),
        )
    )


def cuisine_supply_demand(spark: SparkSession, location: str) -> DataFrame:
    """Count each cuisine's fans, the places that serve it, and the fans who visited one of those places."""
    favorite_cuisines = read_known_rows(spark, location, USER_CUISINES).withColumn(
        "likes", F.lit(True)
    )
    visited_cuisines = join_place_cuisines(
        read_user_place_pairs(spark, location), location
    ).select("user_id", "cuisine", F.lit(True).alias("has_eaten"))
    demand = (
        union_all([favorite_cuisines, visited_cuisines])
        .groupBy("user_id", "cuisine")
        .agg(F.max("likes").alias("likes"), F.max("has_eaten").alias("has_eaten"))
        .filter("likes")
    )
    fan_count = F.count("user_id")
    place_count = F.count("place_id")
    return (
        union_all([demand, read_known_values(spark, location, PLACE_CUISINES)])
        .groupBy("cuisine")
        .agg(
            fan_count.alias("fan_count"),
            place_count.alias("place_count"),
            F.count("has_eaten").alias("served_fan_count"),
            F.try_divide(fan_count, place_count).alias("fans_per_place"),
        )
    )


def untried_top_places(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's three best-selling unvisited places across their favourite cuisines."""
    place_sales = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("place_id")
        .agg(total_sales().alias("total_sales"))
        .dropna()
    )
    cuisine_rankings = with_rank(
        checkpoint(join_place_cuisines(place_sales, location)),
        ["cuisine"],
        sales_rank_order(),
        "position",
    )
    favorite_cuisines = read_known_values(spark, location, USER_CUISINES)
    unvisited = top_unvisited_places(
        favorite_cuisines,
        cuisine_rankings,
        read_user_place_pairs(spark, location),
        "cuisine",
        NUM_SUGGESTIONS,
    )
    candidates = unvisited.select("user_id", "place_id", "total_sales").distinct()
    ranked = top_per_group(
        candidates, ["user_id"], sales_rank_order(), NUM_SUGGESTIONS, "suggestion_rank"
    )
    return ranked.select("user_id", "suggestion_rank", "place_id", "total_sales")


def favorite_cuisine_itemsets(spark: SparkSession, location: str) -> DataFrame:
    """Mine frequent itemsets of any size from users' favourite cuisines with FP-Growth."""
    baskets = checkpoint(
        read_value_sets(spark, location, USER_CUISINES, "cuisines").select("cuisines")
    )
    num_users = baskets.count()
    min_count = max(MIN_SET_USERS, math.ceil(num_users / MIN_SUPPORT_DIVISOR))
    # FPGrowth uses ceil(min_support * num_users); subtract 0.5 so floating-point error cannot raise the threshold.
    min_support = (min_count - 0.5) / max(num_users, min_count)
    num_partitions = spark.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(
            itemsCol="cuisines", minSupport=min_support, numPartitions=num_partitions
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.col("freq") >= min_count).select(
        F.sort_array("items").alias("cuisines"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("user_count"),
        (F.col("freq") / num_users).alias("user_share"),
    )
