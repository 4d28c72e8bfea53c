"""Audience size, audience overlap and most visited places by cuisine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.operators.pairs import pairs_within
from dinemart.plans.views import (
    join_place_cuisines,
    pool_by_cuisine_set,
    read_visits_with_non_null,
)
from dinemart.session import checkpoint

TRAILING_DAYS = 28
BUSY_PERCENT = 1

# HyperLogLog with 2 ** 14 registers: 8 KB per sketch and a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_cuisine_guests(spark: SparkSession, location: str) -> DataFrame:
    """Return daily visit counts and approximate distinct guests over the trailing 28 days, per cuisine.

    Guests are aggregated into daily sketches, which are then merged over the trailing window.
    """
    daily = _build_audience_sketches(
        read_visits_with_non_null(spark, location, "user_id", "visit_date"),
        location,
        "visit_date",
    )
    window = (
        Window.partitionBy("cuisine")
        .orderBy(F.unix_date("visit_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    approx_guests = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
    return daily.select(
        "cuisine", "visit_date", "visit_count", approx_guests.alias("guests_28d")
    )


def approx_cuisine_audience_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the size of the audience union and intersection for every pair of cuisines.

    The result has one row per pair. Pairs are built from one sketch per cuisine, so the cost of
    pairing does not grow with the number of guests.
    """
    audiences = _build_audience_sketches(
        read_visits_with_non_null(spark, location, "user_id"), location
    ).drop("visit_count")
    audiences = checkpoint(
        audiences.withColumns(
            {"guests": F.hll_sketch_estimate("sketch"), "everyone": F.lit(True)}
        )
    )
    union_size = F.hll_sketch_estimate(F.hll_union("a.sketch", "b.sketch"))
    pairs = pairs_within(audiences, ["everyone"], "cuisine", tile_side=32).withColumn(
        "either_guests", union_size
    )
    intersection_size = F.col("a.guests") + F.col("b.guests") - F.col("either_guests")
    return pairs.select(
        F.col("a.cuisine").alias("cuisine_a"),
        F.col("b.cuisine").alias("cuisine_b"),
        "either_guests",
        F.greatest(
            F.least(intersection_size, "a.guests", "b.guests", "either_guests"),
            F.lit(0),
        ).alias("shared_guests"),
    )


def approx_busiest_places(spark: SparkSession, location: str) -> DataFrame:
    """Return the places that account for at least 1% of their cuisine's visits.

    No sketch is needed: counts are partially aggregated before the shuffle, so exact counts cost no more.
    """
    place_counts = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("place_id")
        .agg(F.count("*").alias("visit_estimate"))
    )
    place_cuisine_counts = join_place_cuisines(place_counts, location)
    cuisine_totals = place_cuisine_counts.groupBy("cuisine").agg(
        F.sum("visit_estimate").alias("cuisine_visits")
    )
    return (
        join_lookup(place_cuisine_counts, cuisine_totals, "cuisine")
        .filter(100 * F.col("visit_estimate") >= BUSY_PERCENT * F.col("cuisine_visits"))
        .select("cuisine", "place_id", "cuisine_visits", "visit_estimate")
    )


def _build_audience_sketches(
    visits: DataFrame, location: str, *period_cols: str
) -> DataFrame:
    """Aggregate ``visit_count`` and an HLL ``sketch`` of user IDs by cuisine and ``period_cols``."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    cuisine_set_sketches = (
        pool_by_cuisine_set(visits, location)
        .groupBy("place_id", *period_cols)
        .agg(F.count("*").alias("visit_count"), sketch.alias("sketch"))
    )
    return (
        join_place_cuisines(cuisine_set_sketches, location)
        .groupBy("cuisine", *period_cols)
        .agg(
            F.sum("visit_count").alias("visit_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
