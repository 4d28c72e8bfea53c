"""Spending by area of residence, and the catchment area of each place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.geo import distance_km
from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
)
from dinemart.operators.joins import join_lookup
from dinemart.operators.quantiles import exact_median
from dinemart.plans.views import (
    read_user_place_pairs,
    read_home_locations,
    read_visits_with_non_null,
)
from dinemart.session import materialise

CELLS_PER_DEGREE = 10
MIN_CATCHMENT_GUESTS = 5


def home_grid_sales(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate residents, and their visits and spending at any place, by 0.1-degree home grid cell."""
    guest_totals = (
        read_visits_with_non_null(spark, location, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("visits"), sum_money(valid_sales_amount()).alias("sales")
        )
    )
    cell_cols = [
        F.floor(F.col(coordinate) * CELLS_PER_DEGREE).cast("int").alias(name)
        for name, coordinate in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    ]
    return (
        read_home_locations(spark, location)
        .join(guest_totals, "user_id", "left")
        .groupBy(*cell_cols)
        .agg(
            F.count("*").alias("resident_count"),
            F.count("visits").alias("guest_count"),
            coalesce_zero(F.sum("visits")).alias("visit_count"),
            coalesce_zero(round_to_cents(sum_money("sales"))).alias("total_sales"),
        )
    )


def place_catchment(spark: SparkSession, location: str) -> DataFrame:
    """Compute the median home coordinates of each place's guests and their median distance from that point."""
    # A shuffle hash join holds only one lookup partition per task; a sort-merge join would sort the guests.
    home_locations = read_home_locations(spark, location).hint("shuffle_hash")
    guests = materialise(
        join_lookup(
            read_user_place_pairs(spark, location), home_locations, "user_id"
        ).drop("user_id")
    )
    coordinates = guests.unpivot(
        "place_id", ["latitude", "longitude"], "axis", "degrees"
    )
    centres = materialise(
        exact_median(coordinates, ["place_id", "axis"], "degrees")
        .filter(F.col("value_count") >= MIN_CATCHMENT_GUESTS)
        .groupBy("place_id")
        .agg(
            F.max(F.when(F.col("axis") == "latitude", F.col("median"))).alias(
                "centre_lat"
            ),
            F.max(F.when(F.col("axis") == "longitude", F.col("median"))).alias(
                "centre_lon"
            ),
        )
    )
    distance = distance_km(
        F.col("latitude"), F.col("longitude"), F.col("centre_lat"), F.col("centre_lon")
    )
    distances = join_lookup(
        guests, centres.hint("shuffle_hash"), "place_id"
    ).withColumn("km", distance)
    return centres.join(exact_median(distances, ["place_id"], "km"), "place_id").select(
        "place_id",
        F.col("value_count").alias("guest_count"),
        "centre_lat",
        "centre_lon",
        F.col("median").alias("median_km"),
    )
