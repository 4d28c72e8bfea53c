"""Reports on how well places' payment methods and parking match their guests' needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero
from dinemart.functions.text import is_known, single_distinct_value
from dinemart.operators.joins import join_lookup
from dinemart.plans.views import (
    read_user_place_pairs,
    read_known_values,
    read_value_sets,
    read_visits_with_non_null,
)
from dinemart.schemas import (
    PLACE_PARKING,
    PLACE_PAYMENT_METHODS,
    USER_PAYMENT_METHODS,
    USER_PROFILES,
)
from dinemart.session import checkpoint
from dinemart.sources.tables import read_table


def payment_mismatch_by_place(spark: SparkSession, location: str) -> DataFrame:
    """Count each place's guests with no accepted payment method, and find the most common method among them."""
    user_methods = read_value_sets(spark, location, USER_PAYMENT_METHODS, "held")
    place_methods = read_value_sets(spark, location, PLACE_PAYMENT_METHODS, "accepted")
    guests = join_lookup(
        join_lookup(read_user_place_pairs(spark, location), user_methods, "user_id"),
        place_methods,
        "place_id",
    )

    # Every guest gets a null-method row for the place totals; mismatched guests also get one row per method they hold.
    method = F.col("method")
    is_mismatched = ~F.arrays_overlap("held", "accepted")
    mismatched_methods = F.when(is_mismatched, F.col("held")).otherwise(F.array())
    method_counts = (
        guests.withColumn(
            "method", F.explode(F.array_append(mismatched_methods, F.lit(None)))
        )
        .groupBy("place_id", "method")
        .agg(
            F.count("*").alias("guests"), F.count_if(is_mismatched).alias("mismatched")
        )
    )
    top_method = F.min(
        F.when(method.isNotNull(), F.struct((-F.col("guests")).alias("fewest"), method))
    )
    return method_counts.groupBy("place_id").agg(
        F.max("guests").alias("guest_count"),
        F.max("mismatched").alias("mismatch_count"),
        top_method["method"].alias("best_method"),
        coalesce_zero(-top_method["fewest"]).alias("best_method_guests"),
    )


def parking_by_transport(spark: SparkSession, location: str) -> DataFrame:
    """Count visits by guest transport mode and place parking type, with the lift of each combination."""
    user_transport = (
        read_table(spark, location, USER_PROFILES)
        .filter(is_known("transport"))
        .groupBy("user_id")
        .agg(single_distinct_value(F.col("transport")).alias("transport"))
        .dropna()
    )
    pair_counts = (
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .groupBy("user_id", "place_id")
        .count()
    )
    visits_by_transport = (
        join_lookup(pair_counts, user_transport, "user_id")
        .groupBy("place_id", "transport")
        .agg(F.sum("count").alias("visits"))
    )
    crosstab = checkpoint(
        join_lookup(
            visits_by_transport,
            read_known_values(spark, location, PLACE_PARKING),
            "place_id",
        )
        .groupBy("transport", "parking_type")
        .agg(F.sum("visits").alias("visit_count"))
    )
    visit_count = F.col("visit_count")
    transport_share = visit_count / F.sum(visit_count).over(
        Window.partitionBy("transport")
    )
    parking_share = F.sum(visit_count).over(Window.partitionBy("parking_type")) / F.col(
        "all_visits"
    )
    return crosstab.withColumn(
        "all_visits", crosstab.agg(F.sum(visit_count)).scalar()
    ).select(
        *crosstab.columns,
        transport_share.alias("transport_share"),
        (transport_share / parking_share).alias("lift"),
    )
