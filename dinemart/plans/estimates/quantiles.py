"""Quantiles of bill amounts and of gaps between visits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount
from dinemart.functions.times import SECONDS_PER_HOUR, month_start, whole_seconds
from dinemart.operators.joins import union_all
from dinemart.operators.sequences import with_previous
from dinemart.plans.views import (
    join_place_cuisines,
    pool_by_cuisine_set,
    read_visits_with_non_null,
)

# KLL sketch size. Estimates are actual input values, with a rank error typically within 0.1%.
_SKETCH_SIZE = 4000


def approx_spend_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the p50, p90 and p99 bill amounts per cuisine and month."""
    cuisine_set_sketches = (
        pool_by_cuisine_set(
            read_visits_with_non_null(spark, location, "visit_date").filter(
                valid_sales_amount().isNotNull()
            ),
            location,
        )
        .groupBy("place_id", month_start())
        .agg(
            F.count("*").alias("bills"),
            F.kll_sketch_agg_double("sales_amount", _SKETCH_SIZE).alias("sketch"),
        )
    )
    cuisine_sketches = (
        join_place_cuisines(cuisine_set_sketches, location)
        .groupBy("cuisine", "month_start")
        .agg(
            F.sum("bills").alias("bill_count"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{p}_amount": F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100))
        for p in (50, 90, 99)
    }
    return cuisine_sketches.withColumns(quantiles).drop("sketch")


def approx_gap_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute the daily p10, p50 and p90 gaps, in hours, between a guest's consecutive visits.

    Gaps are whole seconds within a day, so their histogram has a bounded size and gives exact quantiles.
    """
    second = F.col("second")
    visits_per_second = (
        read_visits_with_non_null(
            spark, location, "user_id", "visit_date", "visit_time"
        )
        .groupBy("user_id", "visit_date", whole_seconds("visit_time").alias("second"))
        .count()
    )
    lagged = with_previous(
        visits_per_second,
        ["user_id", "visit_date"],
        ["second"],
        F.floor(second / SECONDS_PER_HOUR),
    )
    # Each additional visit in the same second adds a gap of 0, so only their count is needed.
    gaps = [
        lagged.select(
            "visit_date",
            (second - F.col("previous.second")).alias("gap"),
            F.lit(1).alias("copies"),
        ),
        visits_per_second.select(
            "visit_date", F.lit(0).alias("gap"), (F.col("count") - 1).alias("copies")
        ),
    ]
    histogram = (
        union_all(gaps)
        .filter(F.col("gap").isNotNull() & (F.col("copies") > 0))
        .groupBy("visit_date", "gap")
        .agg(F.sum("copies").alias("copies"))
    )
    day_window = Window.partitionBy("visit_date")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("copies").over(day_window.orderBy("gap")),
            "gap_count": F.sum("copies").over(day_window),
        }
    )

    def percentile(percent: int) -> Column:
        candidate_gap = F.when(
            100 * F.col("up_to") >= percent * F.col("gap_count"), F.col("gap")
        )
        return (F.min(candidate_gap) / SECONDS_PER_HOUR).alias(f"p{percent}_hours")

    return cumulative.groupBy("visit_date", "gap_count").agg(
        *(percentile(percent) for percent in (10, 50, 90))
    )
