"""Detect sales amounts that are likely data entry errors and would distort the sales rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount
from dinemart.operators.joins import join_lookup
from dinemart.operators.quantiles import exact_median
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import materialise

MIN_BILLS = 20
MAX_DEVIATIONS = 10


def sales_amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return bills more than ten median absolute deviations (MAD) from their place's median.

    Amounts are converted to whole cents so that the comparison is exact. Per-place statistics are attached
    with shuffle hash joins, so bills are sorted only to compute the medians, in tasks of bounded size.
    """
    cents = F.col("cents")
    bills = (
        read_visits_with_non_null(spark, location, "place_id")
        .filter(valid_sales_amount().isNotNull())
        .withColumn("cents", F.round(F.col("sales_amount") * 100))
    )
    medians = materialise(
        exact_median(bills, ["place_id"], "cents")
        .filter(F.col("value_count") >= MIN_BILLS)
        .select("place_id", F.col("median").alias("usual"))
    )
    deviation = F.abs(cents - F.col("usual"))
    deviations = join_lookup(
        bills, medians.hint("shuffle_hash"), "place_id"
    ).withColumn("deviation", deviation)
    place_stats = (
        exact_median(deviations, ["place_id"], "deviation")
        .filter(F.col("median") > 0)
        .join(medians, "place_id")
    )
    return (
        join_lookup(bills, place_stats.hint("shuffle_hash"), "place_id")
        .filter(deviation > MAX_DEVIATIONS * F.col("median"))
        .select(
            "place_id",
            "user_id",
            "visit_date",
            "sales_amount",
            (F.col("usual") / 100).alias("place_median"),
            (F.col("median") / 100).alias("place_mad"),
        )
    )
