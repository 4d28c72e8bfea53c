"""Data quality reports on double counting and coverage gaps in the cuisine rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
    total_sales,
)
from dinemart.functions.text import is_known
from dinemart.functions.times import month_start
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import top_per_group
from dinemart.plans.maintenance.repair import deduplicate_stored_visits
from dinemart.plans.sales.rankings import (
    TOP_PLACES,
    sales_rank_order,
    build_leaderboard_from_storage,
)
from dinemart.plans.views import join_place_cuisines, read_visits_with_non_null
from dinemart.schemas import PLACE_CUISINES
from dinemart.sources.tables import read_table

_RANK_KEY = ["cuisine", "sales_rank"]


def deduplicated_top_places(spark: SparkSession, location: str) -> DataFrame:
    """Compare each cuisine's top three places after deduplication with the published top three.

    The published ranking double-counts visits stored by two loads, and doubles the total of a place
    with a duplicate cuisine row. This ranking counts the visits that a repair would keep, once per distinct
    cuisine. ``is_displaced`` is true when the published ranking has a different place at that rank.
    """
    visits = deduplicate_stored_visits(read_visits_with_non_null(spark, location))
    place_sales = visits.groupBy("place_id").agg(total_sales().alias("total_sales"))
    ranked = top_per_group(
        join_place_cuisines(place_sales, location),
        ["cuisine"],
        sales_rank_order(),
        TOP_PLACES,
        "sales_rank",
    )
    published = build_leaderboard_from_storage(spark, location, TOP_PLACES)
    comparison = ranked.join(
        published.toDF(*_RANK_KEY, "published_place_id", "published_sales"), _RANK_KEY
    )
    return comparison.withColumn(
        "is_displaced", F.col("place_id") != F.col("published_place_id")
    )


def ranking_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate monthly visits and sales by their coverage status in the cuisine rankings.

    ``coverage`` is ``no_place`` if the visit has a null place id, ``unlisted_place`` if the place has no
    cuisine row, ``unknown_cuisine`` if none of its rows has a known cuisine, and otherwise ``ranked``. Every
    visit is counted exactly once; those without a date are grouped under a null month.
    """
    monthly_totals = (
        read_visits_with_non_null(spark, location)
        .groupBy("place_id", month_start())
        .agg(
            F.count("*").alias("visits"), sum_money(valid_sales_amount()).alias("sales")
        )
    )
    cuisine_counts = (
        read_table(spark, location, PLACE_CUISINES)
        .groupBy("place_id")
        .agg(F.count_if(is_known("cuisine")).alias("cuisines"))
    )
    coverage = (
        F.when(F.col("place_id").isNull(), "no_place")
        .when(F.col("cuisines").isNull(), "unlisted_place")
        .when(F.col("cuisines") == 0, "unknown_cuisine")
        .otherwise("ranked")
    )
    return (
        join_lookup(monthly_totals, cuisine_counts, "place_id", "left")
        .groupBy("month_start", coverage.alias("coverage"))
        .agg(
            F.sum("visits").alias("visit_count"),
            coalesce_zero(round_to_cents(sum_money("sales"))).alias("total_sales"),
        )
        .withColumn(
            "visit_share",
            F.col("visit_count")
            / F.sum("visit_count").over(Window.partitionBy("month_start")),
        )
    )
