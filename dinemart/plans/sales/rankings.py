"""Place rankings, per cuisine and overall.

Visits are aggregated per place before the join with cuisines, so the join gets one row per place
regardless of visit volume. A place's sales count in full towards each of its cuisines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    sum_money,
    round_to_cents,
    total_sales,
    valid_rating,
)
from dinemart.functions.times import month_start
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import top_per_group, with_rank, with_running_totals
from dinemart.plans.views import (
    join_place_cuisines,
    read_known_rows,
    read_visits_with_non_null,
)
from dinemart.schemas import PLACE_CUISINES
from dinemart.session import checkpoint
from dinemart.sources.outputs import write_report

TOP_PLACES = 3
MIN_RATINGS = 10


def sales_rank_order() -> list[Column]:
    """Return the sort order for all sales rankings: sales descending, nulls last, ties broken by lowest id."""
    return [F.desc_nulls_last("total_sales"), F.asc("place_id")]


def aggregate_place_sales(visits: DataFrame) -> DataFrame:
    """Aggregate the number of ``visits`` and unrounded ``sales`` per place."""
    return visits.groupBy("place_id").agg(
        F.count("*").alias("visits"), sum_money(valid_sales_amount()).alias("sales")
    )


def join_sales_to_cuisines(place_sales: DataFrame, location: str) -> DataFrame:
    """Join ``aggregate_place_sales`` output to cuisines. Duplicate place-cuisine rows multiply the totals."""
    cuisine_counts = (
        read_known_rows(place_sales.sparkSession, location, PLACE_CUISINES)
        .groupBy("place_id", "cuisine")
        .count()
    )
    return cuisine_counts.join(place_sales, "place_id").select(
        "cuisine",
        "place_id",
        (F.col("visits") * F.col("count")).alias("visit_count"),
        round_to_cents(F.col("sales") * F.col("count")).alias("total_sales"),
    )


def build_leaderboard(totals: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` places per cuisine from ``join_sales_to_cuisines`` output, with their ``sales_rank``."""
    ranked = top_per_group(totals, ["cuisine"], sales_rank_order(), top_n, "sales_rank")
    return ranked.select("cuisine", "sales_rank", "place_id", "total_sales")


def build_leaderboard_from_storage(
    spark: SparkSession, location: str, top_n: int
) -> DataFrame:
    """Build the leaderboard from all stored visits."""
    return build_leaderboard(
        join_sales_to_cuisines(
            aggregate_place_sales(
                read_visits_with_non_null(spark, location, "place_id")
            ),
            location,
        ),
        top_n,
    )


def select_top_places(leaderboard: DataFrame) -> DataFrame:
    """Select the top three places per cuisine from a leaderboard."""
    return leaderboard.filter(F.col("sales_rank") <= TOP_PLACES).drop("sales_rank")


def select_nth_place(leaderboard: DataFrame, n: int) -> DataFrame:
    """Select the n-th place per cuisine from a leaderboard, omitting cuisines with fewer than ``n`` places."""
    if n < 1:
        raise ValueError(f"positions count from 1, got {n}")
    return leaderboard.filter(F.col("sales_rank") == n).drop("sales_rank")


def top_places_per_cuisine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the three places with the highest total sales in each cuisine to a new Parquet folder."""
    return write_report(
        select_top_places(build_leaderboard_from_storage(spark, location, TOP_PLACES)),
        output,
    )


def nth_place_per_cuisine(
    spark: SparkSession, location: str, n: int = 3, output: str | None = None
) -> DataFrame:
    """Write the place ranked n-th by total sales in each cuisine to a new Parquet folder."""
    return write_report(
        select_nth_place(build_leaderboard_from_storage(spark, location, n), n), output
    )


def cuisine_place_sales(spark: SparkSession, location: str) -> DataFrame:
    """Compute each visited place's total sales, rank and gap to the leader in each of its cuisines."""
    totals = checkpoint(
        join_sales_to_cuisines(
            aggregate_place_sales(
                read_visits_with_non_null(spark, location, "place_id")
            ),
            location,
        )
    )
    leader_sales = totals.groupBy("cuisine").agg(
        F.max("total_sales").alias("leader_sales")
    )
    ranked = with_rank(totals, ["cuisine"], sales_rank_order(), "sales_rank")
    gap_to_leader = round_to_cents(F.col("leader_sales") - F.col("total_sales"))
    return join_lookup(ranked, leader_sales, "cuisine").select(
        *ranked.columns, gap_to_leader.alias("behind_leader")
    )


def monthly_top_places(spark: SparkSession, location: str) -> DataFrame:
    """Return each cuisine's monthly top three places with their prior-month rank, even if outside the top three."""
    monthly_sales = (
        read_visits_with_non_null(spark, location, "place_id", "visit_date")
        .groupBy("place_id", month_start())
        .agg(total_sales().alias("total_sales"))
    )
    group_cols = ["cuisine", "month_start"]
    ranked = with_rank(
        checkpoint(join_place_cuisines(monthly_sales, location)),
        group_cols,
        sales_rank_order(),
        "sales_rank",
    )
    previous_ranks = ranked.select(
        "cuisine",
        F.add_months("month_start", 1).alias("month_start"),
        "place_id",
        F.col("sales_rank").alias("previous_rank"),
    )
    top_places = ranked.filter(F.col("sales_rank") <= TOP_PLACES)
    return top_places.join(previous_ranks, [*group_cols, "place_id"], "left").select(
        *group_cols,
        F.col("sales_rank").cast("int"),
        "place_id",
        "total_sales",
        "previous_rank",
    )


def top_rated_places_per_cuisine(
    spark: SparkSession, location: str, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each cuisine's three highest-rated places among those with at least ``min_ratings`` valid ratings."""
    avg_ratings = {
        f"avg_{name}": F.avg(valid_rating(f"{name}_rating"))
        for name in ("rest", "food", "service")
    }
    place_ratings = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("place_id")
        .agg(
            F.count(valid_rating("rest_rating")).alias("rating_count"),
            *(expr.alias(name) for name, expr in avg_ratings.items()),
        )
        .filter(F.col("rating_count") >= min_ratings)
    )
    sort_order = [F.desc("avg_rest"), F.desc("rating_count"), F.asc("place_id")]
    ranked = top_per_group(
        join_place_cuisines(place_ratings, location),
        ["cuisine"],
        sort_order,
        TOP_PLACES,
        "rating_rank",
    )
    return ranked.select("cuisine", "rating_rank", *place_ratings.columns)


def place_sales_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Rank all places with positive sales and compute the cumulative share of sales at each rank."""
    place_sales = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("place_id")
        .agg(total_sales().alias("total_sales"))
        .filter(F.col("total_sales") > 0)
    )
    # Sum whole cents to avoid floating-point error, so the cumulative share ends at exactly 1.
    weights = {"sales_rank": F.lit(1), "cents": F.round(F.col("total_sales") * 100)}
    return with_running_totals(place_sales, [], sales_rank_order(), weights).select(
        "place_id",
        "total_sales",
        "sales_rank",
        (F.col("cents") / 100).alias("running_sales"),
        (F.col("cents") / F.col("cents_overall")).alias("running_share"),
    )
