"""Restatements of published rankings caused by late-arriving visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    sum_money,
    round_to_cents,
    total_sales,
)
from dinemart.functions.times import month_start
from dinemart.operators.ranking import top_per_group
from dinemart.plans.sales.rankings import TOP_PLACES, sales_rank_order
from dinemart.plans.views import join_place_cuisines, read_visits_with_non_null
from dinemart.session import checkpoint

_RANK_KEY = ("cuisine", "month_start", "sales_rank")


def monthly_ranking_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Compare each cuisine's monthly top three as of now with the top three as of month-end close.

    The closing ranking includes only visits inserted by the end of the month. A rank is flagged
    ``is_restated`` if its place has changed since the close, or if it had no place at the close.
    """
    is_on_time = F.col("inserted_at").cast("date") <= F.last_day("visit_date")
    monthly_sales = (
        read_visits_with_non_null(spark, location, "place_id", "visit_date")
        .groupBy("place_id", month_start())
        .agg(
            total_sales().alias("total_sales"),
            round_to_cents(sum_money(F.when(is_on_time, valid_sales_amount()))).alias(
                "closing_sales"
            ),
            F.bool_or(is_on_time).alias("was_ranked"),
        )
    )
    current_sales = checkpoint(join_place_cuisines(monthly_sales, location))
    closing_sales = current_sales.filter("was_ranked").withColumn(
        "total_sales", F.col("closing_sales")
    )
    closing_ranks = _rank_monthly_top_places(closing_sales).toDF(
        *_RANK_KEY, "closing_place_id", "closing_sales"
    )
    is_restated = ~F.col("place_id").eqNullSafe(F.col("closing_place_id"))
    return (
        _rank_monthly_top_places(current_sales)
        .join(closing_ranks, list(_RANK_KEY), "left")
        .withColumn("is_restated", is_restated)
    )


def _rank_monthly_top_places(monthly_sales: DataFrame) -> DataFrame:
    ranked = top_per_group(
        monthly_sales,
        ["cuisine", "month_start"],
        sales_rank_order(),
        TOP_PLACES,
        "sales_rank",
    )
    return ranked.select(*_RANK_KEY, "place_id", "total_sales")
