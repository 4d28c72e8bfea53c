"""Sales aggregated by calendar period. Arrays and windows here hold at most one entry per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
)
from dinemart.functions.times import month_start
from dinemart.operators.joins import join_lookup, union_all
from dinemart.plans.views import read_value_sets, read_visits_with_non_null
from dinemart.schemas import PLACE_CUISINES, UNKNOWN
from dinemart.sources.layout import estimate_task_count

TRAILING_DAYS = (7, 28)


def cuisine_sales_allocated(spark: SparkSession, location: str) -> DataFrame:
    """Allocate monthly visits and sales to cuisines so that they sum to the overall totals.

    A place's totals are split evenly among its cuisines, or allocated to ``unknown`` if it has none.
    """
    monthly_totals = (
        read_visits_with_non_null(spark, location, "visit_date")
        .groupBy("place_id", month_start())
        .agg(
            F.count("*").alias("visits"),
            coalesce_zero(sum_money(valid_sales_amount())).alias("sales"),
        )
    )
    cuisines = F.coalesce("cuisines", F.array(F.lit(UNKNOWN)))
    allocations = join_lookup(
        monthly_totals,
        read_value_sets(spark, location, PLACE_CUISINES, "cuisines"),
        "place_id",
        "left",
    ).select(
        "month_start",
        F.explode(cuisines).alias("cuisine"),
        (F.col("visits") / F.size(cuisines)).alias("visits"),
        (F.col("sales") / F.size(cuisines)).alias("sales"),
    )
    return allocations.groupBy("month_start", "cuisine").agg(
        F.sum("visits").alias("allocated_visits"),
        F.sum("sales").alias("allocated_sales"),
    )


def sales_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up visits, distinct guests, active places and sales by day, month and year, with a grand total.

    A rollup with two distinct counts would expand every visit into twelve rows. Instead, each guest and
    place is aggregated to its set of visit dates, then counted once in every period containing any of them.
    """
    visits = read_visits_with_non_null(spark, location, "visit_date")

    def get_active_periods(key: str) -> DataFrame:
        active_days = (
            visits.dropna(subset=key)
            .groupBy(key)
            .agg(F.collect_set("visit_date").alias("days"))
        )
        return active_days.select(
            F.inline(_periods_containing(F.col("days"))), F.lit(True).alias(f"is_{key}")
        )

    daily_totals = visits.groupBy("visit_date").agg(
        F.count("*").alias("visits"), sum_money(valid_sales_amount()).alias("sales")
    )
    totals = daily_totals.select(
        F.inline(_periods_containing(F.array("visit_date"))), "visits", "sales"
    )
    grand_total = spark.range(1).select(F.lit("all").alias("period_kind"))
    return (
        union_all(
            [
                totals,
                get_active_periods("user_id"),
                get_active_periods("place_id"),
                grand_total,
            ]
        )
        .groupBy("period_kind", "period_start")
        .agg(
            coalesce_zero(F.sum("visits")).alias("visit_count"),
            F.count("is_user_id").alias("guest_count"),
            F.count("is_place_id").alias("place_count"),
            round_to_cents(sum_money("sales")).alias("total_sales"),
        )
    )


def place_rolling_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return each place's daily sales with trailing 7-day and 28-day totals, from its first visit to its last.

    Filling date gaps multiplies the rows after the last shuffle, so partitions are sized by the gap-filled row count.
    """
    visits = read_visits_with_non_null(spark, location, "place_id", "visit_date")
    date_spans = visits.groupBy("place_id").agg(
        (F.datediff(F.max("visit_date"), F.min("visit_date")) + 1).alias("days")
    )
    num_tasks = estimate_task_count(
        spark, date_spans.agg(coalesce_zero(F.sum("days"))).first()[0]
    )
    visit_date_window = Window.partitionBy("place_id").orderBy("visit_date")
    next_visit_date = F.lead("visit_date").over(visit_date_window)
    active_days = (
        visits.groupBy("place_id", "visit_date")
        .agg(
            F.count("*").alias("visits"),
            coalesce_zero(sum_money(valid_sales_amount())).alias("sales"),
        )
        .repartition(num_tasks, "place_id")
        .withColumn(
            "quiet_until", F.coalesce(F.date_sub(next_visit_date, 1), "visit_date")
        )
    )
    has_visits = F.col("sales_date") == F.col("visit_date")
    all_days = active_days.withColumn(
        "sales_date", F.explode(F.sequence("visit_date", "quiet_until"))
    ).select(
        "place_id",
        "sales_date",
        F.when(has_visits, F.col("visits")).otherwise(0).alias("visit_count"),
        F.when(has_visits, F.col("sales")).otherwise(0).alias("sales"),
    )
    sales_date_window = Window.partitionBy("place_id").orderBy("sales_date")
    return all_days.select(
        "place_id",
        "sales_date",
        "visit_count",
        round_to_cents(F.col("sales")).alias("day_sales"),
        *(
            round_to_cents(
                F.sum("sales").over(sales_date_window.rowsBetween(1 - days, 0))
            ).alias(f"sales_{days}d")
            for days in TRAILING_DAYS
        ),
    )


def _periods_containing(days: Column) -> Column:
    """Return an array of the distinct periods (``period_kind``, ``period_start``) that contain any of ``days``."""

    def build_periods(kind: str, start_dates: Column) -> Column:
        return F.transform(
            start_dates,
            lambda start: F.struct(
                F.lit(kind).alias("period_kind"), start.alias("period_start")
            ),
        )

    def get_start_dates(unit: str) -> Column:
        return F.array_distinct(F.transform(days, lambda day: F.trunc(day, unit)))

    return F.concat(
        build_periods("day", days),
        build_periods("month", get_start_dates("month")),
        build_periods("year", get_start_dates("year")),
        build_periods("all", F.array(F.lit(None).cast("date"))),
    )
