"""Visit sessionisation and place-to-place transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount, sum_money, round_to_cents
from dinemart.functions.times import SECONDS_PER_HOUR, whole_seconds
from dinemart.operators.joins import join_lookup
from dinemart.operators.sequences import with_previous
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import checkpoint

SESSION_GAP_HOURS = 3


def visit_outings(spark: SparkSession, location: str) -> DataFrame:
    """Group each guest's visits into sessions (outings), split on gaps over three hours but not at midnight.

    Visits in the same clock hour always share a session. They are pre-aggregated, so each guest's
    window partition holds at most one row per hour, regardless of the number of visits.
    """
    hour = F.floor(whole_seconds("visit_time") / SECONDS_PER_HOUR).alias("hour")
    hourly_visits = (
        read_visits_with_non_null(spark, location, "user_id", "place_id", "visit_time")
        .groupBy("user_id", hour)
        .agg(
            F.min("visit_time").alias("started_at"),
            F.max("visit_time").alias("ended_at"),
            _collect_sorted("visit_time", "place_id").alias("route"),
            sum_money(valid_sales_amount()).alias("sales"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("hour")
    gap = F.col("started_at") - F.lag("ended_at").over(user_window)
    is_same_session = gap <= F.make_dt_interval(hours=F.lit(SESSION_GAP_HOURS))
    sessionised = hourly_visits.withColumn(
        "opens", F.when(is_same_session, 0).otherwise(1)
    ).withColumn("outing_no", F.sum("opens").over(user_window).cast("int"))
    return sessionised.groupBy("user_id", "outing_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum(F.size("route")).alias("stop_count"),
        F.flatten(_collect_sorted("hour", "route")).alias("route"),
        round_to_cents(sum_money("sales")).alias("total_sales"),
    )


def aggregate_place_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Compute the count and average time gap of direct same-day transitions between different places."""
    columns = ("user_id", "visit_date", "visit_time", "place_id")
    visits = (
        read_visits_with_non_null(spark, location, *columns).select(*columns).distinct()
    )
    minute = F.floor(whole_seconds("visit_time") / 60)
    lagged = with_previous(
        visits, ["user_id", "visit_date"], ["visit_time", "place_id"], minute
    )
    gap_seconds = whole_seconds("visit_time") - whole_seconds("previous.visit_time")
    return (
        lagged.filter(F.col("previous.place_id") != F.col("place_id"))
        .groupBy(
            F.col("previous.place_id").alias("from_place_id"),
            F.col("place_id").alias("to_place_id"),
        )
        .agg(
            F.count("*").alias("move_count"),
            (F.avg(gap_seconds) / SECONDS_PER_HOUR).alias("avg_gap_hours"),
        )
    )


def with_transition_share(transitions: DataFrame) -> DataFrame:
    """Add each row's share of its origin's outgoing transitions to the output of ``aggregate_place_transitions``."""
    totals = transitions.groupBy("from_place_id").agg(
        F.sum("move_count").alias("moves_out")
    )
    share = F.col("move_count") / F.col("moves_out")
    return join_lookup(transitions, totals, "from_place_id").select(
        *transitions.columns, share.alias("move_share")
    )


def next_place_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Return same-day transitions between places, with their counts, average gaps and shares."""
    return with_transition_share(
        checkpoint(aggregate_place_transitions(spark, location))
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    """Collect a group's ``value_col`` into an array sorted by ``order_col``, breaking ties by value."""
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]
