"""Guest retention and customer value reports.

Visits are first aggregated per guest into totals or a set of dates, whose size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
    total_sales,
)
from dinemart.functions.text import single_distinct_value
from dinemart.operators.quantiles import value_ranks
from dinemart.plans.views import read_visits_with_non_null
from dinemart.schemas import UNKNOWN, USER_PROFILES
from dinemart.session import checkpoint
from dinemart.sources.tables import read_table

SEGMENT_ATTRIBUTES = ("budget", "activity", "drink_level")
SCORE_BUCKETS = 5


def user_return_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Compute each guest's median and maximum gap between active days, and longest streak of consecutive days."""
    days, gaps = F.col("days"), F.col("gaps")
    guests = (
        read_visits_with_non_null(spark, location, "user_id", "visit_date")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("visit_date")).alias("days"))
    )
    gap_count = F.size(days) - 1
    date_diffs = F.zip_with(
        F.slice(days, 2, gap_count), F.slice(days, 1, gap_count), F.datediff
    )
    sorted_gaps = F.col("ordered_gaps")
    median_gap = (
        F.get(sorted_gaps, F.floor((gap_count - 1) / 2))
        + F.get(sorted_gaps, F.floor(gap_count / 2))
    ) / 2
    return (
        guests.withColumn("gaps", date_diffs)
        .withColumn("ordered_gaps", F.sort_array(gaps))
        .select(
            "user_id",
            F.size(days).cast("bigint").alias("active_days"),
            F.array_min(days).alias("first_date"),
            F.array_max(days).alias("last_date"),
            median_gap.alias("median_gap_days"),
            F.array_max(gaps).alias("max_gap_days"),
            _longest_streak(gaps).alias("longest_streak"),
        )
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute weekly retention for each first-visit-week cohort, up to the latest week in the data."""
    guests = (
        read_visits_with_non_null(spark, location, "user_id", "visit_date")
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("visit_date", "week")).alias("weeks"))
    )
    active_counts = checkpoint(
        guests.select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
        .groupBy("cohort_week", "week")
        .agg(F.count("*").alias("active_users"))
    )
    latest_week = active_counts.agg(F.max("week")).scalar()
    week_spine = (
        active_counts.filter(F.col("week") == F.col("cohort_week"))
        .select(
            "cohort_week",
            F.col("active_users").alias("cohort_size"),
            latest_week.alias("latest_week"),
        )
        .withColumn(
            "week",
            F.explode(
                F.sequence("cohort_week", "latest_week", F.expr("interval 7 days"))
            ),
        )
    )
    return week_spine.join(active_counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_size",
        coalesce_zero("active_users").alias("active_users"),
        (coalesce_zero("active_users") / F.col("cohort_size")).alias("retention"),
    )


def user_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each guest from 1 to 5 on recency, frequency and spend (RFM), by the share of guests ranked lower."""
    guests = checkpoint(
        read_visits_with_non_null(spark, location, "user_id", "visit_date")
        .groupBy("user_id")
        .agg(
            F.max("visit_date").alias("last_date"),
            F.count("*").alias("visit_count"),
            coalesce_zero(total_sales()).alias("total_sales"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_date").cast("double"),
        "frequency_score": F.col("visit_count").cast("double"),
        "spend_score": F.col("total_sales"),
    }
    unpivoted = guests.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    # A guest outranks at least step/5 of all guests if and only if their value exceeds that quintile cutoff.
    ranks = value_ranks(unpivoted, ["measure"], "value").withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(SCORE_BUCKETS - 1)))
    )
    position = F.col("step") * F.col("overall")
    cutoffs = ranks.filter(
        (SCORE_BUCKETS * F.col("below") < position)
        & (SCORE_BUCKETS * F.col("up_to") >= position)
    )
    cutoffs_by_measure = cutoffs.agg(
        F.struct(
            *(
                F.collect_list(F.when(F.col("measure") == m, F.col("value"))).alias(m)
                for m in measures
            )
        )
    )
    guests_with_cutoffs = guests.withColumns(
        {
            "bars": cutoffs_by_measure.scalar(),
            "latest_date": guests.agg(F.max("last_date")).scalar(),
        }
    )

    def score(measure: str) -> Column:
        return 1 + F.size(
            F.filter(F.col("bars")[measure], lambda cutoff: measures[measure] > cutoff)
        )

    return guests_with_cutoffs.select(
        "user_id",
        F.datediff("latest_date", "last_date").alias("recency_days"),
        "visit_count",
        "total_sales",
        *(score(measure).alias(measure) for measure in measures),
    )


def segment_spend_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of visits, guests and sales by budget, activity and drink level; null marks a subtotal.

    Each guest belongs to one segment, so guest counts are additive and need no distinct count.
    """
    guest_totals = (
        read_visits_with_non_null(spark, location, "user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("visits"), sum_money(valid_sales_amount()).alias("sales")
        )
    )
    profiles = (
        read_table(spark, location, USER_PROFILES)
        .groupBy("user_id")
        .agg(
            *(
                single_distinct_value(F.col(name)).alias(name)
                for name in SEGMENT_ATTRIBUTES
            )
        )
    )
    segments = (
        guest_totals.join(profiles, "user_id", "left")
        .fillna(UNKNOWN, SEGMENT_ATTRIBUTES)
        .groupBy(*SEGMENT_ATTRIBUTES)
        .agg(
            F.sum("visits").alias("visits"),
            F.count("*").alias("guests"),
            sum_money("sales").alias("sales"),
        )
    )
    return segments.cube(*SEGMENT_ATTRIBUTES).agg(
        F.sum("visits").alias("visit_count"),
        F.sum("guests").alias("guest_count"),
        round_to_cents(sum_money("sales")).alias("total_sales"),
    )


def _longest_streak(gaps: Column) -> Column:
    """Return the length of the longest streak of consecutive days, given the ``gaps`` between sorted dates."""

    def make_state(current: Column, longest: Column) -> Column:
        return F.struct(current.alias("current"), longest.alias("longest"))

    def update_state(state: Column, gap: Column) -> Column:
        current = F.when(gap == 1, state["current"] + 1).otherwise(1)
        return make_state(current, F.greatest(current, state["longest"]))

    return F.aggregate(gaps, make_state(F.lit(1), F.lit(1)), update_state)["longest"]
