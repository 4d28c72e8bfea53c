"""Average hours between a guest's visits on one day.

A visit's day is determined by its partition. Guests with a single visit that day get the sentinel
value -9994, and visits with a null user ID form one group.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.times import average_gap_hours
from dinemart.plans.views import read_visits_with_non_null
from dinemart.schemas import VISIT_PARTITION
from dinemart.sources.outputs import write_report

DEFAULT_DAY = "2020-05-10"


def get_visit_gaps_for_day(spark: SparkSession, location: str, day: str) -> DataFrame:
    """Return each guest's average gap on ``day`` (YYYY-MM-DD), sorted by user ID. Reads only that partition."""
    partition_date = date.fromisoformat(day)
    visits = read_visits_with_non_null(spark, location).filter(
        (F.col("visit_year") == partition_date.year)
        & (F.col("visit_month") == partition_date.month)
        & (F.col("visit_day") == partition_date.day)
    )
    return (
        visits.groupBy("user_id")
        .agg(average_gap_hours().alias("avg_hrs"))
        .orderBy("user_id")
    )


def avg_visit_gap_on_day(
    spark: SparkSession,
    location: str,
    day: str = DEFAULT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Write the visit-gap report for one day to a new Parquet directory."""
    return write_report(get_visit_gaps_for_day(spark, location, day), output)


def daily_visit_gaps(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the visit-gap report for all stored days in one pass, partitioned like the visit table."""
    gaps = (
        read_visits_with_non_null(spark, location, *VISIT_PARTITION)
        .groupBy(*VISIT_PARTITION, "user_id")
        .agg(F.count("*").alias("visit_count"), average_gap_hours().alias("avg_hrs"))
    )
    return write_report(gaps, output, VISIT_PARTITION)
