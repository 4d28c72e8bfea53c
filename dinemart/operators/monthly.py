"""Enrich visits with wide guest columns in their output partitions, so the wide rows are never shuffled."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup, union_all
from dinemart.session import materialise

VISITS_PER_TASK = 400_000


def pack_as_json(lookup: DataFrame, key: str, name: str) -> tuple[DataFrame, Column]:
    """Return the lookup with its non-key columns serialised to JSON column ``name``, and an expression to parse it.

    In a shuffle, every string and array has its own offsets and padding, which take more space than short values.
    """
    values = lookup.drop(key)
    return lookup.select(
        key, F.to_json(F.struct(*values.columns)).alias(name)
    ), F.from_json(name, values.schema)


class MonthlyPartitioner:
    """Partitions visits by month and guest hash bucket.

    Each task then writes to the days of a single month and needs only one copy of each of its guests' rows. Visits
    with no guest, or whose guest would skew a partition, are salted across all partitions of their month.
    """

    def __init__(
        self, visits: DataFrame, visits_per_task: int = VISITS_PER_TASK
    ) -> None:
        monthly_counts = visits.groupBy("visit_year", "visit_month").count()
        month_count, max_monthly_visits = monthly_counts.agg(
            F.count("*"), F.max("count")
        ).first()
        self._visits = visits
        self._per_month = math.ceil((max_monthly_visits or 1) / visits_per_task)
        self._tasks = max(month_count, 1) * self._per_month
        user_counts = visits.groupBy("user_id").agg(F.count("*").alias("_visits"))
        self._regulars = materialise(
            user_counts.filter(4 * F.col("_visits") > visits_per_task)
        )

    def with_guests(self, df: DataFrame, users: DataFrame) -> DataFrame:
        """Left-join ``df``, the visits with any extra columns, to ``users``, which has one row per user."""
        user_tasks = self._dealt(self._visits).select("user_id", "_task").distinct()
        users_json, guest_struct = pack_as_json(users, "user_id", "_guest")
        guests = join_lookup(user_tasks, users_json, "user_id")
        # A join would reshuffle both sides by guest. A window preserves the partitioning.
        combined = union_all([self._dealt(df), guests]).repartitionById(
            self._tasks, "_task"
        )
        window = (
            Window.partitionBy("_task", "user_id")
            .orderBy("_is_visit")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        flagged = combined.withColumn("_is_visit", F.col("_guest").isNull()).withColumn(
            "_guest", guest_struct
        )
        filled = flagged.withColumn("_guest", F.first("_guest").over(window))
        return filled.filter("_is_visit").select(*df.columns, "_guest.*")

    def _dealt(self, df: DataFrame) -> DataFrame:
        needs_salt = F.col("user_id").isNull() | F.col("_visits").isNotNull()
        bucket_hash = F.when(
            needs_salt, F.xxhash64("place_id", "visit_time")
        ).otherwise(F.xxhash64("user_id"))
        month_index = F.coalesce(
            F.col("visit_year").cast("long") * 12 + F.col("visit_month"), F.lit(0)
        )
        task_id = F.pmod(
            month_index * self._per_month + F.pmod(bucket_hash, self._per_month),
            self._tasks,
        ).cast("int")
        return df.join(F.broadcast(self._regulars), "user_id", "left").select(
            *df.columns, task_id.alias("_task")
        )
