"""Skew-tolerant lag over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str], period: Column
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order_by`` columns, or null for a group's first row.

    ``order_by`` must not produce ties, and ``period`` must be non-decreasing in that order, such as a timestamp
    truncated to the minute. Each period is sorted separately, then only its first and last rows are sorted
    across periods. No task therefore sorts more than one period, or two rows per period, of a large group.
    """
    current = F.struct(*order_by)
    period_window = Window.partitionBy(*group, "_period").orderBy(*order_by)
    lagged = df.withColumn("_period", period).withColumns(
        {
            "previous": F.lag(current).over(period_window),
            "_is_last": F.lead(F.lit(True)).over(period_window).isNull(),
        }
    )
    is_boundary = F.col("previous").isNull() | F.col("_is_last")
    boundary_window = Window.partitionBy(
        *group, F.when(~is_boundary, F.col("_period"))
    ).orderBy(*order_by)
    previous = F.coalesce("previous", F.lag(current).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_period", "_is_last")
