"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if its measured size is small enough. Otherwise, adaptive query execution
    splits skewed partitions across tasks, but only if the join does not share its shuffles, as it would
    when the lookup was just grouped by the join key or the result is grouped by it next. Adding a
    derived join key forces dedicated shuffles, so the skew join optimisation always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(df.dtypes)
    right_types = dict(lookup.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"equal values of different types would take different routes: {', '.join(mismatched_keys)}"
        )
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def with_group_size(df: DataFrame, group: Sequence[str], output_col: str) -> DataFrame:
    """Add each group's row count. Uses a join because a window would process a skewed group in a single task."""
    return join_lookup(
        df, df.groupBy(*group).agg(F.count("*").alias(output_col)), group
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
