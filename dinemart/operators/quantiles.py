"""Exact quantiles from sorted, range-partitioned values. Spark's built-in ``median`` holds a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.text import single_distinct_value
from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import with_running_totals
from dinemart.session import materialise, release_materialised
from dinemart.sources.layout import estimate_task_count


def value_ranks(
    df: DataFrame, group: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each group's distinct non-null values with cumulative row counts.

    ``below`` excludes the value itself, ``up_to`` includes it, and ``overall`` is the group total.
    If ``weight`` is given, it is used as each row's frequency.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group, value_col)
        .agg(frequency.alias("copies"))
    )
    ranked = with_running_totals(
        histogram, group, [value_col], {"up_to": F.col("copies")}
    )
    return ranked.select(
        *group,
        value_col,
        (F.col("up_to") - F.col("copies")).alias("below"),
        "up_to",
        F.col("up_to_overall").alias("overall"),
    )


def exact_median(
    df: DataFrame, group: Sequence[str], value_col: str, weight: Column | None = None
) -> DataFrame:
    """Return each group's ``value_count`` and ``median``, averaging the two middle values for an even count.

    The values are counted first to limit how many each task has to sort.
    """
    frequency = F.col("copies")
    cumulative = F.col("up_to")
    total = F.col("up_to_overall")
    # The order of ties does not matter; the row id only lets equal values span several partitions.
    extras = (F.lit(1) if weight is None else weight).alias(
        "copies"
    ), F.monotonically_increasing_id().alias("row_id")
    values = materialise(
        df.filter(F.col(value_col).isNotNull()).select(*group, value_col, *extras)
    )
    tasks = estimate_task_count(df.sparkSession, values.count())
    ranked = with_running_totals(
        values, group, [value_col, "row_id"], {"up_to": frequency}, tasks
    )
    release_materialised(values)
    middle_rows = ranked.filter(
        (2 * (cumulative - frequency) <= total) & (2 * cumulative >= total)
    )
    median = F.coalesce(single_distinct_value(F.col(value_col)), F.avg(value_col))
    return middle_rows.groupBy(*group).agg(
        F.max(total).alias("value_count"), median.alias("median")
    )


def exact_percentile(
    df: DataFrame, group: Sequence[str], value_col: str, percent: int, bucket: Column
) -> DataFrame:
    """Return each non-null group's smallest value with at least ``percent`` per cent of rows at or below it.

    ``bucket`` must be a coarser, non-decreasing function of the value, such as a timestamp truncated to the
    minute. Bucket counts identify the bucket containing the percentile, and only its rows are shuffled and sorted.
    """
    position = F.col("_position")
    below = F.col("below")
    up_to = F.col("up_to")
    contains_rank = (below < position) & (position <= up_to)
    bucketed = df.select(*group, value_col, bucket.alias("_band"))
    target_buckets = (
        value_ranks(bucketed, group, "_band")
        .withColumn("_position", F.expr(f"({percent} * overall + 99) div 100"))
        .filter(contains_rank)
        .select(*group, "_band", (position - below).alias("_position"))
    )
    candidates = join_lookup(bucketed, materialise(target_buckets), [*group, "_band"])
    return (
        value_ranks(candidates, [*group, "_position"], value_col)
        .filter(contains_rank)
        .select(*group, value_col)
    )
