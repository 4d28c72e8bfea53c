"""Ranks and running totals that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinemart.session import checkpoint

Order = Sequence[Column | str]

# Up to this rank, Spark applies the per-group limit map-side, before the shuffle.
_MAP_SIDE_RANK_LIMIT = 1000


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the int column ``rank_col``."""
    if limit <= _MAP_SIDE_RANK_LIMIT:
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        )
    else:
        ranked = with_rank(df, group, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def first_per_group(df: DataFrame, group: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group, order_by, 1, "_position").drop("_position")


def with_rank(
    df: DataFrame, group: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties."""
    return with_running_totals(df, group, order_by, {rank_col: F.lit(1)}).drop(
        f"{rank_col}_overall"
    )


def with_running_totals(
    df: DataFrame,
    group: Sequence[str],
    order_by: Order,
    weights: Mapping[str, Column],
    tasks: int | None = None,
) -> DataFrame:
    """Add a running total ``<name>`` and a group total ``<name>_overall`` for each named weight.

    Rows are range-partitioned evenly by ``group`` and ``order_by``, so a large group spans many
    partitions. Each partition computes a local running total, offset by the total of the preceding ones.
    Range boundaries are sampled, so the partitions are checkpointed to keep them identical in both steps.
    ``tasks`` sets the number of partitions used for sorting; if omitted, Spark chooses it.
    """
    ranged = (
        df.repartitionByRange(tasks, *group, *order_by)
        if tasks
        else df.repartitionByRange(*group, *order_by)
    )
    sliced = checkpoint(
        ranged.withColumn(
            "_slice", F.struct(*group, F.spark_partition_id().alias("number"))
        )
    )
    group_window = Window.partitionBy(
        *(F.col("_slice")[name] for name in group)
    ).orderBy("_slice.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy("_slice")
        .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        .select(
            "_slice",
            *(
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in weights
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in weights
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col(name) + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    partitioned = sliced.repartition(tasks, "_slice") if tasks else sliced
    return partitioned.join(offsets, "_slice").withColumns(totals).drop("_slice")
