"""Row numbering within arbitrarily large groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES_PER_TASK = 4


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash ``seed`` and ``cols`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / float(2**53)


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    draw: str,
    ties: Sequence[Column | str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_size`` and each row's zero-based ``position`` in its group, ordered by ``draw`` and then ``ties``.

    ``draw`` must be uniform between 0 and 1, and the ``group`` columns non-null. Rows are range-partitioned on ``draw``
    into ``SLICES_PER_TASK`` slices per shuffle partition. Each slice of a group is sorted separately and offset by the
    sizes of the preceding slices. If given, ``outline`` (the same rows with fewer columns) is used to count the sizes.
    """
    n_slices = SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_id = F.floor(F.col(draw) * n_slices)
    slice_sizes = (
        (df if outline is None else outline)
        .groupBy(*group, slice_id.alias("slice"))
        .count()
    )
    running_window = Window.partitionBy(*group).orderBy("slice")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = slice_sizes.select(
        *group,
        "slice",
        (F.sum("count").over(running_window) - F.col("count")).alias("position"),
        F.sum("count").over(group_window).alias("group_size"),
    )
    position_in_slice = (
        F.row_number().over(Window.partitionBy(*group, "slice").orderBy(draw, *ties))
        - 1
    )
    with_offsets = df.withColumn("slice", slice_id).join(
        slice_offsets, [*group, "slice"]
    )
    return with_offsets.withColumn(
        "position", F.col("position") + position_in_slice
    ).drop("slice")
