"""Pair generation within groups that the caller has already filtered."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.session import materialise

TILE_SIDE = 512

_PROBES_PER_TILE = 16


def pairs_within(
    members: DataFrame,
    group: Sequence[str],
    id_col: str,
    tile_side: int = TILE_SIDE,
    leads: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return all row pairs within each group as structs ``a`` and ``b``, where ``a`` has the lower ``id_col``.

    If ``leads`` is given, only rows matching this predicate can be ``a``; groups with no match need no pairing.

    The cost is quadratic in group size, so callers first remove potentially large groups, either with
    a prefix filter or by handling them separately. The remaining self-join is split into square tiles,
    so an unexpectedly large group is distributed across tasks without dropping any pairs.

    If ``tasks`` is given, members are repartitioned directly into that many partitions. This skips the shuffle
    that joins them to their group sizes, so members with no pair are only filtered out by the self-join itself.
    """
    leads = F.lit(True) if leads is None else leads
    axes = ["_rows", "_columns"]

    def count_tiles(df: DataFrame, condition: Column, side: float) -> DataFrame:
        sizes = df.groupBy(*group).agg(
            F.count_if(leads).alias("_rows"), F.count("*").alias("_columns")
        )
        tile_counts = {
            axis: F.greatest(F.ceil(F.col(axis) / side), F.lit(1)).cast("int")
            for axis in axes
        }
        return sizes.filter(condition).withColumns(tile_counts)

    if tasks:
        # Any tile count yields every pair exactly once, so a sample is enough to find the large groups.
        stride = max(tile_side // _PROBES_PER_TILE, 1)
        sample = members.filter(F.pmod(F.xxhash64(*group, id_col), stride) == 0)
        side = tile_side / stride
        large_groups = materialise(count_tiles(sample, F.col("_columns") > side, side))
        tiled = join_lookup(members, large_groups, group, "left").fillna(1, axes)
    else:
        has_pairs = (F.col("_rows") > 0) & (F.col("_columns") > 1)
        tiled = join_lookup(members, count_tiles(members, has_pairs, tile_side), group)
    row_struct = F.struct(*(name for name in members.columns if name not in group))

    def assign_tile(axis: str) -> Column:
        return F.pmod(F.hash(id_col), F.col(f"{axis}s")).alias(axis)

    def explode_tiles(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{axis}s") - 1)).alias(axis)

    left = tiled.filter(leads).select(
        *group, row_struct.alias("a"), assign_tile("_row"), explode_tiles("_column")
    )
    right = tiled.select(
        *group, row_struct.alias("b"), explode_tiles("_row"), assign_tile("_column")
    )
    join_keys = [*group, "_row", "_column"]
    if tasks:
        left = left.repartition(tasks, *join_keys)
        right = right.repartition(tasks, *join_keys)
    pairs = left.join(right.hint("shuffle_hash"), join_keys)
    return pairs.filter(F.col("a")[id_col] < F.col("b")[id_col]).select(
        *group, "a", "b"
    )


def element_pairs(elements: Column) -> Column:
    """Return all element pairs of a short array as structs, where ``a`` precedes ``b`` in the array."""

    def pair_with_preceding(right: Column, index: Column) -> Column:
        return F.transform(
            F.slice(elements, 1, index),
            lambda left: F.struct(left.alias("a"), right.alias("b")),
        )

    return F.flatten(F.transform(elements, pair_with_preceding))


def symmetrise_pairs(pairs: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return each pair in both directions, using a single pass."""
    directions = F.array(
        F.struct(F.col(left), F.col(right)),
        F.struct(F.col(right).alias(left), F.col(left).alias(right)),
    )
    return pairs.select(
        F.inline(directions),
        *(name for name in pairs.columns if name not in (left, right)),
    )
