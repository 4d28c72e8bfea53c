"""Find each user's top-ranked unvisited places without cross-joining users and places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import top_per_group
from dinemart.session import checkpoint


def top_unvisited_places(
    users: DataFrame, rankings: DataFrame, visited: DataFrame, key: str, limit: int
) -> DataFrame:
    """Return the top ``limit`` unvisited places for each user and each ranking assigned to them.

    ``users`` has ``user_id`` and the ``key`` column, which identifies a ranking. ``rankings`` has that
    column, ``place_id`` and a consecutive 1-based ``position``; its other columns are passed through.
    ``visited`` has ``user_id`` and ``place_id``.

    If a user has visited v places in a ranking, the result lies within its first v + ``limit`` positions.
    Each visited place therefore adds one candidate position to the base ``limit``, and the cost is linear
    in the number of visits regardless of ranking length.
    """
    group = ["user_id", key]
    excluded = join_lookup(
        join_lookup(visited, users.select(*group), "user_id"),
        rankings,
        [key, "place_id"],
    )
    excluded = checkpoint(excluded.select(*group, "position"))
    depths = (
        union_all([users.select(*group), excluded])
        .groupBy(*group)
        .agg((F.count("position") + limit).alias("depth"))
    )
    candidates = _explode_range(depths, "depth", "position").select(*group, "position")
    unvisited = candidates.join(excluded, [*group, "position"], "left_anti")
    top_positions = top_per_group(
        unvisited, group, ["position"], limit, "_choice"
    ).drop("_choice")
    return join_lookup(top_positions, rankings, [key, "position"])


def _explode_range(
    df: DataFrame, limit_col: str, output_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Explode each row over the range 1 to ``limit_col`` inclusive, in chunks to limit array size."""
    starts = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), F.col(limit_col), F.lit(chunk_size)))
    )
    numbers = F.sequence(
        F.col("_start"), F.least(F.col("_start") + chunk_size - 1, F.col(limit_col))
    )
    return starts.withColumn(output_col, F.explode(numbers)).drop("_start")
