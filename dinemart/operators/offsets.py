"""Decompose a measure into per-user and per-place offsets."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.blocks import user_blocks
from dinemart.operators.linear import solve_fixed_point
from dinemart.session import materialise


class Offsets(NamedTuple):
    """The fitted ``user_offset`` per ``user_id`` and ``place_offset`` per ``place_id``."""

    users: DataFrame
    places: DataFrame


def fit_offsets(pairs: DataFrame, penalty: float, tolerance: float) -> Offsets:
    """Fit offsets that minimise squared error plus ``penalty`` times their sum of squares (ridge regression).

    ``pairs`` has one row per ``user_id`` and ``place_id``, with the number of ``observations`` and their
    ``total``. It is read several times. Every offset is within ``tolerance`` of the exact solution.

    Given the place offsets, each user offset is a regularised mean, and vice versa. Substituting one
    into the other gives a linear system in the place offsets alone. The pairs stay partitioned by user
    block, so each solver step shuffles only place offsets and partial sums.
    """
    observations = F.col("observations")
    total = F.col("total")
    value = F.col("value")
    node = F.col("place_id").alias("node")

    def regularised_mean(summand: Column) -> Column:
        return F.sum(summand) / (F.sum(observations) + penalty)

    def compute_user_means(places: DataFrame, summand: Column) -> DataFrame:
        joined = blocks.joined(places=places.withColumnRenamed("node", "place_id"))
        return joined.groupBy(*blocks.per_user).agg(
            regularised_mean(summand).alias("value")
        )

    def matvec(places: DataFrame) -> DataFrame:
        user_means = compute_user_means(places, observations * value)
        return (
            blocks.joined(users=user_means)
            .groupBy(node)
            .agg(regularised_mean(observations * value).alias("value"))
        )

    with user_blocks(
        pairs.select("user_id", "place_id", observations, total)
    ) as blocks:
        user_stats = blocks.links.groupBy(*blocks.per_user).agg(
            regularised_mean(total).alias("value"),
            regularised_mean(observations).alias("passed_on"),
        )
        # The error is bounded by the maximum of |residual| / margin, where margin is 1 minus a place's matrix row sum.
        margin = 1 - regularised_mean(observations * F.col("passed_on"))
        constant = regularised_mean(total - observations * value).alias("constant")
        system = (
            blocks.joined(users=user_stats)
            .groupBy(node)
            .agg(constant, (tolerance * margin).alias("tolerance"))
        )
        places = solve_fixed_point(system, matvec)
        users = compute_user_means(places, total - observations * value)
        return Offsets(
            materialise(users.select("user_id", value.alias("user_offset"))),
            places.select(F.col("node").alias("place_id"), value.alias("place_offset")),
        )
