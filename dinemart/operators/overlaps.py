"""Count the lists in a group that overlap a query list, without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.pairs import TILE_SIDE
from dinemart.session import materialise

_QUERY_KEY = ("crowd", "values")


def sum_overlap_weights(queries: DataFrame, members: DataFrame) -> DataFrame:
    """For each distinct query, sum the weights of its whole group (``everyone``) and of members ``overlapping`` it.

    Both inputs have a group key, ``crowd``, and a sorted list of distinct strings, ``values``. ``members`` also
    has a ``weight``.

    A list with no more subsets than its group has lists uses inclusion-exclusion; longer lists are compared
    pairwise. The cost per list is therefore bounded by its number of subsets, however large the group is.
    """
    queries = materialise(queries.select(*_QUERY_KEY).distinct())
    queried_members = join_lookup(members, queries.select("crowd").distinct(), "crowd")
    lists = materialise(
        queried_members.groupBy(*_QUERY_KEY).agg(F.sum("weight").alias("weight"))
    )
    group_stats = lists.groupBy("crowd").agg(
        F.count("*").alias("lists"), F.sum("weight").alias("everyone")
    )
    queries, lists = (join_lookup(df, group_stats, "crowd") for df in (queries, lists))
    is_short = F.size("values") <= F.log2("lists")
    partial_weights = (
        queries.select(*_QUERY_KEY, "everyone", F.lit(0).alias("weight")),
        _overlaps_by_inclusion_exclusion(
            queries.filter(is_short), lists.filter(is_short)
        ),
        _overlaps_pairwise(queries.filter(is_short), lists.filter(~is_short)),
        _overlaps_pairwise(queries.filter(~is_short), lists),
    )
    totals = F.max("everyone").alias("everyone"), F.sum("weight").alias("overlapping")
    return union_all(partial_weights).groupBy(*_QUERY_KEY).agg(*totals)


def with_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into one row per non-empty ``subset`` of its ``values``, preserving element order.

    Each half of a list is expanded separately, so no row holds more than about the square root of the subset count.
    """

    def extend_subsets(subsets: Column, value: Column) -> Column:
        return F.concat(
            subsets, F.transform(subsets, lambda subset: F.array_append(subset, value))
        )

    def explode_subsets(values: Column) -> Column:
        return F.explode(
            F.aggregate(
                values, F.array(F.array()).cast("array<array<string>>"), extend_subsets
            )
        )

    half = F.shiftright(F.size("values"), 1)
    front_subsets = df.withColumn("front", explode_subsets(F.slice("values", 1, half)))
    exploded = front_subsets.withColumn(
        "back", explode_subsets(F.slice("values", half + 1, half + 1))
    )
    return exploded.select(
        *df.columns, F.concat("front", "back").alias("subset")
    ).filter(F.size("subset") > 0)


def with_other_lists(queries: DataFrame, lists: DataFrame) -> DataFrame:
    """Join each query to every list in its group, as ``other``. Large groups are salted across tasks."""
    salt_counts = lists.groupBy("crowd").agg(
        F.ceil(F.count("*") / TILE_SIDE).cast("int").alias("slices")
    )
    salt = F.pmod(F.hash("values"), F.col("slices"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    salted = join_lookup(lists, salt_counts, "crowd").withColumns(
        {"slice": salt, "other": F.col("values")}
    )
    replicated = join_lookup(queries, salt_counts, "crowd").select(
        *_QUERY_KEY, all_salts.alias("slice")
    )
    return join_lookup(
        replicated,
        salted.select("crowd", "slice", "other", "weight"),
        ["crowd", "slice"],
    )


def _overlaps_by_inclusion_exclusion(queries: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each query's inclusion-exclusion terms: positive for odd-sized shared subsets, negative for even."""
    signed_weight = F.when(F.size("subset") % 2 == 1, F.col("weight")).otherwise(
        -F.col("weight")
    )
    terms = (
        with_subsets(lists)
        .groupBy("crowd", "subset")
        .agg(F.sum(signed_weight).alias("weight"))
    )
    return join_lookup(with_subsets(queries), terms, ["crowd", "subset"]).select(
        *_QUERY_KEY, "weight"
    )


def _overlaps_pairwise(queries: DataFrame, lists: DataFrame) -> DataFrame:
    return (
        with_other_lists(queries, lists)
        .filter(F.arrays_overlap("values", "other"))
        .select(*_QUERY_KEY, "weight")
    )
