"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows with the logarithm of a component's size rather than with its diameter,
and no step collects all of a node's neighbours in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.operators.pairs import symmetrise_pairs
from dinemart.session import materialise, release_materialised


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``a``-``b`` links with its ``component``, identified by its lowest node."""
    links = links.filter(F.col("a") != F.col("b"))
    edges = materialise(
        links.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialise(_small_star(_large_star(edges)))
        release_materialised(prev_edges)
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.unionByName(
        leaves.select(F.col("component").alias("node"), "component").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours. Requires ``a > b``."""
    min_neighbours = (
        edges.groupBy("a").agg(F.min("b").alias("lowest")).withColumnRenamed("a", "b")
    )
    return join_lookup(edges, min_neighbours, "b", "left").select(
        "a", F.coalesce("lowest", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to their minimum. Requires ``a > b``."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("lowest"))
    source = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    return (
        join_lookup(edges, min_neighbours, "a")
        .select(source.alias("a"), F.col("lowest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    nodes = (
        symmetrise_pairs(edges)
        .groupBy("a")
        .agg(F.count("*").alias("links"), F.min("b").alias("lowest"))
    )
    return nodes.filter((F.col("lowest") < F.col("a")) & (F.col("links") > 1)).isEmpty()
