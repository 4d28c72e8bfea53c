"""Graph-based place scores: PageRank and ratings adjusted for user bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero, valid_rating
from dinemart.operators.joins import union_all
from dinemart.operators.linear import solve_fixed_point
from dinemart.operators.offsets import fit_offsets
from dinemart.operators.resident import resident
from dinemart.plans.guests.journeys import (
    aggregate_place_transitions,
    with_transition_share,
)
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import materialise

DAMPING = 0.85
OFFSET_PENALTY = 10

# Both tolerances keep every result within 0.1% of the exact solution.
_PAGERANK_TOLERANCE = 4e-4
_RATING_TOLERANCE = 4e-4


def place_flow_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each place's PageRank over the graph of same-day guest transitions between places.

    Teleportation is uniform, so the scores are proportional to the solution of
    ``x = 1 + 0.85 * inflow(x)``, and dangling nodes need no special handling. In
    that system, a residual of at most e everywhere bounds the relative error of every x by e.
    Each iteration shuffles the scores to the edge partitions; they are never broadcast.
    """
    transitions = materialise(
        aggregate_place_transitions(spark, location).drop("avg_gap_hours")
    )
    edges = materialise(
        with_transition_share(transitions).withColumnRenamed("from_place_id", "node")
    )
    endpoint_counts = [
        transitions.select(
            F.col("to_place_id").alias("node"), F.col("move_count").alias("moves_in")
        ),
        transitions.select(
            F.col("from_place_id").alias("node"), F.col("move_count").alias("moves_out")
        ),
    ]
    places = (
        union_all(endpoint_counts)
        .groupBy("node")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("moves_in", "moves_out")
            )
        )
    )

    def compute_inflow(scores: DataFrame) -> DataFrame:
        damped_inflow = DAMPING * F.sum(F.col("value") * F.col("move_share"))
        by_destination = join_edges(scores).groupBy(F.col("to_place_id").alias("node"))
        return by_destination.agg(damped_inflow.alias("value"))

    system = places.select(
        "node",
        F.lit(1.0).alias("constant"),
        F.lit(_PAGERANK_TOLERANCE).alias("tolerance"),
    )
    with resident(
        edges.select("node", "to_place_id", "move_share"), "node"
    ) as join_edges:
        scores = solve_fixed_point(system, compute_inflow)
    flow_score = F.col("value") / scores.agg(F.sum("value")).scalar()
    return places.join(scores, "node").select(
        F.col("node").alias("place_id"),
        "moves_in",
        "moves_out",
        flow_score.alias("flow_score"),
    )


def adjusted_place_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Return each place's raw mean rating and its rating adjusted for user bias."""
    observations = F.col("observations")
    rating_sum = F.col("points")
    pairs = materialise(
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .filter(valid_rating("rest_rating").isNotNull())
        .groupBy("user_id", "place_id")
        .agg(F.count("*").alias("observations"), F.sum("rest_rating").alias("points"))
    )
    mean_rating = F.sum(rating_sum) / F.sum(observations)
    global_mean = pairs.agg(coalesce_zero(mean_rating)).first()[0]
    offsets = fit_offsets(
        pairs.withColumn("total", rating_sum - global_mean * observations),
        OFFSET_PENALTY,
        _RATING_TOLERANCE,
    )
    return (
        pairs.groupBy("place_id")
        .agg(F.sum(observations).alias("rating_count"), mean_rating.alias("raw_rating"))
        .join(offsets.places, "place_id")
        .select(
            "place_id",
            "rating_count",
            "raw_rating",
            (global_mean + F.col("place_offset")).alias("adjusted_rating"),
        )
    )
