"""Count the heavy users shared between circuits, only for pairs that can yield a top-k similar place.

A circuit is a group of places with identical heavy users. Each circuit is first scored against a few sketch
neighbours, and the lowest score sets its pruning threshold. Circuits are then self-joined on heavy users, and the
join condition prunes pairs whose sketches show that they reach neither side's threshold. A pruned pair costs a
comparison, but is never aggregated, shuffled or stored.

Places are scored by shared guests divided by the sum of their guest counts, which ranks them as Jaccard similarity does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.sets import SKETCH_WORDS, overlap_upper_bound, set_sketch
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.pairs import symmetrise_pairs, element_pairs, pairs_within
from dinemart.operators.ranking import top_per_group
from dinemart.session import materialise

_NUM_SKETCH_NEIGHBOURS = 16

# A candidate below the thresholds of a circuit's smallest and largest place is below those of all sizes in between.
_SIZE_BOUNDS = ("smallest", "largest")


def count_shared_heavy_users(
    heavy_user_places: DataFrame,
    places: DataFrame,
    overlaps: DataFrame,
    top_k: int,
    min_shared: int,
) -> DataFrame:
    """Count the heavy users (``roamers``) each ``circuit`` shares with itself and with each candidate ``other`` circuit.

    A circuit is a candidate if it can supply one of a place's ``top_k`` matches, with at least ``min_shared`` shared guests.
    ``overlaps`` holds the number of light users ``shared`` by places ``a`` and ``b``, which adds to the heavy-user count.
    """
    representatives = places.filter(F.col("place_id") == F.col("circuit"))
    circuit_users = materialise(
        join_lookup(heavy_user_places, representatives, "place_id").select(
            "user_id", "circuit"
        )
    )
    circuits = materialise(_summarise_circuits(circuit_users, places, overlaps))
    circuits_with_thresholds = materialise(
        circuits.join(
            _compute_pruning_thresholds(circuits, circuit_users, top_k, min_shared),
            "circuit",
            "left",
        ).fillna(0)
    )
    cooccurrences = hopeful_meetings(
        join_lookup(circuit_users, circuits_with_thresholds, "circuit"), min_shared
    )
    pair_counts = cooccurrences.groupBy("circuit", "other").count()
    self_pairs = circuits.select(
        "circuit", F.col("circuit").alias("other"), F.col("sketch.size").alias("count")
    )
    return union_all(
        [symmetrise_pairs(pair_counts, "circuit", "other"), self_pairs]
    ).withColumnRenamed("count", "roamers")


def hopeful_meetings(circuit_users: DataFrame, min_shared: int) -> DataFrame:
    """Return one (``circuit``, ``other``) row per shared heavy user, pruning pairs that cannot reach either threshold."""
    max_overlap = overlap_upper_bound(F.col("a.sketch"), F.col("b.sketch")) + F.least(
        "a.ordinary", "b.ordinary"
    )
    required_overlaps = [
        F.col(side)[f"{bound}_bar"]
        * (F.col(side)[bound] + F.col(other_side)["smallest"])
        for side, other_side in ("ab", "ba")
        for bound in _SIZE_BOUNDS
    ]
    # Allow for floating-point error so that a tie with the threshold always passes.
    is_candidate = max_overlap >= F.greatest(
        F.least(*required_overlaps) * (1 - 1e-9), F.lit(min_shared)
    )
    cooccurrences = pairs_within(circuit_users, ["user_id"], "circuit").filter(
        is_candidate
    )
    return cooccurrences.select("a.circuit", F.col("b.circuit").alias("other"))


def _summarise_circuits(
    circuit_users: DataFrame, places: DataFrame, overlaps: DataFrame
) -> DataFrame:
    """Return each circuit's heavy-user ``sketch``, guest count range and maximum light-user overlap (``ordinary``)."""
    sketches = circuit_users.groupBy("circuit").agg(
        set_sketch(F.col("user_id")).alias("sketch")
    )
    sizes = places.groupBy("circuit").agg(
        F.min("guests").alias("smallest"), F.max("guests").alias("largest")
    )
    circuit_overlaps = overlaps.select(
        F.explode(F.array("a.circuit", "b.circuit")).alias("circuit"), "shared"
    )
    max_light_overlaps = circuit_overlaps.groupBy("circuit").agg(
        F.max("shared").alias("ordinary")
    )
    return sketches.join(sizes, "circuit").join(max_light_overlaps, "circuit", "left")


def _compute_pruning_thresholds(
    circuits: DataFrame, circuit_users: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Compute score thresholds for each circuit's smallest and largest place, omitting circuits with too few matches."""
    score_upper_bound = overlap_upper_bound(F.col("a.sketch"), F.col("b.sketch")) / (
        F.col("a.smallest") + F.col("b.smallest")
    )
    neighbours = top_per_group(
        _find_sketch_neighbours(circuits),
        ["a.circuit"],
        [score_upper_bound.desc(), "b.circuit"],
        top_k,
        "_rank",
    )
    neighbours = neighbours.select(
        "a.circuit",
        "a.smallest",
        "a.largest",
        F.struct("b.circuit", "b.smallest").alias("b"),
    )
    shared_users = join_lookup(
        join_lookup(circuit_users, neighbours, "circuit").withColumn(
            "other", F.col("b.circuit")
        ),
        circuit_users.withColumnRenamed("circuit", "other"),
        ["other", "user_id"],
        "left_semi",
    )
    verified_pairs = (
        shared_users.groupBy(*neighbours.columns)
        .count()
        .filter(F.col("count") >= min_shared)
    )
    threshold_exprs = (
        F.min(F.col("count") / (F.col(bound) + F.col("b.smallest"))).alias(
            f"{bound}_bar"
        )
        for bound in _SIZE_BOUNDS
    )
    thresholds = verified_pairs.groupBy("circuit").agg(
        F.count("*").alias("found"), *threshold_exprs
    )
    return thresholds.filter(F.col("found") == top_k).drop("found")


def _find_sketch_neighbours(circuits: DataFrame) -> DataFrame:
    """Find circuit pairs (``a``, ``b``) that sort close together under any rotation of their sketch words.

    The pairs depend on how the sort is partitioned, which is safe because any pairs yield valid thresholds.
    """
    bits = F.col("sketch.bits")
    rotations = (
        F.slice(F.concat(bits, bits), offset + 1, SKETCH_WORDS)
        for offset in range(SKETCH_WORDS)
    )
    rotated = circuits.select(
        F.struct("circuit", "sketch", *_SIZE_BOUNDS).alias("row"),
        F.posexplode(F.array(*rotations)),
    )
    ordered = rotated.repartitionByRange("pos", "col").sortWithinPartitions(
        "pos", "col"
    )
    bucketed = ordered.withColumn(
        "run", F.floor(F.monotonically_increasing_id() / _NUM_SKETCH_NEIGHBOURS)
    )
    buckets = materialise(
        bucketed.groupBy("pos", "run").agg(F.collect_list("row").alias("rows"))
    )
    return symmetrise_pairs(
        buckets.select(F.inline(element_pairs(F.col("rows"))))
    ).distinct()
