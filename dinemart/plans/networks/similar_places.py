"""Place similarity based on shared guests.

Light users visit few places, so their places are paired directly. Heavy users would produce nearly a full
cross join of places, so they are excluded from that step. Instead, places with identical heavy users form a
circuit, and heavy users are counted once per candidate circuit pair, however many places the circuits contain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero
from dinemart.functions.sets import set_fingerprint
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.pairs import symmetrise_pairs, pairs_within
from dinemart.operators.ranking import top_per_group
from dinemart.plans.networks.circuits import count_shared_heavy_users
from dinemart.plans.views import read_user_place_pairs
from dinemart.session import materialise
from dinemart.sources.layout import estimate_task_count

NUM_SIMILAR_PLACES = 5
MIN_SHARED_GUESTS = 2
PAIRS_PER_TASK = 600_000

# A user who visited more places than this is a heavy user. Affects performance only.
HEAVY_USER_PLACE_THRESHOLD = 500


def similar_places(
    spark: SparkSession, location: str, roamer_places: int = HEAVY_USER_PLACE_THRESHOLD
) -> DataFrame:
    """Return each place's five most similar places, by Jaccard similarity of their guest sets."""
    user_places = materialise(read_user_place_pairs(spark, location))
    heavy_users = materialise(
        user_places.groupBy("user_id").count().filter(F.col("count") > roamer_places)
    )
    flagged_user_places = join_lookup(
        user_places, heavy_users, "user_id", "left"
    ).select("user_id", "place_id", F.col("count").isNotNull().alias("roams"))
    places = materialise(_get_eligible_places(flagged_user_places))
    light_user_places = materialise(
        join_lookup(
            flagged_user_places.filter(~F.col("roams")).drop("roams"),
            places,
            "place_id",
            "left_semi",
        )
    )
    overlaps = _count_shared_guests(light_user_places)
    if heavy_users.isEmpty():
        eligible_overlaps = overlaps.filter(F.col("shared") >= MIN_SHARED_GUESTS)
        return _select_most_similar(
            _score_pairs(
                symmetrise_pairs(_with_place_structs(eligible_overlaps, places))
            )
        )

    overlaps = materialise(_with_place_structs(overlaps, places))
    circuit_overlaps = materialise(
        count_shared_heavy_users(
            flagged_user_places.filter("roams"),
            places,
            overlaps,
            NUM_SIMILAR_PLACES,
            MIN_SHARED_GUESTS,
        )
    )
    candidate_dfs = (
        symmetrise_pairs(_add_heavy_user_overlap(overlaps, circuit_overlaps)),
        _find_heavy_user_candidates(places, circuit_overlaps),
    )
    # Deduplicate pairs found by both paths with max, since the heavy-user path alone undercounts them.
    return _select_most_similar(
        union_all(_select_most_similar(_score_pairs(pairs)) for pairs in candidate_dfs)
        .groupBy("place_id", "similar_place_id")
        .agg(
            F.max("shared_guests").alias("shared_guests"),
            F.max("jaccard").alias("jaccard"),
        )
    )


def _get_eligible_places(marked: DataFrame) -> DataFrame:
    """Return places with enough ``guests`` to have a match. Each ``circuit`` is identified by its lowest place id."""
    places = (
        marked.groupBy("place_id")
        .agg(
            F.count("*").alias("guests"),
            set_fingerprint(F.when(F.col("roams"), F.col("user_id"))).alias("roamers"),
        )
        .filter(F.col("guests") >= MIN_SHARED_GUESTS)
    )
    circuits = (
        places.dropna(subset="roamers")
        .groupBy("roamers")
        .agg(F.min("place_id").alias("circuit"))
    )
    return join_lookup(places, circuits, "roamers", "left").drop("roamers")


def _count_shared_guests(user_places: DataFrame) -> DataFrame:
    """Count the guests ``shared`` by place ids ``a`` and ``b``. The task count scales with the number of pairs."""
    places_per_user = user_places.groupBy("user_id").count()
    place_count = F.col("count")
    pair_count = (
        places_per_user.agg(
            coalesce_zero(F.sum(place_count * (place_count - 1)))
        ).first()[0]
        // 2
    )
    num_tasks = estimate_task_count(
        user_places.sparkSession, pair_count, PAIRS_PER_TASK
    )
    pairs = pairs_within(user_places, ["user_id"], "place_id", tasks=num_tasks).select(
        "a.place_id", "b.place_id"
    )
    return pairs.toDF("a", "b").groupBy("a", "b").agg(F.count("*").alias("shared"))


def _with_place_structs(overlaps: DataFrame, places: DataFrame) -> DataFrame:
    """Replace the place ids ``a`` and ``b`` with structs of the full place rows."""
    for side in "ab":
        place_structs = places.select("place_id", F.struct(*places.columns).alias(side))
        overlaps = join_lookup(
            overlaps.withColumnRenamed(side, "place_id"), place_structs, "place_id"
        ).drop("place_id")
    return overlaps


def _add_heavy_user_overlap(
    overlaps: DataFrame, circuit_overlaps: DataFrame
) -> DataFrame:
    keyed_overlaps = overlaps.withColumns(
        {"circuit": F.col("a.circuit"), "other": F.col("b.circuit")}
    )
    total_shared = F.col("shared") + coalesce_zero("roamers")
    return join_lookup(
        keyed_overlaps, circuit_overlaps, ["circuit", "other"], "left"
    ).select("a", "b", total_shared.alias("shared"))


def _find_heavy_user_candidates(
    places: DataFrame, circuit_overlaps: DataFrame
) -> DataFrame:
    """Pair each place ``a`` with the places ``b`` that could be top matches through heavy users alone.

    For equal heavy-user overlap, the place with fewer guests is always more similar, so only the
    smallest few are kept. Candidates are selected per circuit, not per place.
    """
    members = places.dropna(subset="circuit").select(
        "circuit", F.struct(*places.columns)
    )
    smallest_first = ["b.guests", "b.place_id"]
    candidate_limit = NUM_SIMILAR_PLACES + 1
    smallest_places = top_per_group(
        members.toDF("other", "b"), ["other"], smallest_first, candidate_limit, "_rank"
    )
    candidates = join_lookup(
        circuit_overlaps.filter(F.col("roamers") >= MIN_SHARED_GUESTS),
        smallest_places,
        "other",
    )
    top_candidates = top_per_group(
        candidates, ["circuit", "roamers"], smallest_first, candidate_limit, "_rank"
    )
    place_pairs = join_lookup(members.toDF("circuit", "a"), top_candidates, "circuit")
    return place_pairs.select("a", "b", F.col("roamers").alias("shared"))


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Compute Jaccard similarity for place pairs (``a``, ``b``) with enough ``shared`` guests, excluding self-pairs."""
    shared = F.col("shared")
    return pairs.filter(
        (shared >= MIN_SHARED_GUESTS) & (F.col("a.place_id") != F.col("b.place_id"))
    ).select(
        F.col("a.place_id").alias("place_id"),
        F.col("b.place_id").alias("similar_place_id"),
        shared.alias("shared_guests"),
        (shared / (F.col("a.guests") + F.col("b.guests") - shared)).alias("jaccard"),
    )


def _select_most_similar(scored_pairs: DataFrame) -> DataFrame:
    most_similar_first = [F.desc("jaccard"), F.asc("similar_place_id")]
    ranked = top_per_group(
        scored_pairs,
        ["place_id"],
        most_similar_first,
        NUM_SIMILAR_PLACES,
        "similarity_rank",
    )
    return ranked.select(
        "place_id", "similarity_rank", "similar_place_id", "shared_guests", "jaccard"
    )
