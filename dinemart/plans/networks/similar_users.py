"""User similarity based on shared places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.sets import overlap_upper_bound, set_sketch
from dinemart.operators.joins import join_lookup, with_group_size
from dinemart.operators.pairs import element_pairs, pairs_within
from dinemart.operators.ranking import with_running_totals
from dinemart.plans.views import read_user_place_pairs
from dinemart.session import materialise
from dinemart.sources.layout import estimate_task_count

MIN_PLACES = 5
PLACES_PER_CLASS = 8

_PAIR_COLUMNS = ("smaller", "larger", "sizes")


def approx_similar_users(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of users with at least five places each and a Jaccard similarity of at least 1/2.

    A few false negatives would be acceptable, but prefix filtering (Xiao et al., 2008) has none and
    handles skew from popular places better than hashing does. Jaccard similarity is at least 1/2 when
    three times the number of shared places is at least the sum of the two list sizes.
    """
    ranked_places = materialise(
        rank_places_by_rarity(materialise(read_user_place_pairs(spark, location)))
    )
    shared_places = join_lookup(
        join_lookup(
            candidate_pairs(ranked_places),
            ranked_places.withColumnRenamed("user_id", "smaller"),
            "smaller",
        ),
        ranked_places.select(F.col("user_id").alias("larger"), "place_id"),
        ["larger", "place_id"],
        "left_semi",
    )
    shared_count = F.col("shared_places")
    combined_size = F.col("sizes")
    return (
        shared_places.groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared_places"))
        .filter(3 * shared_count >= combined_size)
        .select(
            F.least("smaller", "larger").alias("user_a"),
            F.greatest("smaller", "larger").alias("user_b"),
            shared_count,
            (shared_count / (combined_size - shared_count)).alias("jaccard"),
        )
    )


def rank_places_by_rarity(user_places: DataFrame) -> DataFrame:
    """Add each place's rarity rank (``position``) and the user's place count (``size``), for users with enough places."""
    with_guest_counts = with_group_size(user_places, ["place_id"], "guests")
    ordered = with_running_totals(
        with_guest_counts, ["user_id"], ["guests", "place_id"], {"position": F.lit(1)}
    )
    ranked_places = ordered.select(
        "user_id", "place_id", "position", F.col("position_overall").alias("size")
    )
    return ranked_places.filter(F.col("size") >= MIN_PLACES)


def candidate_pairs(ranked_places: DataFrame) -> DataFrame:
    """Return user pairs (``smaller``, ``larger``) that share a signature: two rare places in the same hash bucket.

    Similar users share at least two thirds of the smaller list and half of the larger. With ``classes`` buckets,
    their first ``classes + 1`` shared places lie in both prefixes, and two of those must share a bucket. Popular
    places sort last and generate no candidates, nor does a single chance overlap. The bucket count grows with
    the size of the smaller list, so a list of any length has only a few signatures per place. Chance signature
    matches are pruned by comparing sketches within the join, so those pairs are never shuffled.
    """
    size = F.col("size")
    position = F.col("position")
    num_buckets = F.col("classes")
    own_num_buckets = F.pow(
        2, F.length(F.bin(F.floor(size / PLACES_PER_CLASS))) - 1
    ).cast("long")
    prefixes = (
        ranked_places.withColumn(
            "classes",
            F.explode(
                F.array_distinct(F.array(own_num_buckets, F.ceil(own_num_buckets / 2)))
            ),
        )
        .filter(2 * (position - num_buckets - 1) <= size)
        .groupBy(
            "user_id", "size", "classes", F.pmod(F.xxhash64("place_id"), num_buckets)
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "place_id"))).alias(
                "places"
            )
        )
    )
    sketches = ranked_places.groupBy("user_id").agg(
        set_sketch(F.col("place_id")).alias("sketch")
    )
    prefixes_with_sketches = join_lookup(prefixes, sketches, "user_id")
    signatures = materialise(
        prefixes_with_sketches.withColumn(
            "pair", F.explode(element_pairs(F.col("places")))
        ).select(
            F.xxhash64("classes", "pair.a.place_id", "pair.b.place_id").alias(
                "signature"
            ),
            F.struct("size", "user_id").alias("user"),
            (size - F.col("pair.b.position") + num_buckets + 1).alias("most"),
            (num_buckets == own_num_buckets).alias("sets_classes"),
            "sketch",
        )
    )
    can_be_smaller = F.col("sets_classes") & (
        3 * F.col("most") >= 2 * F.col("user.size")
    )
    num_tasks = estimate_task_count(ranked_places.sparkSession, signatures.count())
    signature_matches = pairs_within(
        signatures, ["signature"], "user", leads=can_be_smaller, tasks=num_tasks
    )
    combined_size = F.col("a.user.size") + F.col("b.user.size")
    max_overlap = F.least(
        "a.most", "b.most", overlap_upper_bound(F.col("a.sketch"), F.col("b.sketch"))
    )
    candidates = signature_matches.filter(3 * max_overlap >= combined_size)
    return (
        candidates.select("a.user.user_id", "b.user.user_id", combined_size)
        .toDF(*_PAIR_COLUMNS)
        .distinct()
    )
