"""Segment users by the distribution of their visits across cuisines."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import with_rank
from dinemart.plans.views import join_place_cuisines, read_visits_with_non_null
from dinemart.schemas import struct_of
from dinemart.session import checkpoint

NUM_SEGMENTS = 8


def user_taste_segments(spark: SparkSession, location: str, seed: int = 7) -> DataFrame:
    """Cluster users into eight segments with k-means on each cuisine's share of their visits."""
    cuisine_shares, cuisine_count = _compute_cuisine_shares(spark, location)
    if cuisine_count:
        vectors = cuisine_shares.withColumn(
            "features", _to_sparse_vector(F.col("mix"), cuisine_count)
        )
        model = KMeans(
            k=NUM_SEGMENTS, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment_no"
        ).fit(vectors)
        users = model.transform(vectors).drop("features")
    else:
        users = cuisine_shares.withColumn("segment_no", F.lit(0))

    # K-means can leave a cluster empty. Reseed it with the users whose vector is farthest from its centroid.
    while True:
        users = checkpoint(_with_centroid_distance(users))
        used_segments = {
            row.segment_no for row in users.select("segment_no").distinct().collect()
        }
        empty_segment = min(set(range(NUM_SEGMENTS)) - used_segments, default=None)
        farthest = (
            users.filter(F.col("centre_distance") > 1e-6)
            .orderBy(F.desc("centre_distance"), "mix")
            .limit(1)
        )
        if empty_segment is None or farthest.isEmpty():
            return users.select(
                "user_id", "cuisine_visits", "segment_no", "centre_distance"
            )
        is_farthest = F.col("mix") == farthest.select("mix").scalar()
        users = users.withColumn(
            "segment_no",
            F.when(is_farthest, empty_segment).otherwise(F.col("segment_no")),
        )


def _compute_cuisine_shares(
    spark: SparkSession, location: str
) -> tuple[DataFrame, int]:
    """Return each user's ``mix`` (an array of cuisine ``index`` and ``share`` structs) and the cuisine count."""
    interactions = (
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .groupBy("user_id", "place_id")
        .count()
    )
    cuisine_visits = checkpoint(
        join_place_cuisines(interactions, location)
        .groupBy("user_id", "cuisine")
        .agg(F.sum("count").alias("visits"))
    )
    cuisines = with_rank(
        cuisine_visits.select("cuisine").distinct(), [], ["cuisine"], "number"
    )
    entry = F.struct((F.col("number") - 1).cast("int").alias("index"), "visits")
    users = (
        join_lookup(cuisine_visits, cuisines, "cuisine")
        .groupBy("user_id")
        .agg(
            F.sum("visits").alias("cuisine_visits"),
            F.sort_array(F.collect_list(entry)).alias("counts"),
        )
    )
    shares = F.transform(
        "counts",
        lambda c: F.struct(
            c["index"].alias("index"),
            (c["visits"] / F.col("cuisine_visits")).alias("share"),
        ),
    )
    return (
        checkpoint(users.select("user_id", "cuisine_visits", shares.alias("mix"))),
        cuisines.count(),
    )


def _to_sparse_vector(shares: Column, size: int) -> Column:
    """Convert cuisine shares to an MLlib sparse vector. Parsing JSON is the only way to build one in Spark SQL."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        shares["index"].alias("indices"),
        shares["share"].alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))), struct_of(vector=VectorUDT())
    )["vector"]


def _with_centroid_distance(users: DataFrame) -> DataFrame:
    """Add each user's Euclidean distance to their segment's centroid, iterating only over their non-zero shares."""
    users = checkpoint(users.select("user_id", "cuisine_visits", "mix", "segment_no"))
    segment_sizes = users.groupBy("segment_no").agg(F.count("*").alias("guests"))
    mean = F.col("total") / F.col("guests")
    centroid = F.map_from_entries(F.collect_list(F.struct("index", mean)))
    centroids = (
        users.select("segment_no", F.inline("mix"))
        .groupBy("segment_no", "index")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment_no")
        .groupBy("segment_no")
        .agg(centroid.alias("centre"), F.sum(mean * mean).alias("norm"))
    )

    def add_distance_term(acc: Column, entry: Column) -> Column:
        return acc + entry["share"] * (
            entry["share"] - 2 * F.col("centre")[entry["index"]]
        )

    distance = F.sqrt(
        F.greatest(F.aggregate("mix", F.col("norm"), add_distance_term), F.lit(0.0))
    )
    return join_lookup(users, centroids, "segment_no").select(
        *users.columns, distance.alias("centre_distance")
    )
