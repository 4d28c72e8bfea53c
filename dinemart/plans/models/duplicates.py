"""Entity resolution: find accounts that belong to the same person.

Each account gets match keys, weighted by the rarity of their values (Fellegi and Sunter, 1969). Accounts
that share a high-confidence key are treated as one person and linked to the lowest id among them. This
avoids pairwise comparisons, so the cost stays linear however many accounts are similar.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.components import connected_components
from dinemart.operators.joins import join_lookup, union_all, with_group_size
from dinemart.plans.views import (
    has_valid_coordinates,
    read_known_values,
    to_common_list_schema,
)
from dinemart.schemas import CATEGORICAL_FIELDS, UNKNOWN, USER_LISTS, USER_PROFILES
from dinemart.session import materialise
from dinemart.sources.tables import read_table

# The prior probability that an account is a duplicate, and the threshold for accepting a match.
DUPLICATE_ACCOUNT_PRIOR = 0.01
MIN_PROBABILITY = 0.99

# Maximum number of profile fields that may differ between matching accounts with the same home location.
MAX_DIFFERENCES = 2

_FIELDS = (*CATEGORICAL_FIELDS, "birth_year", "weight", "height")

# Two homes less than a third of a cell apart, about 100 m, share a cell in one of three shifted grids.
_GRIDS = 3
_CELL_DEGREES = 0.003


def duplicate_user_matching(spark: SparkSession, location: str) -> DataFrame:
    """Return every account in a duplicate cluster, with the cluster's lowest user id as ``person_id``.

    Accounts match if their homes share a grid cell and at most two profile fields differ, or if their
    profiles are identical and they share a favourite cuisine or payment method. In both cases the shared
    values, including any preference, must be too rare to match by chance; missing values carry no weight.
    Every profile version of an account is considered. Matches are clustered transitively, and
    ``match_probability`` is the probability of the account's best match.
    """
    profiles = materialise(
        _get_distinct_profiles(read_table(spark, location, USER_PROFILES))
    )
    profile_count = profiles.count()
    fingerprints = materialise(_fingerprint_profiles(profiles, profile_count))
    list_values = union_all(
        to_common_list_schema(read_known_values(spark, location, spec), spec)
        for spec in USER_LISTS
    )
    preferences = list_values.select(
        "user_id", F.xxhash64("table_name", "attr_value").alias("taste")
    )
    preferences = materialise(with_group_size(preferences, ["taste"], "fans"))
    keys = union_all(
        [
            _build_home_blocking_keys(
                fingerprints, profiles, preferences, profile_count
            ),
            _build_preference_blocking_keys(fingerprints, preferences),
        ]
    )
    confident_keys = materialise(keys.filter(F.col("probability") >= MIN_PROBABILITY))

    id_bounds = confident_keys.groupBy("key").agg(
        F.min("user_id").alias("b"), F.max("user_id").alias("last")
    )
    edges = materialise(
        join_lookup(
            confident_keys, id_bounds.filter(F.col("b") != F.col("last")), "key"
        )
        .groupBy(F.col("user_id").alias("a"), "b")
        .agg(F.max("probability").alias("probability"))
    )
    best_matches = edges.groupBy(F.col("a").alias("node")).agg(
        F.max("probability").alias("match_probability")
    )
    clusters = with_group_size(
        connected_components(edges), ["component"], "account_count"
    )
    return clusters.join(best_matches, "node").select(
        F.col("node").alias("user_id"),
        F.col("component").alias("person_id"),
        "account_count",
        "match_probability",
    )


def _get_distinct_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's distinct profiles, with normalised ``values``, home coordinates and a ``profile`` key."""

    def normalise_field(name: str) -> Column:
        text = F.btrim(F.col(name).cast("string"), F.lit("_"))
        return F.when(~text.isin("", UNKNOWN), text)

    values = F.array(*map(normalise_field, _FIELDS)).alias("values")
    rows = (
        profiles.dropna(subset="user_id")
        .select("user_id", values, "latitude", "longitude")
        .distinct()
    )
    return rows.withColumn(
        "profile",
        F.struct("user_id", F.xxhash64(F.to_json(F.struct("*"))).alias("version")),
    )


def _fingerprint_profiles(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Return each profile's field hashes (``codes``) and their match weights in nats (``evidence``)."""
    field_values = profiles.select(
        "user_id", "profile", F.posexplode("values").alias("field", "value")
    )
    field_values = field_values.withColumn("code", F.xxhash64("field", "value"))

    match_weight = F.when(F.col("value").isNull(), 0.0).otherwise(
        F.log(profile_count / F.col("holders"))
    )
    fields = F.sort_array(
        F.collect_list(F.struct("field", "code", match_weight.alias("evidence")))
    )
    return (
        with_group_size(field_values, ["code"], "holders")
        .groupBy("user_id", "profile")
        .agg(
            fields["code"].alias("codes"),
            fields["evidence"].alias("evidence"),
            F.bit_xor("code").alias("whole_code"),
            F.sum(match_weight).alias("whole_evidence"),
        )
    )


def _build_home_blocking_keys(
    fingerprints: DataFrame,
    profiles: DataFrame,
    preferences: DataFrame,
    profile_count: int,
) -> DataFrame:
    """Build a key per home grid cell and combination of omitted fields, both alone and with each preference.

    Profiles that differ in at most two fields agree exactly on at least one of three bands of fields.
    Keys are only generated for the few profiles that share both a cell and a band with another profile.
    """
    num_bands = MAX_DIFFERENCES + 1
    band_hashes = (
        F.xxhash64(
            *(F.col("codes")[field] for field in range(band, len(_FIELDS), num_bands))
        )
        for band in range(num_bands)
    )
    geolocated = profiles.filter(has_valid_coordinates())
    cells = geolocated.select(
        "profile",
        F.explode(F.array(*map(_home_grid_cell, range(_GRIDS)))).alias("cell"),
    )
    neighbours = (
        with_group_size(cells, ["cell"], "crowd")
        .filter(F.col("crowd") > 1)
        .join(fingerprints, "profile")
    )
    candidates = (
        with_group_size(
            neighbours.withColumn("part", F.explode(F.array(*band_hashes))),
            ["cell", "part"],
            "alike",
        )
        .filter(F.col("alike") > 1)
        .select("profile", "cell", "crowd")
        .distinct()
        .join(fingerprints, "profile")
    )

    keys = candidates.withColumn("left_out", F.lit(-1))
    for _ in range(MAX_DIFFERENCES):
        keys = _expand_keys_omitting_field(keys)
    preference_weight = F.greatest(F.log(profile_count / F.col("fans")), F.lit(0.0))
    preference_keys = join_lookup(keys, preferences, "user_id").withColumn(
        "whole_evidence", F.col("whole_evidence") + preference_weight
    )
    keys = union_all([keys, preference_keys])
    num_comparisons = F.col("crowd") * comb(len(_FIELDS), MAX_DIFFERENCES)
    return keys.select(
        "user_id",
        F.xxhash64("cell", "whole_code", "taste").alias("key"),
        _duplicate_probability(num_comparisons),
    )


def _expand_keys_omitting_field(keys: DataFrame) -> DataFrame:
    """Explode each key into one row per field after ``left_out``, removing that field's hash and match weight."""
    field_index = F.col("left_out")
    last_index = len(_FIELDS) - 1
    return (
        keys.filter(field_index < last_index)
        .withColumn(
            "left_out", F.explode(F.sequence(field_index + 1, F.lit(last_index)))
        )
        .withColumn(
            "whole_code", F.col("whole_code").bitwiseXOR(F.col("codes")[field_index])
        )
        .withColumn(
            "whole_evidence", F.col("whole_evidence") - F.col("evidence")[field_index]
        )
    )


def _build_preference_blocking_keys(
    fingerprints: DataFrame, preferences: DataFrame
) -> DataFrame:
    """Build a key per favourite cuisine or payment method, combined with the full profile hash."""
    return join_lookup(preferences, fingerprints, "user_id").select(
        "user_id",
        F.xxhash64("taste", "whole_code").alias("key"),
        _duplicate_probability(F.col("fans")),
    )


def _duplicate_probability(num_comparisons: Column) -> Column:
    """Return the probability that a shared key indicates a duplicate account rather than a chance match."""
    expected_false_matches = num_comparisons * F.exp(-F.col("whole_evidence"))
    return (
        DUPLICATE_ACCOUNT_PRIOR / (DUPLICATE_ACCOUNT_PRIOR + expected_false_matches)
    ).alias("probability")


def _home_grid_cell(grid: int) -> Column:
    row, column = (
        F.floor(F.col(axis) / _CELL_DEGREES + grid / _GRIDS)
        for axis in ("latitude", "longitude")
    )
    return F.xxhash64(F.lit(grid), row, column)
