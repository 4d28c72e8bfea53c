"""Views over the warehouse tables, shared across reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.text import is_known, single_distinct_value
from dinemart.operators.joins import join_lookup, union_all
from dinemart.schemas import (
    PLACE_CUISINES,
    USER_DETAILS,
    USER_PROFILES,
    VISITS,
    ListTableSpec,
)
from dinemart.session import materialise
from dinemart.sources.layout import repartition_for_parsing
from dinemart.sources.tables import read_table

BUDGET_CLASSES = ("mid_range", "tight", "generous")


def read_visits_with_non_null(
    spark: SparkSession, location: str, *required_cols: str
) -> DataFrame:
    """Read the stored visits where all ``required_cols`` are non-null, keeping duplicates."""
    visits = read_table(spark, location, VISITS)
    for column in required_cols:
        visits = visits.filter(F.col(column).isNotNull())
    return visits


def read_landed_users(spark: SparkSession, location: str) -> DataFrame:
    """Read the landed user documents, repartitioned to parse their many nested visits in parallel."""
    return repartition_for_parsing(read_table(spark, location, USER_DETAILS))


def read_user_place_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Read the distinct (``user_id``, ``place_id``) pairs with at least one visit."""
    return (
        read_visits_with_non_null(spark, location, "user_id", "place_id")
        .select("user_id", "place_id")
        .distinct()
    )


def read_known_rows(
    spark: SparkSession, location: str, spec: ListTableSpec
) -> DataFrame:
    """Read the list table rows with a non-null id and a value other than ``unknown``, keeping duplicates."""
    return read_table(spark, location, spec).filter(
        F.col(spec.key).isNotNull() & is_known(spec.value)
    )


def read_known_values(
    spark: SparkSession, location: str, spec: ListTableSpec
) -> DataFrame:
    """Read the distinct known values for each id, one per row."""
    return read_known_rows(spark, location, spec).distinct()


def read_value_sets(
    spark: SparkSession, location: str, spec: ListTableSpec, output_col: str
) -> DataFrame:
    """Collect each id's known values into the sorted array ``output_col``, omitting ids that have none.

    Values are deduplicated before the shuffle, so array size is bounded by the value column's cardinality.
    """
    values = F.sort_array(F.collect_set(spec.value)).alias(output_col)
    return read_known_rows(spark, location, spec).groupBy(spec.key).agg(values)


def join_place_cuisines(df: DataFrame, location: str) -> DataFrame:
    """Join each row to every distinct known ``cuisine`` of its ``place_id``."""
    return join_lookup(
        df, read_known_values(df.sparkSession, location, PLACE_CUISINES), "place_id"
    )


def pool_by_cuisine_set(visits: DataFrame, location: str) -> DataFrame:
    """Remap ``place_id`` to the lowest id with the same cuisine set, dropping visits to places with no known cuisine.

    There are far fewer cuisine sets than places, so aggregates per pooled place combine map-side. Then
    ``join_place_cuisines`` fans out only those aggregates, not every visit to a busy place with many cuisines.
    """
    cuisine_sets = read_value_sets(
        visits.sparkSession, location, PLACE_CUISINES, "menu"
    )
    pool_ids = cuisine_sets.groupBy("menu").agg(F.min("place_id").alias("pool"))
    place_to_pool = materialise(
        join_lookup(cuisine_sets, pool_ids, "menu").drop("menu")
    )
    return (
        join_lookup(visits, place_to_pool, "place_id")
        .drop("place_id")
        .withColumnRenamed("pool", "place_id")
    )


def has_valid_coordinates() -> Column:
    """Return a predicate for profiles whose home latitude and longitude are within valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def read_home_locations(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``latitude`` and ``longitude`` of each user with exactly one distinct valid home location."""
    profiles = read_table(spark, location, USER_PROFILES).filter(
        F.col("user_id").isNotNull() & has_valid_coordinates()
    )
    coordinates = (
        single_distinct_value(F.col(name)).cast("double").alias(name)
        for name in ("latitude", "longitude")
    )
    return profiles.groupBy("user_id").agg(*coordinates).dropna()


def read_user_budgets(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``budget`` of each user whose profiles contain exactly one of the three budget classes."""
    profiles = read_table(spark, location, USER_PROFILES).filter(
        F.col("budget").isin(*BUDGET_CLASSES)
    )
    return (
        profiles.groupBy("user_id")
        .agg(single_distinct_value(F.col("budget")).alias("budget"))
        .dropna()
    )


def to_common_list_schema(df: DataFrame, spec: ListTableSpec) -> DataFrame:
    """Convert list table rows to the common schema: ``table_name``, id, ``attr_value``."""
    return df.select(F.lit(spec.name).alias("table_name"), "*").withColumnRenamed(
        spec.value, "attr_value"
    )


def union_list_tables(
    spark: SparkSession, location: str, specs: Iterable[ListTableSpec]
) -> DataFrame:
    """Union all rows of the given list tables using the common schema."""
    return union_all(
        to_common_list_schema(read_table(spark, location, spec), spec) for spec in specs
    )
