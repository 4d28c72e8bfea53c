"""Denormalised wide and nested warehouse exports for systems that do not support joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    total_sales,
    valid_rating,
)
from dinemart.functions.text import is_known, single_distinct_value
from dinemart.operators.joins import join_lookup
from dinemart.operators.monthly import MonthlyPartitioner, pack_as_json
from dinemart.operators.ranking import with_running_totals
from dinemart.plans.views import union_list_tables, read_visits_with_non_null
from dinemart.schemas import (
    CATEGORICAL_FIELDS,
    PLACE_CUISINES,
    PLACE_PARKING,
    PLACE_PAYMENT_METHODS,
    USER_LISTS,
    USER_PROFILES,
    VISIT_PARTITION,
    ListTableSpec,
)
from dinemart.session import checkpoint, new_scratch_path
from dinemart.sources.outputs import write_report
from dinemart.sources.tables import read_table

VISITS_PER_PAGE = 100


def user_documents_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write one JSON document per user with their preferences and all their visits, and read them back.

    Each document must fit in a single row. Visits are collected and sorted per day across many tasks,
    so the writing task only has to concatenate the daily arrays. Use ``user_visit_pages_export`` when
    a user's history is too large for one row.
    """
    is_complete = F.col("place_id").isNotNull() & F.col("visit_date").isNotNull()
    daily_visits = (
        read_visits_with_non_null(spark, location, "user_id")
        .groupBy("user_id", "visit_date")
        .agg(
            F.sort_array(
                F.collect_list(F.when(is_complete, _build_visit_struct()))
            ).alias("visits")
        )
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("visit_date", "visits")))
    histories = daily_visits.groupBy("user_id").agg(
        F.flatten(sorted_days["visits"]).alias("visits")
    )
    list_specs = {spec.source_list: spec for spec in reversed(USER_LISTS)}
    documents = (
        _collect_value_lists(spark, location, list_specs)
        .join(histories, "user_id", "full")
        .select(
            "user_id",
            *(_coalesce_to_empty_array(name) for name in (*list_specs, "visits")),
        )
    )
    return _write_documents(documents, output)


def user_visit_pages_export(
    spark: SparkSession,
    location: str,
    page_size: int = VISITS_PER_PAGE,
    output: str | None = None,
) -> DataFrame:
    """Write each user's visits as numbered JSON pages of at most ``page_size`` visits, and read them back.

    Concatenating a user's pages gives the ``visits`` array of their full document. No task has to hold
    or sort all of a user's visits, so there is no limit on history length.
    """
    if page_size < 1:
        raise ValueError(f"a page holds at least one visit, got {page_size}")
    # The order of identical visits does not matter; the row id only lets them span multiple tasks.
    visits = read_visits_with_non_null(
        spark, location, "user_id", "place_id", "visit_date"
    ).select(
        "user_id",
        _build_visit_struct().alias("visit"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    numbered = with_running_totals(
        checkpoint(visits), ["user_id"], ["visit", "row_id"], {"position": F.lit(1)}
    )

    def to_page_number(position_column: str) -> Column:
        return F.ceil(F.col(position_column) / page_size)

    pages = numbered.groupBy(
        "user_id",
        to_page_number("position").alias("page_no"),
        to_page_number("position_overall").alias("page_count"),
    ).agg(F.sort_array(F.collect_list("visit")).alias("visits"))
    return _write_documents(pages, output)


def place_directory(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write one row per place with its cuisines, payment methods, parking and visit statistics."""
    rating = valid_rating("rest_rating")
    visit_stats = (
        read_visits_with_non_null(spark, location, "place_id")
        .groupBy("place_id")
        .agg(
            F.count("*").alias("visit_count"),
            F.count_distinct("user_id").alias("guest_count"),
            total_sales().alias("total_sales"),
            F.avg(rating).alias("avg_rating"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )
    list_specs = {
        "cuisines": PLACE_CUISINES,
        "payment_methods": PLACE_PAYMENT_METHODS,
        "parking_types": PLACE_PARKING,
    }
    directory = (
        _collect_value_lists(spark, location, list_specs)
        .join(visit_stats, "place_id", "full")
        .withColumns({name: _coalesce_to_empty_array(name) for name in list_specs})
        .withColumns(
            {name: coalesce_zero(name) for name in ("visit_count", "guest_count")}
        )
    )
    return write_report(directory, output)


def visit_wide_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write every visit enriched with user profile, user preferences and place attributes, partitioned by day.

    Users and places are first aggregated to one row each, so the joins neither duplicate nor drop visits.
    An attribute is null if a user's profiles conflict on it, and arrays hold the distinct known values.
    """
    profile_columns = (*CATEGORICAL_FIELDS, "birth_year")
    user_specs = {spec.source_list: spec for spec in reversed(USER_LISTS)}
    place_specs = {
        spec.source_list: spec for spec in (PLACE_CUISINES, PLACE_PAYMENT_METHODS)
    }
    place_specs["parking_types"] = PLACE_PARKING
    profiles = read_table(spark, location, USER_PROFILES).dropna(subset="user_id")
    users = profiles.groupBy("user_id").agg(
        *(single_distinct_value(F.col(name)).alias(name) for name in profile_columns)
    )
    users = users.join(
        _collect_value_lists(spark, location, user_specs), "user_id", "full"
    )

    visits = read_visits_with_non_null(spark, location).drop("inserted_at")
    packed_places, place_struct = pack_as_json(
        _collect_value_lists(spark, location, place_specs), "place_id", "place"
    )
    with_places = join_lookup(
        visits, packed_places.hint("shuffle_hash"), "place_id", "left"
    )
    joined = (
        MonthlyPartitioner(visits)
        .with_guests(with_places, users)
        .withColumn("place", place_struct)
        .select("*", "place.*")
    )
    array_columns = map(_coalesce_to_empty_array, (*user_specs, *place_specs))
    wide = joined.select(*visits.columns, *profile_columns, *array_columns)
    return write_report(wide, output, VISIT_PARTITION, is_arranged=True).drop(
        *VISIT_PARTITION
    )


def _build_visit_struct() -> Column:
    return F.struct(
        "visit_date",
        "place_id",
        "rest_rating",
        valid_sales_amount().alias("sales_amount"),
    )


def _write_documents(documents: DataFrame, output: str | None) -> DataFrame:
    spark = documents.sparkSession
    output = output or new_scratch_path(spark, "documents")
    documents.write.json(output)
    return spark.read.schema(documents.schema).json(output)


def _collect_value_lists(
    spark: SparkSession, location: str, list_specs: dict[str, ListTableSpec]
) -> DataFrame:
    """Return one row per id in any of the tables, with each table's distinct known values as a sorted array."""
    (key,) = {spec.key for spec in list_specs.values()}

    def collect_known_values(spec: ListTableSpec) -> Column:
        is_known_table_value = (F.col("table_name") == spec.name) & is_known(
            "attr_value"
        )
        return F.sort_array(
            F.collect_set(F.when(is_known_table_value, F.col("attr_value")))
        )

    rows = union_list_tables(spark, location, list_specs.values()).dropna(subset=key)
    return rows.groupBy(key).agg(
        *(collect_known_values(spec).alias(name) for name, spec in list_specs.items())
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array()).alias(column)
