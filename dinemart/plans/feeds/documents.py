"""Data quality, change detection and history reports on the landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import parse_decimal, parse_whole
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import first_per_group
from dinemart.plans.loading.documents import (
    filter_places_with_id,
    filter_users_with_id,
    list_rows,
    build_profile_rows,
    parse_visits,
)
from dinemart.plans.views import (
    read_landed_users,
    to_common_list_schema,
    union_list_tables,
)
from dinemart.schemas import (
    CATEGORICAL_FIELDS,
    PLACE_DETAILS,
    PLACE_LISTS,
    PROFILE_FIELDS,
    USER_DETAILS,
    INTEGER_MEASURES,
)
from dinemart.session import checkpoint
from dinemart.sources.outputs import write_report
from dinemart.sources.tables import read_table


def visits_typed_and_checked(spark: SparkSession, location: str) -> DataFrame:
    """Return every delivered visit with typed columns, its source document, position and validation result."""
    return parse_visits(read_landed_users(spark, location)).drop("delivered_at", "raw")


def user_field_quality(spark: SparkSession, location: str) -> DataFrame:
    """Report null, blank, placeholder and unparsable counts for each profile field in the raw user feed."""
    field, value = F.col("field_name"), F.col("value")
    unpivoted = read_table(spark, location, USER_DETAILS).unpivot(
        [], list(PROFILE_FIELDS), "field_name", "value"
    )
    all_fields = spark.range(1).select(
        F.explode(F.lit(list(PROFILE_FIELDS))).alias("field_name"),
        F.lit(0).alias("documents"),
    )
    # Aggregate first so each distinct value is validated once, however many documents contain it.
    value_counts = union_all(
        [
            unpivoted.groupBy(field, value).agg(F.count("*").alias("documents")),
            all_fields,
        ]
    )

    def count_documents_where(condition):
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    is_unparsable = value.isNotNull() & F.when(
        field.isin(*INTEGER_MEASURES), parse_whole(value).isNull()
    ).otherwise(parse_decimal(value, "float").isNull())
    return value_counts.groupBy(field).agg(
        F.sum("documents").alias("doc_count"),
        count_documents_where(value.isNull()).alias("null_count"),
        count_documents_where(F.trim(value) == "").alias("blank_count"),
        count_documents_where(value.contains("?")).alias("placeholder_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        F.when(
            ~field.isin(*CATEGORICAL_FIELDS), count_documents_where(is_unparsable)
        ).alias("unparsable_count"),
    )


def user_profile_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each user's cleaned categorical fields, which the upsert overwrites.

    Only the last document per user and delivery is kept, so window partitions hold one row per delivery.
    """
    documents = filter_users_with_id(read_table(spark, location, USER_DETAILS))
    profiles = build_profile_rows(documents, "delivered_at", "doc_id").select(
        "user_id",
        "delivered_at",
        "doc_id",
        F.struct(*CATEGORICAL_FIELDS).alias("answers"),
    )
    latest_per_delivery = first_per_group(
        profiles, ["user_id", "delivered_at"], [F.desc("doc_id")]
    )
    user_window = Window.partitionBy("user_id").orderBy("delivered_at")
    is_change = ~F.col("answers").eqNullSafe(F.lag("answers").over(user_window))
    versions = (
        latest_per_delivery.withColumn("is_change", is_change)
        .filter("is_change")
        .select(
            "user_id",
            F.row_number().over(user_window).alias("version_no"),
            F.col("delivered_at").alias("valid_from"),
            F.lead("delivered_at").over(user_window).alias("valid_to"),
            "answers.*",
        )
    )
    return write_report(versions, output)


def place_attribute_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the payment methods, cuisines and parking types a load would add to or remove from each place."""
    places = filter_places_with_id(read_table(spark, location, PLACE_DETAILS))
    incoming = union_all(
        to_common_list_schema(list_rows(places, spec), spec) for spec in PLACE_LISTS
    )
    key_cols = ["table_name", "place_id"]
    existing = join_lookup(
        union_list_tables(spark, location, PLACE_LISTS),
        incoming.select(*key_cols).distinct(),
        key_cols,
        "left_semi",
    )
    combined = union_all(
        [
            incoming.withColumn("is_new", F.lit(True)),
            existing.withColumn("is_new", F.lit(False)),
        ]
    )
    change_kind = F.when(F.bool_and("is_new"), "added").when(
        ~F.bool_or("is_new"), "removed"
    )
    return (
        combined.groupBy(*key_cols, "attr_value")
        .agg(change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
    )


def place_attribute_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the validity periods of each place's payment methods, cuisines and parking types.

    A period ends at the first delivery whose list omits the value; ``valid_to`` is null for current values.
    As in the load, an empty list does not overwrite anything. Window partitions hold one row per delivery.
    """
    places = filter_places_with_id(read_table(spark, location, PLACE_DETAILS))
    incoming = union_all(
        to_common_list_schema(list_rows(places, spec, "delivered_at"), spec)
        for spec in PLACE_LISTS
    )
    attributes = checkpoint(incoming.distinct())
    key_cols = ["table_name", "place_id"]
    next_delivery = F.lead("delivered_at").over(
        Window.partitionBy(*key_cols).orderBy("delivered_at")
    )
    deliveries = (
        attributes.drop("attr_value")
        .distinct()
        .withColumn("replaced_at", next_delivery)
    )

    attribute_window = Window.partitionBy(*key_cols, "attr_value").orderBy(
        "delivered_at"
    )
    is_period_start = (
        ~F.lag("replaced_at").over(attribute_window).eqNullSafe(F.col("delivered_at"))
    )
    periods = (
        join_lookup(attributes, deliveries, [*key_cols, "delivered_at"])
        .withColumn("opens", is_period_start)
        .withColumn("period", F.count_if("opens").over(attribute_window))
        .groupBy(*key_cols, "attr_value", "period")
        .agg(
            F.min("delivered_at").alias("valid_from"),
            F.max_by("replaced_at", "delivered_at").alias("valid_to"),
        )
    )
    return write_report(periods.drop("period"), output)
