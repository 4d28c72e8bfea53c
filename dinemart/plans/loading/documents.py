"""Transform raw documents into warehouse rows. This module does not read or write tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.numbers import parse_decimal, parse_place_id, parse_whole
from dinemart.functions.text import clean_answer, clean_list_value
from dinemart.functions.times import (
    parse_utc_moment,
    parse_written_date,
    timestamp_literal,
)
from dinemart.operators.ranking import Order, first_per_group
from dinemart.schemas import (
    CATEGORICAL_FIELDS,
    DECIMAL_MEASURES,
    RATINGS,
    UNKNOWN,
    VISIT_KEY,
    VISITS,
    INTEGER_MEASURES,
    ListTableSpec,
)

VALID_VERDICT = "ok"

# Sort order for deduplicating visits within a batch; the first row is kept.
EARLIEST_VISIT_ORDER = ("visit_time", "doc_id", "visit_no")


def filter_users_with_id(documents: DataFrame) -> DataFrame:
    """Return user documents with a non-null ``user_id``. IDs are stored and compared without normalisation."""
    return documents.filter(F.col("user_id").isNotNull())


def filter_places_with_id(documents: DataFrame) -> DataFrame:
    """Parse ``place_id`` as a number and drop place documents without a valid ID."""
    parsed = documents.withColumn("place_id", parse_place_id(F.col("place_id")))
    return parsed.filter(F.col("place_id").isNotNull())


def build_profile_rows(users: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build one cleaned, typed profile row per document, retaining ``passthrough_cols``."""
    return users.select(
        "user_id",
        *(clean_answer(F.col(name)).alias(name) for name in CATEGORICAL_FIELDS),
        *(parse_whole(F.col(name)).alias(name) for name in INTEGER_MEASURES),
        *(parse_decimal(F.col(name), "float").alias(name) for name in DECIMAL_MEASURES),
        *passthrough_cols,
    )


def list_rows(
    documents: DataFrame, spec: ListTableSpec, *passthrough_cols: str
) -> DataFrame:
    """Explode a list into one row per element. A null list yields one ``unknown`` row; an empty list yields none."""
    elements = F.coalesce(spec.source_list, F.array(F.lit(UNKNOWN)))
    exploded = documents.select(
        spec.key, F.explode(elements).alias(spec.value), *passthrough_cols
    )
    return exploded.withColumn(spec.value, clean_list_value(F.col(spec.value)))


def parse_visits(users: DataFrame) -> DataFrame:
    """Explode visit lists into typed rows, each with a validation ``verdict`` and the ``raw`` source record."""
    raw = F.col("raw")
    exploded = users.select(
        "doc_id",
        "delivered_at",
        "user_id",
        F.posexplode("place_interaction_details").alias("index", "raw"),
    )
    parsed = exploded.select(
        "doc_id",
        "delivered_at",
        (F.col("index") + 1).alias("visit_no"),
        "user_id",
        parse_place_id(raw["place_id"]).alias("place_id"),
        *(parse_whole(raw[name]).alias(name) for name in RATINGS),
        parse_decimal(raw["sales_amount"]).alias("sales_amount"),
        parse_written_date(raw["visit_date"]).alias("visit_date"),
        parse_utc_moment(raw["visit_date"]).alias("visit_time"),
        "raw",
    )
    verdict = (
        F.when(F.col("user_id").isNull(), "no_user")
        .when(F.col("place_id").isNull(), "bad_place")
        .when(F.col("visit_date").isNull(), "bad_date")
        .otherwise(VALID_VERDICT)
    )
    return parsed.withColumn("verdict", verdict)


def one_per_visit(visits: DataFrame, order_by: Order) -> DataFrame:
    """Return valid visits deduplicated by user, place and date, keeping the first row by ``order_by``."""
    return first_per_group(
        visits.filter(F.col("verdict") == VALID_VERDICT).drop("raw"),
        VISIT_KEY,
        order_by,
    )


def derive_visit_partition_columns() -> dict[str, Column]:
    """Return the year, month and day partition columns derived from ``visit_date``."""
    return {
        "visit_year": F.year("visit_date"),
        "visit_month": F.month("visit_date"),
        "visit_day": F.dayofmonth("visit_date"),
    }


def build_fact_rows(visits: DataFrame, load_time: datetime) -> DataFrame:
    """Project parsed visits onto the visit table schema, setting ``inserted_at`` to ``load_time``."""
    fact_rows = visits.withColumns(
        {
            "inserted_at": timestamp_literal(load_time),
            **derive_visit_partition_columns(),
        }
    )
    return fact_rows.select(*VISITS.columns)
