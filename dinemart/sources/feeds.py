"""Schemas, parsing and line validation for the two JSON Lines feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dinemart.functions.json_text import is_blank, is_object, parse_object
from dinemart.functions.numbers import parse_place_id
from dinemart.schemas import (
    PLACE_DETAILS,
    PROFILE_FIELDS,
    STRING,
    STRINGS,
    USER_DETAILS,
    TableSpec,
    struct_of,
)

PENDING_PREFIX = "pending/"

ACCEPTED, BLANK = "accepted", "blank"
NOT_JSON_OBJECT = "not_json_object"
BAD_LIST = "bad_list"
BAD_KEY = "bad_key"


@dataclass(frozen=True)
class Feed:
    """A JSON document feed. Its fields must be in the same order as its landing table's columns."""

    name: str
    file_name: str
    json_schema: StructType
    landing: TableSpec
    typed_key: Callable[[], Column]

    @property
    def document_schema(self) -> StructType:
        """The landing table's schema without the ingestion metadata columns."""
        return StructType(
            [f for f in self.landing.schema if f.name not in ("doc_id", "delivered_at")]
        )

    def has_file_name(self) -> Column:
        """Return a predicate for rows whose ``object_key`` is a file of this feed."""
        return F.col("object_key").endswith(f"/{self.file_name}")

    def is_pending(self) -> Column:
        """Return a predicate for rows whose ``object_key`` is a pending file of this feed."""
        return F.col("object_key").startswith(PENDING_PREFIX) & self.has_file_name()


# File and field names match the source systems. All scalar values are declared as strings.
USER_FEED = Feed(
    name="users",
    file_name="userDetails.json",
    json_schema=struct_of(
        userId=STRING,
        **dict.fromkeys(PROFILE_FIELDS, STRING),
        userPaymentMethods=STRINGS,
        favCuisine=STRINGS,
        placeInteractionDetails=ArrayType(
            struct_of(
                placeID=STRING,
                foodRating=STRING,
                restRating=STRING,
                serviceRating=STRING,
                salesAmount=STRING,
                visitDate=STRING,
            )
        ),
    ),
    landing=USER_DETAILS,
    typed_key=lambda: F.col("user_id"),
)
PLACE_FEED = Feed(
    name="places",
    file_name="placeDetails.json",
    json_schema=struct_of(
        placeId=STRING,
        acceptedPayments=STRINGS,
        servedCuisines=STRINGS,
        parkingType=STRINGS,
    ),
    landing=PLACE_DETAILS,
    typed_key=lambda: parse_place_id(F.col("place_id")),
)
FEEDS = (USER_FEED, PLACE_FEED)


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``line_text`` and add the raw document columns and a validation ``verdict``.

    The verdict is the first that applies: ``blank``; ``not_json_object``; ``bad_list``, when an array
    field has another type or a visit is not an object; ``bad_key``; and otherwise ``accepted``.
    """
    line = F.col("line_text")
    document = F.col("_document")
    # The generator (explode) blocks predicate pushdown, which would repeat the parse for downstream filters.
    parsed_df = lines_df.withColumn(
        "_document", F.explode(F.array(parse_object(line, feed.json_schema)))
    )
    fields = {
        column.name: document[field.name].cast(column.dataType)
        for field, column in zip(feed.json_schema, feed.document_schema, strict=True)
    }
    verdict = (
        F.when(
            document.isNotNull(),
            F.when(feed.typed_key().isNull(), BAD_KEY).otherwise(ACCEPTED),
        )
        .when(is_blank(line), BLANK)
        .when(is_object(line), BAD_LIST)
        .otherwise(NOT_JSON_OBJECT)
    )
    return (
        parsed_df.withColumns(fields).withColumn("verdict", verdict).drop("_document")
    )


def parse_lines_for_load(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the lines and add a ``doc_id``, keeping ``line_text`` only for lines that will be quarantined."""
    # Line numbers are not available, so a hash of the text serves as a deterministic tiebreaker.
    load_columns = {
        "doc_id": F.xxhash64("line_text"),
        "line_text": F.when(should_quarantine(), F.col("line_text")),
    }
    return parse_lines(lines_df, feed).withColumns(load_columns)


def should_quarantine() -> Column:
    """Return a predicate for parsed lines that should be quarantined."""
    return ~F.col("verdict").isin(ACCEPTED, BLANK)
