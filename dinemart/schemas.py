"""Names, schemas and partitioning of the warehouse tables and feed landing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
STRINGS = ArrayType(StringType())

# User profile fields: twelve categorical questionnaire answers and five numeric measures.
CATEGORICAL_FIELDS = (
    "activity",
    "ambience",
    "budget",
    "dress_preference",
    "drink_level",
    "hijos",
    "interest",
    "marital_status",
    "personality",
    "religion",
    "smoker",
    "transport",
)
INTEGER_MEASURES = ("birth_year", "weight")
DECIMAL_MEASURES = ("height", "latitude", "longitude")
PROFILE_FIELDS = CATEGORICAL_FIELDS + INTEGER_MEASURES + DECIMAL_MEASURES

RATINGS = ("food_rating", "rest_rating", "service_rating")
VISIT_KEY = ("user_id", "place_id", "visit_date")
VISIT_PARTITION = ("visit_year", "visit_month", "visit_day")

# Sentinel value for an unanswered question or a list missing from the feed.
UNKNOWN = "unknown"


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Specification of a Parquet table. Partition columns come last in the schema.

    An unpartitioned table may hash-bucket its files by the ``grouped_by`` column; this is transparent to readers.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    grouped_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


@dataclass(frozen=True, kw_only=True)
class ListTableSpec(TableSpec):
    """Specification of a bridge table with one row per id and element of the documents' ``source_list`` array."""

    source_list: str

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def value(self) -> str:
        return self.columns[1]


USER_PROFILES = TableSpec(
    "user_profiles",
    struct_of(
        user_id=STRING,
        **dict.fromkeys(CATEGORICAL_FIELDS, STRING),
        **dict.fromkeys(INTEGER_MEASURES, INT),
        **dict.fromkeys(DECIMAL_MEASURES, FLOAT),
    ),
    grouped_by="user_id",
)


def _list_table(name: str, source_list: str, **columns: DataType) -> ListTableSpec:
    return ListTableSpec(
        name,
        struct_of(**columns),
        grouped_by=next(iter(columns)),
        source_list=source_list,
    )


USER_PAYMENT_METHODS = _list_table(
    "user_payment_methods",
    "user_payment_methods",
    user_id=STRING,
    payment_method=STRING,
)
USER_CUISINES = _list_table(
    "user_cuisines", "fav_cuisine", user_id=STRING, cuisine=STRING
)
PLACE_PAYMENT_METHODS = _list_table(
    "place_payment_methods", "accepted_payments", place_id=BIGINT, payment_method=STRING
)
PLACE_CUISINES = _list_table(
    "place_cuisines", "served_cuisines", place_id=BIGINT, cuisine=STRING
)
PLACE_PARKING = _list_table(
    "place_parking", "parking_type", place_id=BIGINT, parking_type=STRING
)
VISITS = TableSpec(
    "fct_visits",
    struct_of(
        user_id=STRING,
        place_id=BIGINT,
        **dict.fromkeys(RATINGS, INT),
        sales_amount=DOUBLE,
        visit_date=DATE,
        visit_time=TIMESTAMP,
        inserted_at=TIMESTAMP,
        **dict.fromkeys(VISIT_PARTITION, INT),
    ),
    partition_by=VISIT_PARTITION,
)

USER_LISTS = (USER_PAYMENT_METHODS, USER_CUISINES)
PLACE_LISTS = (PLACE_PAYMENT_METHODS, PLACE_CUISINES, PLACE_PARKING)
USER_TABLES = (USER_PROFILES, *USER_LISTS, VISITS)
WAREHOUSE_TABLES = (*USER_TABLES, *PLACE_LISTS)

# Landing tables: raw lines from the bucket's files, and documents that are parsed but not yet cleaned.
BUCKET_LINES = TableSpec(
    "bucket_lines",
    struct_of(
        object_key=STRING, line_no=BIGINT, modified_at=TIMESTAMP, line_text=STRING
    ),
)
RAW_VISIT = struct_of(
    place_id=STRING,
    **dict.fromkeys(RATINGS, STRING),
    sales_amount=STRING,
    visit_date=STRING,
)
USER_DETAILS = TableSpec(
    "user_details",
    struct_of(
        doc_id=BIGINT,
        delivered_at=TIMESTAMP,
        user_id=STRING,
        **dict.fromkeys(PROFILE_FIELDS, STRING),
        user_payment_methods=STRINGS,
        fav_cuisine=STRINGS,
        place_interaction_details=ArrayType(RAW_VISIT),
    ),
)
PLACE_DETAILS = TableSpec(
    "place_details",
    struct_of(
        doc_id=BIGINT,
        delivered_at=TIMESTAMP,
        place_id=STRING,
        accepted_payments=STRINGS,
        served_cuisines=STRINGS,
        parking_type=STRINGS,
    ),
)

# Quarantined records (with ids so the source can correct them), the source's corrections, and user erasure requests.
QUARANTINE_ENTRIES = TableSpec(
    "quarantine_entries",
    struct_of(
        entry_id=BIGINT,
        quarantined_at=TIMESTAMP,
        kind=STRING,
        entry_text=STRING,
        outcome=STRING,
    ),
    grouped_by="entry_id",
)
QUARANTINE_CORRECTIONS = TableSpec(
    "quarantine_corrections",
    struct_of(
        correction_id=BIGINT, entry_id=BIGINT, corrected_at=TIMESTAMP, entry_text=STRING
    ),
)
ERASURE_REQUESTS = TableSpec(
    "erasure_requests", struct_of(user_id=STRING, requested_at=TIMESTAMP)
)
