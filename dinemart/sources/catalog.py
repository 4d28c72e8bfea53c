"""Register warehouse tables in the session catalog for SQL users and keep their metadata in sync."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dinemart.schemas import WAREHOUSE_TABLES, TableSpec
from dinemart.sources.layout import HIVE_DEFAULT_PARTITION
from dinemart.sources.storage import StoragePath

log = logging.getLogger(__name__)

# Warehouse subdirectory with one empty marker file per database in which the tables were registered.
_REGISTRATION_MARKER = "_listed_in"

# Source-system table and column names, where they differ from the warehouse names.
_FEED_TABLE_NAMES = {
    "user_profiles": "users",
    "fct_visits": "fct_user_place_interaction",
}
_FEED_COLUMN_NAMES = {
    "user_profiles": {"user_id": "userId"},
    "user_payment_methods": {
        "user_id": "userId",
        "payment_method": "userPaymentMethods",
    },
    "user_cuisines": {"user_id": "userId", "cuisine": "favCuisine"},
    "place_payment_methods": {
        "place_id": "placeId",
        "payment_method": "acceptedPayments",
    },
    "place_cuisines": {"place_id": "placeId", "cuisine": "servedCuisines"},
    "place_parking": {"place_id": "placeId", "parking_type": "parkingType"},
    "fct_visits": {
        "user_id": "userId",
        "place_id": "placeID",
        "food_rating": "foodRating",
        "rest_rating": "restRating",
        "service_rating": "serviceRating",
        "sales_amount": "salesAmount",
        "visit_date": "visitDate",
        "visit_time": "visitDateTime",
        "inserted_at": "insertedDateTime",
        "visit_year": "year",
        "visit_month": "month",
        "visit_day": "day",
    },
}


def table_path(location: str, spec: TableSpec) -> str:
    return f"{location.rstrip('/')}/{spec.name}.parquet"


def register_tables(spark: SparkSession, location: str, database: str) -> None:
    """Register the seven tables at ``location`` as external tables in ``database``, without touching data files.

    Existing entries with the same names are replaced. A managed table is renamed, since dropping it would
    delete its files.
    """
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "%s ends with this process; set spark.sql.catalogImplementation=hive to keep it",
            database,
        )
    _create_database(spark, location, database)
    StoragePath(spark, f"{location}/{_REGISTRATION_MARKER}/{database}").write_text()
    for spec in WAREHOUSE_TABLES:
        name = f"{database}.{spec.name}"
        sql_args = {
            "name": name,
            "aside": f"{name}_outdated",
            "path": table_path(location, spec),
        }
        if _describe_table(spark, name).get("type") == "MANAGED":
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) RENAME TO IDENTIFIER(:aside)", sql_args
            )
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
        partition_clause = f"PARTITIONED BY ({', '.join(spec.partition_by)})"
        layout = (
            partition_clause
            if spec.partition_by
            else "OPTIONS (recursiveFileLookup 'true')"
        )
        columns = spec.schema.toDDL()
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns}) USING PARQUET {layout} LOCATION :path",
            sql_args,
        )
        _refresh_table(spark, name, spec, None)


def get_catalog_names(spark: SparkSession, location: str, spec: TableSpec) -> list[str]:
    """Return the qualified names under which a table at ``location`` is registered in the session catalog."""
    names = (
        f"{database}.{spec.name}"
        for database in StoragePath(spark, f"{location}/{_REGISTRATION_MARKER}").names()
    )
    paths = {
        name: path
        for name in names
        if (path := _describe_table(spark, name).get("location"))
    }
    target = table_path(location, spec)
    return [
        name
        for name, path in paths.items()
        if StoragePath(spark, path).uri() == StoragePath(spark, target).uri()
    ]


def sync_catalog(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    partitions: Sequence[str] | None,
) -> None:
    """Add the written ``partitions`` to the catalog and refresh the table. Pass None to resync all partitions."""
    for name in get_catalog_names(spark, location, spec):
        _refresh_table(spark, name, spec, partitions)


def register_feed_views(
    spark: SparkSession, location: str, database: str, view_database: str
) -> None:
    """Create views in ``view_database`` that expose the tables of ``database`` under their source-system names.

    Timestamps are exposed as plain ``timestamp`` so that queries can cast them to seconds. Use a UTC session.
    """
    _create_database(spark, location, view_database)
    for spec in WAREHOUSE_TABLES:
        aliases = _FEED_COLUMN_NAMES[spec.name]
        columns = ", ".join(
            f"CAST({field.name} AS {field.dataType.simpleString().removesuffix('_ntz')}) "
            f"AS {aliases.get(field.name, field.name)}"
            for field in spec.schema
        )
        view = _FEED_TABLE_NAMES.get(spec.name, spec.name)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_database}.{view} AS SELECT {columns} FROM {database}.{spec.name}"
        )


def _create_database(spark: SparkSession, location: str, name: str) -> None:
    path = f"{location.rstrip('/')}/_{name}.db"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {"name": name, "path": path},
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    if not spark.catalog.tableExists(name):
        return {}
    return json.loads(
        spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        ).first()[0]
    )


def _refresh_table(
    spark: SparkSession, name: str, spec: TableSpec, partitions: Sequence[str] | None
) -> None:
    if spec.partition_by and partitions is None:
        spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    elif spec.partition_by and partitions:
        partition_specs = (
            path.replace("/", ", ").replace(HIVE_DEFAULT_PARTITION, "NULL")
            for path in partitions
        )
        partition_clauses = " ".join(
            f"PARTITION ({values})" for values in partition_specs
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_clauses}",
            {"name": name},
        )
    spark.catalog.refreshTable(name)
