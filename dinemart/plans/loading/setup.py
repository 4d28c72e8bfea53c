"""Initialise or reset the warehouse and register it in a catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dinemart.plans.maintenance.side_tables import SIDE_TABLES
from dinemart.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    VISITS,
    WAREHOUSE_TABLES,
    TableSpec,
    struct_of,
)
from dinemart.session import run_concurrently
from dinemart.sources.catalog import register_tables
from dinemart.sources.outputs import build_job_summary
from dinemart.sources.warehouse import QUARANTINE, Warehouse

_DESCRIPTION_SCHEMA = struct_of(
    table_name=STRING,
    column_name=STRING,
    column_no=INT,
    type_name=STRING,
    is_partition=BOOLEAN,
    row_count=BIGINT,
)


def initialise_warehouse(
    spark: SparkSession, location: str, database: str | None = None
) -> None:
    """Drop and recreate the seven tables at ``location``, deleting all their data.

    Also truncates the quarantine, intake log, ledgers and streaming reports, and resets every stream, so old
    data cannot reappear. If ``database`` is given, the tables are re-registered in the catalog.
    """
    warehouse = Warehouse(spark, location)
    derived_tables = [
        table
        for table in map(warehouse.table, (QUARANTINE, *SIDE_TABLES))
        if table.exists()
    ]
    run_concurrently(
        spark,
        [
            table.create
            for table in (*map(warehouse.table, WAREHOUSE_TABLES), *derived_tables)
        ],
    )
    warehouse.restart_streams()
    if database:
        register_tables(spark, location, database)


def attach_warehouse(spark: SparkSession, location: str, database: str) -> None:
    """Register an externally written warehouse and invalidate its visit index, as rows may be in the wrong partition."""
    register_tables(spark, location, database)
    Warehouse(spark, location).table(VISITS).distrust_index()


def describe_warehouse(spark: SparkSession, database: str) -> DataFrame:
    """Return one row of catalog metadata per column of the seven tables, with each table's row count."""

    def describe_table(spec: TableSpec) -> list[tuple]:
        qualified_name = f"{database}.{spec.name}"
        row_count = spark.table(qualified_name).count()
        return [
            (
                spec.name,
                column.name,
                position,
                column.dataType.removesuffix("_ntz"),
                column.isPartition,
                row_count,
            )
            for position, column in enumerate(
                spark.catalog.listColumns(qualified_name), start=1
            )
        ]

    descriptions = run_concurrently(
        spark, [partial(describe_table, spec) for spec in WAREHOUSE_TABLES]
    )
    return build_job_summary(
        spark,
        (row for description in descriptions for row in description),
        _DESCRIPTION_SCHEMA,
    )
