"""Trial runs that query a scratch warehouse only by table name through the catalog, as a SQL user would."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import union_all
from dinemart.plans.loading.jobs import load_documents
from dinemart.plans.loading.setup import (
    attach_warehouse,
    describe_warehouse,
    initialise_warehouse,
)
from dinemart.plans.loading.trials import TRIAL_LOAD_TIME
from dinemart.plans.maintenance.changes import sum_row_counts
from dinemart.plans.views import read_landed_users
from dinemart.schemas import PLACE_DETAILS, VISIT_PARTITION, WAREHOUSE_TABLES, TableSpec
from dinemart.session import materialise
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse


def warehouse_init(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reset a populated scratch warehouse and describe the columns of its seven empty tables."""
    # Skip partitioning the copy, since its rows are about to be dropped.
    unpartitioned_specs = [
        replace(spec, partition_by=(), grouped_by=None) for spec in WAREHOUSE_TABLES
    ]
    warehouse = Warehouse.scratch_copy(spark, snapshot, unpartitioned_specs)
    with _temporary_database(spark) as database:
        initialise_warehouse(spark, warehouse.location, database)
        return describe_warehouse(spark, database)


def warehouse_catalog_attach(spark: SparkSession, snapshot: str) -> DataFrame:
    """Register copies of the seven tables in a new database and return their columns, row and partition counts."""
    warehouse = Warehouse.scratch_copy(spark, snapshot, WAREHOUSE_TABLES)

    def describe_table(spec: TableSpec) -> DataFrame:
        name = f"{database}.{spec.name}"
        partition_count = (
            spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}).count()
            if spec.partition_by
            else 0
        )
        return spark.table(name).agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(spark.table(name).columns).alias("column_names"),
            F.count("*").alias("row_count"),
            F.lit(partition_count).cast("long").alias("partition_count"),
        )

    with _temporary_database(spark) as database:
        attach_warehouse(spark, warehouse.location, database)
        return materialise(union_all(map(describe_table, WAREHOUSE_TABLES)))


def catalog_visible_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Load all landed documents into catalog tables and count rows before and after, without an explicit refresh."""
    warehouse = Warehouse.scratch_copy(spark, snapshot, WAREHOUSE_TABLES)

    def count_rows(label: str) -> DataFrame:
        return materialise(
            union_all(
                spark.table(f"{database}.{spec.name}")
                .groupBy(*spec.partition_by)
                .agg(
                    F.lit(spec.name).alias("table_name"),
                    F.count("*").alias(f"rows_{label}"),
                )
                for spec in WAREHOUSE_TABLES
            )
        )

    with _temporary_database(spark) as database:
        attach_warehouse(spark, warehouse.location, database)
        counts_before = count_rows("before")
        users = read_landed_users(spark, snapshot)
        places = read_table(spark, snapshot, PLACE_DETAILS)
        load_documents(users, places, warehouse.location, database, TRIAL_LOAD_TIME)
        combined = union_all([counts_before, count_rows("after")])
    return combined.groupBy("table_name", *VISIT_PARTITION).agg(
        sum_row_counts("before"), sum_row_counts("after")
    )


@contextmanager
def _temporary_database(spark: SparkSession) -> Iterator[str]:
    name = f"trial_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql("DROP DATABASE IF EXISTS IDENTIFIER(:name) CASCADE", {"name": name})
