"""Repair the visit table after overlapping or faulty loads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.ranking import first_per_group
from dinemart.plans.loading.documents import derive_visit_partition_columns
from dinemart.plans.loading.load import LoadRun
from dinemart.schemas import RATINGS, VISIT_KEY, VISITS
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse

_FIRST_WRITTEN_ORDER = ("inserted_at", "visit_time", "sales_amount", *RATINGS)


def deduplicate_stored_visits(visits: DataFrame) -> DataFrame:
    """Return the earliest inserted row per visit key, dropping rows with a null user, place or date."""
    order = [F.asc_nulls_last(column) for column in _FIRST_WRITTEN_ORDER]
    return first_per_group(visits.dropna(subset=VISIT_KEY), VISIT_KEY, order)


def repair_visits(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    run_time: datetime | None = None,
) -> None:
    """Deduplicate visits (first write wins), correct their date partitions and quarantine rows with null keys.

    Null-key rows are quarantined before they are removed from the table. If ``target`` is given, the
    results are written there and ``location`` is unchanged. The target must not have a visit table yet.
    """
    run = LoadRun(Warehouse(spark, target or location), run_time)
    table = run.warehouse.table(VISITS)
    if target and table.exists():
        raise FileExistsError(f"{table.path} exists already")
    visits = read_table(spark, location, VISITS)
    has_null_key = (
        F.col("user_id").isNull()
        | F.col("place_id").isNull()
        | F.col("visit_date").isNull()
    )
    null_key_rows = visits.filter(has_null_key).select(
        F.lit(VISITS.name).alias("origin"),
        F.lit("null_key").alias("reason"),
        F.to_json(
            F.struct(*VISITS.columns),
            {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        ).alias("record"),
    )
    # A rerun finds no null-key rows and must not overwrite those quarantined by the first run.
    if not null_key_rows.isEmpty():
        run.warehouse.quarantine(null_key_rows, "stored_visits", run.load_id)
    write = table.create if target else table.replace
    write(
        deduplicate_stored_visits(visits).withColumns(derive_visit_partition_columns())
    )


def fact_partition_repair(spark: SparkSession, snapshot: str) -> DataFrame:
    """Write a snapshot's repaired visits to a new warehouse and return the resulting table."""
    warehouse = Warehouse.scratch(spark)
    repair_visits(spark, snapshot, target=warehouse.location)
    return warehouse.read(VISITS)
