"""Roll back the visit loads in a time range.

Visit loads are first-write-wins, so bad rows must be removed before corrections can be loaded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.times import timestamp_literal
from dinemart.operators.joins import union_all
from dinemart.plans.maintenance.changes import (
    files_changed,
    partition_figures,
    sum_row_counts,
    sum_partition_sales,
)
from dinemart.schemas import STRING, VISIT_PARTITION, VISITS, TableSpec, struct_of
from dinemart.session import materialise
from dinemart.sources.warehouse import Warehouse

WITHDRAWN_VISITS = TableSpec(
    "withdrawn_visits",
    struct_of(**{field.name: field.dataType for field in VISITS.schema}, period=STRING),
    partition_by=(*VISIT_PARTITION, "period"),
)


def roll_back_loads(
    spark: SparkSession, location: str, start: datetime, end: datetime
) -> None:
    """Move the visits inserted in ``[start, end)`` to ``withdrawn_visits``.

    Rows are archived before they are removed from the visit table, and only affected partitions are rewritten.
    Both steps overwrite whole partitions, so the job is safe to rerun after an interruption at any point.
    """
    warehouse = Warehouse(spark, location)
    visits = warehouse.table(VISITS)
    archive = warehouse.ensure_table(WITHDRAWN_VISITS)
    inserted_at = F.col("inserted_at")
    is_in_period = (
        (inserted_at >= timestamp_literal(start))
        & (inserted_at < timestamp_literal(end))
    ).eqNullSafe(True)
    partitions = visits.parts_of(visits.read().filter(is_in_period))
    partition_rows = visits.read_parts(partitions)
    period = f"{start:%Y%m%dT%H%M%S.%f}-{end:%Y%m%dT%H%M%S.%f}"
    withdrawn = partition_rows.filter(is_in_period).withColumn("period", F.lit(period))
    archive.replace_parts(
        (f"{partition}/period={period}" for partition in partitions), withdrawn
    )
    visits.replace_parts(partitions, partition_rows.filter(~is_in_period))


def visit_load_rollback(
    spark: SparkSession,
    snapshot: str,
    start: datetime = datetime(2020, 5, 11),
    end: datetime = datetime(2020, 5, 12),
) -> DataFrame:
    """Dry-run a rollback on a copy of the visits and report withdrawn and remaining totals per partition."""
    warehouse = Warehouse.scratch_copy(spark, snapshot, [VISITS])
    stats_before = materialise(partition_figures(warehouse.read(VISITS), "before"))
    roll_back_loads(spark, warehouse.location, start, end)
    stats_withdrawn = partition_figures(warehouse.read(WITHDRAWN_VISITS), "withdrawn")
    return (
        union_all(
            [
                stats_before,
                stats_withdrawn,
                partition_figures(warehouse.read(VISITS), "after"),
            ]
        )
        .groupBy(*VISIT_PARTITION)
        .agg(
            sum_row_counts("withdrawn"),
            sum_row_counts("after"),
            sum_partition_sales("withdrawn"),
            sum_partition_sales("after"),
            files_changed(),
        )
    )
