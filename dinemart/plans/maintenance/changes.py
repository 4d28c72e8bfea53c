"""Partition statistics for comparing the visit table's files before and after a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
)
from dinemart.functions.sets import set_fingerprint
from dinemart.schemas import VISIT_PARTITION


def partition_figures(visits: DataFrame, suffix: str) -> DataFrame:
    """Compute ``rows_<suffix>``, ``sales_<suffix>`` and ``files_<suffix>`` (a file name fingerprint) per partition."""
    file_stats = visits.groupBy(
        *VISIT_PARTITION, F.col("_metadata.file_name").alias("file")
    ).agg(F.count("*").alias("rows"), sum_money(valid_sales_amount()).alias("sales"))
    return file_stats.groupBy(*VISIT_PARTITION).agg(
        F.sum("rows").alias(f"rows_{suffix}"),
        round_to_cents(sum_money("sales")).alias(f"sales_{suffix}"),
        set_fingerprint(F.col("file")).alias(f"files_{suffix}"),
    )


def sum_row_counts(suffix: str) -> Column:
    """Sum ``rows_<suffix>`` over unioned partition stats, defaulting to 0."""
    return coalesce_zero(F.sum(f"rows_{suffix}")).alias(f"rows_{suffix}")


def sum_partition_sales(suffix: str) -> Column:
    """Return an aggregate that selects a partition's ``sales_<suffix>`` total from unioned partition stats."""
    return F.max(f"sales_{suffix}").alias(f"sales_{suffix}")


def files_changed() -> Column:
    """Return an aggregate over unioned partition stats that checks if ``files_after`` differs from ``files_before``."""
    files_before = F.max("files_before")
    return F.when(
        files_before.isNotNull(), ~files_before.eqNullSafe(F.max("files_after"))
    ).alias("files_changed")
