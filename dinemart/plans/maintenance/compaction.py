"""Compact the small files created by frequent appends to the visit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount, sum_money, round_to_cents
from dinemart.operators.joins import join_lookup
from dinemart.schemas import VISIT_PARTITION, VISITS
from dinemart.session import checkpoint
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse

SMALL_FILE_BYTES = 32 * 1024 * 1024

# Target file size as a multiple of the small-file threshold, since data shrinks when compacted.
_PLANNED_SIZE_FACTOR = 4


def compact_visits(
    spark: SparkSession, location: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Compact small files until each partition has at most one. Rows keep their values and partitions.

    Large files are neither read nor rewritten. They are moved out of their partition while it is overwritten, so
    the table should not be read during compaction. If the compacted files are still below the threshold,
    the next pass replans using their actual sizes.
    """
    table = Warehouse(spark, location).table(VISITS)
    if not table.is_laid_out():
        raise RuntimeError(f"{table.path} is not partitioned; repair it first")
    is_small = F.col("length") < small_file_bytes
    while True:
        files = checkpoint(table.files().select(table.part(), "name", "length"))
        plan = _plan_compaction(files.filter(is_small), small_file_bytes)
        if not (partitions := [row.part for row in plan.collect()]):
            return
        large_files = join_lookup(files.filter(~is_small), plan, "part", "left_semi")
        with table.sparing(
            [f"{file.part}/{file.name}" for file in large_files.collect()]
        ):
            rows = join_lookup(
                table.read_parts(partitions).select("*", table.part()), plan, "part"
            )
            table.replace_parts(
                partitions,
                rows,
                file_no=F.pmod(F.xxhash64(*VISITS.columns), F.col("files")),
            )


def summarise_partitions(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count, load count, total sales and data file count for each visit table partition."""
    stats_by_load_and_file = (
        read_table(spark, location, VISITS)
        .groupBy(
            *VISIT_PARTITION,
            "inserted_at",
            F.col("_metadata.file_name").alias("file_name"),
        )
        .agg(F.count("*").alias("rows"), sum_money(valid_sales_amount()).alias("sales"))
    )
    return stats_by_load_and_file.groupBy(*VISIT_PARTITION).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("inserted_at").alias("load_count"),
        round_to_cents(sum_money("sales")).alias("total_sales"),
        F.count_distinct("file_name").alias("file_count"),
    )


def _plan_compaction(small_files: DataFrame, small_file_bytes: int) -> DataFrame:
    """Return each partition (``part``) that has multiple small files, with its target file count (``files``)."""
    target_file_count = F.floor(
        F.sum("length") / (_PLANNED_SIZE_FACTOR * small_file_bytes)
    )
    partitions = small_files.groupBy("part").agg(
        F.count("*").alias("small"),
        F.greatest(target_file_count, F.lit(1)).alias("files"),
    )
    return partitions.filter(F.col("small") > 1)
