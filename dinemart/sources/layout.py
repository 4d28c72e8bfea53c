"""Repartitioning helpers that improve read parallelism and avoid small files in partitioned writes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark's placeholder for a null value in partition directory names.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

ROWS_PER_TASK = 200_000


def estimate_task_count(
    spark: SparkSession, rows: int, rows_per_task: int | None = None
) -> int:
    """Return a task count that uses all cores and limits the number of rows per task.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort or explode the rows.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / (rows_per_task or ROWS_PER_TASK)),
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to parallelise expensive parsing.

    One gzipped feed file, or one Parquet row group, would otherwise be parsed by a single task. A scan
    with many files or many splits is returned unchanged, to avoid shuffling large inputs.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.rdd.getNumPartitions() <= parallelism
        and 2 * len(df.inputFiles()) <= parallelism
    ):
        return df.repartition(parallelism)
    return df


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns while avoiding skewed write tasks.

    The rebalance hint gives a small partition one file and splits a large one across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows
