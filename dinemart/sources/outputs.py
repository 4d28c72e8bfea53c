"""Job outputs: Parquet reports and summary metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dinemart.session import new_scratch_path
from dinemart.sources.layout import rebalance_for_write


def write_report(
    report: DataFrame,
    output: str | None,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    is_arranged: bool = False,
) -> DataFrame:
    """Write ``report`` as Parquet and return a DataFrame that reads it back.

    By default the write fails if the path exists, leaving it unchanged. Without ``output``, the report goes to
    a new path in the shared scratch directory. Set ``is_arranged`` to skip the shuffle if the report is
    already partitioned for writing.
    """
    spark = report.sparkSession
    output = output or new_scratch_path(spark, "report")
    output_df = report if is_arranged else rebalance_for_write(report, partition_by)
    output_df.write.mode(mode).partitionBy(*partition_by).parquet(output)
    return spark.read.schema(report.schema).parquet(output).select(*report.columns)


def build_job_summary(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of job metrics. Using an Arrow table instead of a list avoids starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records), schema)
