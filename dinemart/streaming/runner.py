"""Helpers for starting streaming queries that write micro-batches to warehouse tables."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dinemart.schemas import TableSpec
from dinemart.sources.bucket import UNLIMITED_FILE_AGE
from dinemart.sources.warehouse import Warehouse


def stream_table_files(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a streaming DataFrame."""
    return (
        spark.readStream.schema(spec.schema)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(folder)
    )


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes ``write_batch`` each micro-batch and a unique id, reused only on replay.

    The checkpoint is stored in the warehouse under ``name``, so a restart resumes where this run stopped.
    The query stops after processing all available data, unless given a trigger ``interval`` such as ``"2 hours"``.
    A batch can be a whole backlog, so ``write_batch`` is responsible for caching any data it reuses.
    """

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        write_batch(batch_df, f"{get_stream_id(warehouse, name)}-{epoch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", str(warehouse.stream_progress(name)))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


def get_stream_id(warehouse: Warehouse, name: str) -> str | None:
    """Return the stream's batch id prefix, or None before its first run. It changes if the checkpoint is lost."""
    metadata_path = warehouse.stream_progress(name) / "metadata"
    return (
        f"{name}-{json.loads(metadata_path.read_text())['id']}"
        if metadata_path.exists()
        else None
    )
