"""The warehouse: seven tables under one location, plus a quarantine table for rejected records."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.schemas import STRING, VISITS, TableSpec, struct_of
from dinemart.session import new_scratch_path, run_concurrently
from dinemart.sources.catalog import table_path
from dinemart.sources.storage import StoragePath
from dinemart.sources.tables import Table, read_table
from dinemart.sources.visits import VisitTable

QUARANTINE = TableSpec(
    "quarantine",
    struct_of(origin=STRING, reason=STRING, record=STRING, kind=STRING, load_id=STRING),
    partition_by=("kind", "load_id"),
)


class Warehouse:
    """Write access to the tables at a location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def scratch_clone(
        cls, spark: SparkSession, snapshot: str, specs: Iterable[TableSpec]
    ) -> Warehouse:
        """Create a scratch warehouse with copy-on-write clones of ``snapshot`` tables, for safely testing a load.

        No data is copied, so testing a small batch never rewrites the whole visit history.
        """
        warehouse = cls.scratch(spark)
        for spec in specs:
            warehouse.table(spec).create_clone(Table(spark, snapshot, spec))
        return warehouse

    @classmethod
    def scratch_copy(
        cls, spark: SparkSession, snapshot: str, specs: Iterable[TableSpec]
    ) -> Warehouse:
        """Like ``scratch_clone``, but with deep copies, for testing a job that rewrites existing files."""
        warehouse = cls.scratch(spark)

        def copy_table(spec: TableSpec) -> None:
            warehouse.table(spec).create(read_table(spark, snapshot, spec))

        run_concurrently(spark, [partial(copy_table, spec) for spec in specs])
        return warehouse

    def table(self, spec: TableSpec) -> Table:
        """Return a table that is ready for writing, after recovering from any interrupted job."""
        table = (VisitTable if spec is VISITS else Table)(
            self.spark, self.location, spec
        )
        table.recover()
        return table

    def ensure_table(self, spec: TableSpec) -> Table:
        """Like ``table``, but create an empty table if it does not exist. Intended for tables owned by a job."""
        table = self.table(spec)
        if not table.exists():
            table.create()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, self.location, spec)

    def quarantine(self, rejected_df: DataFrame, kind: str, load_id: str) -> None:
        """Append rejected records to the quarantine table with their ``origin``, ``reason`` and raw ``record``.

        Files stay pending and are read repeatedly, so records already quarantined from the same origin are skipped.
        """
        path = StoragePath(
            self.spark, f"{table_path(self.location, QUARANTINE)}/kind={kind}"
        )
        new_df = rejected_df.select(
            *(
                rejected_df[name].cast("string")
                for name in ("origin", "reason", "record")
            )
        )
        if path.exists():
            digest = F.sha2(F.to_json(F.struct(*new_df.columns)), 256).alias("digest")
            existing_df = (
                self.spark.read.schema(new_df.schema)
                .parquet(str(path))
                .select(digest)
                .distinct()
            )
            new_df = join_lookup(
                new_df.select("*", digest), existing_df, "digest", "left_anti"
            ).drop("digest")
        writer = new_df.hint("rebalance").withColumn("load_id", F.lit(load_id)).write
        writer.mode("append").partitionBy("load_id").parquet(str(path))

    def stream_progress(self, name: str) -> StoragePath:
        """Return a stream's checkpoint directory, which changes after each call to ``restart_streams``."""
        generation = self._stream_generation()
        return (
            generation
            / f"../{name}{generation.read_text() if generation.exists() else ''}"
        )

    def restart_streams(self) -> None:
        """Make every stream use a fresh checkpoint the next time it starts."""
        self._stream_generation().write_text(f"-{uuid.uuid4().hex}")

    def _stream_generation(self) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/_streams/generation")
