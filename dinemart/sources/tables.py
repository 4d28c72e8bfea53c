"""Parquet tables with incremental updates whose cost scales with the size of the change.

A location is a directory with one ``<table>.parquet`` file or directory per table. It may be a live
warehouse or a read-only snapshot of one; reports run on either.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.schemas import TableSpec
from dinemart.sources.catalog import sync_catalog, get_catalog_names, table_path
from dinemart.sources.layout import HIVE_DEFAULT_PARTITION, rebalance_for_write
from dinemart.sources.storage import StoragePath

log = logging.getLogger(__name__)

# Session config for a table's initial number of hash buckets (key groups). Bucketed tables keep their count.
KEY_GROUPS_CONF = "spark.dinemart.keyGroups"
_DEFAULT_KEY_GROUPS = "8"
_KEY_GROUP_PREFIX = "key_group_of_"

# Prefix of the directory in which Spark stages a job's new partitions.
_SPARK_STAGING_PREFIX = ".spark-staging-"

_COMPLETE, _PUBLISHED = "_SUCCESS", "_PUBLISHED"
_REPLACES_TABLE_MARKER = "_REPLACES_TABLE"
_BACKUP_FOLDER = "_set_aside"

# Marker file of a shallow clone. It contains the path of the source table.
_CLONE_MARKER = "_CLONE_OF"


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read one table of a warehouse or snapshot with its declared schema."""
    return Table(spark, location, spec).read()


class Table:
    """A Parquet table at a location. Assumes a single writer at a time.

    Data is partitioned by column values or by hash bucket of a key. An update reads only the affected
    partitions, by path, and writes them once; Spark commits them when all are complete.

    Only a full table replacement is written twice. It is staged with a marker file first, so that
    ``recover`` can finish it from storage alone.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.spec = spec
        self.path = table_path(location, spec)
        self.folder = StoragePath(spark, self.path)
        self.staging = self.folder / f"../_staging_{spec.name}"

    def exists(self) -> bool:
        return self.folder.exists()

    def read(self) -> DataFrame:
        """Read the table. Raise if an interrupted job has left it incomplete."""
        own_df = self.read_own()
        source_path = self._clone_source()
        if not source_path:
            return own_df
        return (
            self._read(source_path)
            if self.spec.grouped_by
            else self._read(source_path).unionByName(own_df)
        )

    def read_own(self) -> DataFrame:
        """The rows in the table's own files. Of a shallow clone, these are the rows appended to it."""
        if (self.staging / _REPLACES_TABLE_MARKER).exists() or self._unfinished_moves():
            raise RuntimeError(
                f"{self.path} is being replaced; if its job has stopped, run the job again"
            )
        return self._read(self.path)

    def part(self) -> Column:
        """Return a column with each row's partition path, relative to the table root."""
        segments = (
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(HIVE_DEFAULT_PARTITION)),
            )
            for name, value in self._layout().items()
        )
        return F.concat_ws("/", *segments).alias("part")

    def parts_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count of ``df`` per partition path. Collects one row per partition to the driver."""
        return dict(df.groupBy(self.part()).count().collect())

    def read_parts(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing others. Falls back to a full scan if ``is_laid_out`` is false."""
        if not self.is_laid_out():
            return self.read()
        paths = [
            f"{self.path}/{partition}"
            for partition in partitions
            if (self.folder / partition).exists()
        ]
        if not paths:
            return self._no_rows()
        return (
            self.spark.read.schema(self.spec.schema)
            .option("basePath", self.path)
            .parquet(*paths)[self.spec.columns]
        )

    def is_laid_out(self) -> bool:
        """Return whether all data is in the table's own partitions. False for a shallow clone or a flat directory."""
        return not any(
            name == _CLONE_MARKER or name[0] not in "_." and "=" not in name
            for name in self.folder.names()
        )

    def files(self) -> DataFrame:
        """Return one row per data file, with its partition columns, ``name`` and ``length`` in bytes."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        if not set(self.spec.partition_by) <= set(files_df.columns):
            files_df = files_df.withColumns(
                dict.fromkeys(self.spec.partition_by, F.lit(None))
            )
        name = F.substring_index("path", "/", -1).alias("name")
        return files_df.select(*self._typed(self.spec.partition_by), name, "length")

    def leftovers(self) -> list[str]:
        """List the orphaned staging directories left by killed jobs. Readers ignore their data."""
        spark_dirs = (
            self.folder / name
            for name in self.folder.names()
            if name.startswith(_SPARK_STAGING_PREFIX)
        )
        return [
            str(staging_dir)
            for staging_dir in (self.staging, *spark_dirs)
            if staging_dir.exists()
        ]

    def create(self, df: DataFrame | None = None) -> None:
        """Create or overwrite the table with ``df``, or with no rows if omitted. ``df`` must not read this table."""
        self._retire_staged_copy()
        self._write(self._no_rows() if df is None else df, "overwrite")
        self._announce(None)

    def create_clone(self, source: Table) -> None:
        """Create this table as a shallow clone of ``source``, sharing its files instead of copying them.

        All writes go to the clone's own directory. ``source`` must not change until the clone's rows
        have been replaced, which detaches the clone.
        """
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        if (
            source._clone_source()
            or (source.staging / _REPLACES_TABLE_MARKER).exists()
            or source._unfinished_moves()
        ):
            raise RuntimeError(f"{source.path} does not hold all of its rows itself")
        (self.folder / _CLONE_MARKER).write_text(source.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files. Existing files are untouched, unless the table still has to be bucketed."""
        if self.spec.grouped_by and not self.is_laid_out():
            return self.replace(self.read().unionByName(df[self.spec.columns]))
        needs_partition_sync = self.spec.partition_by and get_catalog_names(
            self.spark, self.location, self.spec
        )
        partitions = list(self.parts_of(df)) if needs_partition_sync else []
        self._write(df, "append")
        self._announce(partitions)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        if (self.staging / _REPLACES_TABLE_MARKER).exists():
            raise RuntimeError(
                f"{self.path} has an unfinished replacement; recover it first"
            )
        df.select(*self._typed(self.spec.columns)).write.mode("overwrite").parquet(
            str(self.staging)
        )
        (self.staging / _REPLACES_TABLE_MARKER).write_text()
        self._publish_staged_copy()
        self.staging.remove()

    def replace_parts(
        self, partitions: Iterable[str], df: DataFrame, file_no: Column | None = None
    ) -> None:
        """Overwrite the data returned by ``read_parts(partitions)`` with ``df``. All other files are untouched.

        If ``file_no`` is given, rows of a partition that share its value are written to the same file.
        """
        if not (partitions := list(partitions)):
            return
        if self._clone_source():
            if not self.spec.grouped_by:
                raise RuntimeError(
                    f"{self.path} is a shallow clone, whose shared partitions cannot be replaced"
                )
            self._write(df, "overwrite", "dynamic")
            (self.folder / _CLONE_MARKER).rename(self.folder / f"_WAS{_CLONE_MARKER}")
        elif not self.is_laid_out():
            self.replace(df)
        else:
            sample_files = {
                path: names[0]
                for path in partitions
                if (names := self._data_files(path))
            }
            self._write(df, "overwrite", "dynamic", file_no)
            # Dynamic overwrite skips partitions with no new rows, so truncate any that still hold an old file.
            for path in (
                path
                for path, name in sample_files.items()
                if (self.folder / f"{path}/{name}").exists()
            ):
                self._no_rows().drop(*self.spec.partition_by).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{path}")
        self._announce(partitions)

    @contextmanager
    def sparing(self, files: Sequence[str]) -> Iterator[None]:
        """Temporarily move ``files`` to a backup directory, so they survive a partition overwrite without a rewrite."""
        try:
            if files:
                (self.folder / f"{_BACKUP_FOLDER}/{_COMPLETE}").write_text()
            for file in files:
                (self.folder / file).rename(self.folder / f"{_BACKUP_FOLDER}/{file}")
            yield
        finally:
            self.recover()

    def recover(self) -> None:
        """Restore data that an interrupted job left in staging or backup directories, so the job can be rerun."""
        if (self.staging / _REPLACES_TABLE_MARKER).exists():
            self._publish_staged_copy()
        for name in self._unfinished_moves():
            source_dir = self.folder / name
            files = [
                path
                for path, is_dir in source_dir.walk()
                if not is_dir and "=" in path.partition("/")[0]
            ]
            if name != _BACKUP_FOLDER:
                log.warning(
                    "a stopped job left %s behind; it is no longer needed", source_dir
                )
                files = [
                    file
                    for file in files
                    if not (self.folder / file.rpartition("/")[0]).exists()
                ]
            for file in files:
                (source_dir / file).rename(self.folder / file)
            _mark_done(source_dir / _COMPLETE)
            self._announce(None)

    def _unfinished_moves(self) -> list[str]:
        """List hidden directories with complete files still to be moved into the table, Spark staging ones first."""
        names = (
            name
            for name in sorted(self.folder.names())
            if name.startswith((_SPARK_STAGING_PREFIX, _BACKUP_FOLDER))
        )
        return [
            name for name in names if (self.folder / f"{name}/{_COMPLETE}").exists()
        ]

    def _publish_staged_copy(self) -> None:
        self._write(
            self.spark.read.schema(self.spec.schema).parquet(str(self.staging)),
            "overwrite",
        )
        self._retire_staged_copy()
        self._announce(None)

    def _retire_staged_copy(self) -> None:
        if (marker := self.staging / _REPLACES_TABLE_MARKER).exists():
            _mark_done(marker)

    def _announce(self, partitions: Sequence[str] | None) -> None:
        sync_catalog(self.spark, self.location, self.spec, partitions)

    def _clone_source(self) -> str | None:
        marker = self.folder / _CLONE_MARKER
        return marker.read_text() if marker.exists() else None

    def _data_files(self, partition: str) -> list[str]:
        return [
            name for name in (self.folder / partition).names() if name[0] not in "_."
        ]

    def _layout(self) -> dict[str, Column]:
        """Map each physical partition column to the expression that computes its value."""
        if not self.spec.grouped_by:
            return dict(
                zip(
                    self.spec.partition_by,
                    self._typed(self.spec.partition_by),
                    strict=True,
                )
            )
        existing = (
            name.partition("=")[0]
            for name in self.folder.names()
            if name.startswith(_KEY_GROUP_PREFIX)
        )
        name = next(existing, None) or _KEY_GROUP_PREFIX + self.spark.conf.get(
            KEY_GROUPS_CONF, _DEFAULT_KEY_GROUPS
        )
        num_buckets = int(name.removeprefix(_KEY_GROUP_PREFIX))
        return {
            name: F.pmod(
                F.xxhash64(*self._typed([self.spec.grouped_by])), F.lit(num_buckets)
            )
        }

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(
            path, recursiveFileLookup=bool(self.spec.grouped_by)
        )

    def _no_rows(self) -> DataFrame:
        nulls = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in self.spec.schema
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")

    def _write(
        self,
        df: DataFrame,
        save_mode: str,
        overwrite_mode: str = "static",
        file_no: Column | None = None,
    ) -> None:
        layout = self._layout()
        df = df.withColumns(layout)
        if file_no is None:
            df = rebalance_for_write(df, list(layout))
        else:
            df = df.repartition(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                *layout,
                file_no,
            )
        writer = df.select(
            *self._typed(name for name in self.spec.columns if name not in layout),
            *layout,
        ).write
        writer.mode(save_mode).option(
            "partitionOverwriteMode", overwrite_mode
        ).partitionBy(*layout).parquet(self.path)

    def _typed(self, names: Iterable[str]) -> list[Column]:
        return [
            F.expr(f"CAST({name} AS {self.spec.schema[name].dataType.simpleString()})")
            for name in names
        ]


def _mark_done(marker: StoragePath) -> None:
    """Rename a marker file to a ``_PUBLISHED_<n>`` name that is unique within its directory."""
    marker.rename(marker / f"../{_PUBLISHED}_{len((marker / '..').names())}")
