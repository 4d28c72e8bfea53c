"""Read feed files directly from the source bucket, without staging a copy.

An object is either a file, ``<bucket>/pending/<key>``, or a folder of part files,
``<bucket>/pending/object=<escaped key>/part-*``, as written by ``write_pending_objects``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.sources.feeds import PENDING_PREFIX
from dinemart.sources.layout import rebalance_for_write
from dinemart.sources.storage import StoragePath

# By default, a file stream skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob as ``line_text`` rows, using each file's path as its ``object_key``."""
    raw_lines = spark.read.options(**_TEXT_OPTIONS).text(path)
    return raw_lines.select(
        F.col("_metadata.file_path").alias("object_key"), _line_text()
    )


def read_pending_lines(spark: SparkSession, bucket: str) -> DataFrame:
    """Read every line under the bucket's pending prefix, with its ``object_key`` and ``file_path``.

    Filters on the key are pushed down to the file listing, so pruned files are never opened.
    """
    pending_folder = StoragePath(spark, bucket) / PENDING_PREFIX
    pending_glob = _build_pending_glob(spark, bucket)
    return _with_object_key(
        spark.read.options(**_TEXT_OPTIONS).text(
            [pending_glob] if pending_folder.exists() else []
        ),
        pending_folder,
    )


def stream_pending_lines(
    spark: SparkSession, bucket: str, max_files_per_batch: int | None
) -> DataFrame:
    """Stream the lines under the pending prefix, processing each file once regardless of its age.

    Hidden folders (see ``list_hidden_folders``) are monitored only if they exist when this is called.
    """
    reader = spark.readStream.options(**_TEXT_OPTIONS, maxFileAge=UNLIMITED_FILE_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_object_key(
        reader.text(_build_pending_glob(spark, bucket)),
        StoragePath(spark, bucket) / PENDING_PREFIX,
    )


def list_hidden_folders(spark: SparkSession, bucket: str) -> set[str]:
    """List pending folders whose names start with ``_`` or ``.``. Spark skips these unless passed explicitly."""
    root = StoragePath(spark, bucket)
    if not root.exists():
        raise FileNotFoundError(f"there is no bucket {bucket}")
    # In an object store, a prefix without objects does not exist.
    entries = (root / PENDING_PREFIX).walk() if (root / PENDING_PREFIX).exists() else ()
    return {
        PENDING_PREFIX + path
        for path, is_folder in entries
        if is_folder and path.rpartition("/")[2][0] in "_."
    }


def write_pending_objects(lines: DataFrame, bucket: str) -> None:
    """Restore the pending objects from archived bucket lines to a bucket as JSON Lines files."""
    key = F.col("object_key")
    pending_lines = lines.filter(key.startswith(PENDING_PREFIX)).select(
        F.substr(key, F.lit(len(PENDING_PREFIX) + 1)).alias("object"), "line_text"
    )
    writer = (
        rebalance_for_write(pending_lines, ["object"])
        .write.mode("append")
        .partitionBy("object")
    )
    writer.text(f"{bucket.rstrip('/')}/{PENDING_PREFIX}")


def _build_pending_glob(spark: SparkSession, bucket: str) -> str:
    """Build a glob for the prefix and its hidden folders. Streams accept an unmatched glob, but not a missing path."""
    folders = [PENDING_PREFIX.rstrip("/"), *sorted(list_hidden_folders(spark, bucket))]
    # Hadoop unescapes twice: once when expanding the alternatives, and again when matching each one.
    escaped = (
        re.sub(r"[\\{}\[\]*?,]", lambda match: "\\" * 3 + match[0], folder)
        for folder in folders
    )
    return f"{bucket.rstrip('/')}/{{{','.join(escaped)}}}"


def _with_object_key(raw_lines: DataFrame, pending_folder: StoragePath) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    decoded_path = _percent_decode(
        F.regexp_replace(file_path, r"\A[^/]*(//[^/]*)?", "")
    )
    relative_path = F.substr(
        decoded_path, F.lit(len(pending_folder.absolute_path()) + 2)
    )
    escaped_key = F.regexp_extract(relative_path, r"\Aobject=([^/]+)/[^/]+\z", 1)
    key = F.when(escaped_key != "", _percent_decode(escaped_key)).otherwise(
        relative_path
    )
    return raw_lines.select(
        F.concat(F.lit(PENDING_PREFIX), key).alias("object_key"),
        file_path.alias("file_path"),
        _line_text(),
    )


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving ``+``, which is literal in paths but a space in form encoding."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _line_text() -> Column:
    return F.col("value").alias("line_text")
