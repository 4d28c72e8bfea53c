"""Reports on the files in the source bucket, based on the landing table that stores one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.json_text import field_types, is_object
from dinemart.operators.joins import join_lookup, union_all
from dinemart.schemas import BUCKET_LINES
from dinemart.session import checkpoint
from dinemart.sources.feeds import (
    ACCEPTED,
    BAD_KEY,
    FEEDS,
    PENDING_PREFIX,
    USER_FEED,
    Feed,
    should_quarantine,
    parse_lines,
)
from dinemart.sources.layout import repartition_for_parsing
from dinemart.sources.outputs import write_report
from dinemart.sources.tables import read_table


def pending_object_manifest(spark: SparkSession, location: str) -> DataFrame:
    """List the pending objects with their feed, size and number of file name collisions.

    Objects with the same file name would overwrite each other if copied into a single directory.
    """
    key = F.col("object_key")
    lines = read_table(spark, location, BUCKET_LINES).filter(
        key.startswith(PENDING_PREFIX) & ~key.endswith("/")
    )
    objects = (
        lines.groupBy("object_key")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line_text").cast("bigint") + 1).alias("byte_count"),
            F.max("modified_at").alias("modified_at"),
        )
        .withColumn("file_name", F.substring_index(key, "/", -1))
    )
    collision_counts = objects.groupBy("file_name").agg(
        (F.count("*") - 1).alias("same_name_count")
    )
    return join_lookup(objects, collision_counts, "file_name").select(
        "object_key",
        "file_name",
        F.coalesce(_feed_name(), F.lit("other")).alias("feed"),
        "line_count",
        "byte_count",
        "modified_at",
        "same_name_count",
    )


def user_json_read(spark: SparkSession, location: str) -> DataFrame:
    """Read pending user documents with the declared raw schema, preserving values and skipping malformed lines."""
    documents = _parse_pending_lines(spark, location, USER_FEED).filter(
        F.col("verdict").isin(ACCEPTED, BAD_KEY)
    )
    return documents.select(
        "object_key", "line_no", *USER_FEED.document_schema.fieldNames()
    )


def feed_line_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write each pending line that cannot be loaded to a quarantine table, with its first validation error."""
    invalid_lines = union_all(
        _parse_pending_lines(spark, location, feed)
        .filter(should_quarantine())
        .select(
            "object_key",
            "line_no",
            F.lit(feed.name).alias("feed"),
            F.col("verdict").alias("reason"),
            "line_text",
        )
        for feed in FEEDS
    )
    return write_report(invalid_lines, output)


def feed_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Count each feed's top-level fields by JSON type, and flag fields that its schema does not declare."""
    line = F.col("line_text")
    lines = (
        read_table(spark, location, BUCKET_LINES)
        .withColumn("feed", _feed_name())
        .dropna(subset="feed")
    )
    # Append a null sentinel field to every document to count each feed's lines in the same scan.
    sentinel_field = F.lit(None).cast("struct<field_name:string,json_type:string>")
    fields = F.when(is_object(line), F.array_append(field_types(line), sentinel_field))
    field_counts = checkpoint(
        repartition_for_parsing(lines)
        .select("feed", "modified_at", F.inline(fields))
        .groupBy("feed", "field_name", "json_type")
        .agg(F.count("*").alias("line_count"), F.min("modified_at").alias("first_seen"))
    )
    is_total = F.col("field_name").isNull()
    feed_totals = field_counts.filter(is_total).select(
        "feed", F.col("line_count").alias("feed_lines")
    )
    is_declared = F.coalesce(
        *(
            F.when(
                F.col("feed") == feed.name,
                F.col("field_name").isin(feed.json_schema.fieldNames()),
            )
            for feed in FEEDS
        )
    )
    return join_lookup(field_counts.filter(~is_total), feed_totals, "feed").select(
        "feed",
        "field_name",
        "json_type",
        "line_count",
        (F.col("line_count") / F.col("feed_lines")).alias("line_share"),
        "first_seen",
        is_declared.alias("is_declared"),
    )


def _parse_pending_lines(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    return parse_lines(
        repartition_for_parsing(
            read_table(spark, location, BUCKET_LINES).filter(feed.is_pending())
        ),
        feed,
    )


def _feed_name() -> Column:
    return F.coalesce(*(F.when(feed.is_pending(), feed.name) for feed in FEEDS))
