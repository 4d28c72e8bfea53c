"""Streaming ingestion that loads each feed file once, as it appears under the bucket's pending prefix."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinemart.operators.upsert import filter_new_records
from dinemart.plans.loading.load import LoadRun
from dinemart.schemas import BIGINT, STRING, TableSpec, struct_of
from dinemart.session import cached, checkpoint, run_concurrently
from dinemart.sources.bucket import list_hidden_folders, stream_pending_lines
from dinemart.sources.feeds import (
    ACCEPTED,
    BLANK,
    PLACE_FEED,
    USER_FEED,
    Feed,
    should_quarantine,
    parse_lines_for_load,
)
from dinemart.sources.layout import repartition_for_parsing
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import start_stream

_COUNT_COLUMNS = ("accepted_count", "quarantined_count", "blank_count")
INTAKE_LOG = TableSpec(
    "intake_log",
    struct_of(
        file_path=STRING,
        object_key=STRING,
        feed=STRING,
        **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
    ),
)


def start_intake(
    spark: SparkSession,
    bucket: str,
    location: str,
    max_files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load pending files that have not been ingested yet into the warehouse at ``location``.

    If a hidden folder such as ``_site`` appears mid-run, the query fails and reports it; restart to ingest it.
    """
    warehouse = Warehouse(spark, location)
    warehouse.ensure_table(INTAKE_LOG)
    watched_folders = list_hidden_folders(spark, bucket) if interval else set()

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if interval and (
            new_folders := list_hidden_folders(spark, bucket) - watched_folders
        ):
            raise RuntimeError(
                f"start the intake again to take in {', '.join(sorted(new_folders))}"
            )
        ingest_batch(warehouse, batch_df, batch_id)

    lines = stream_pending_lines(spark, bucket, max_files_per_batch)
    feed_lines = lines.filter(USER_FEED.is_pending() | PLACE_FEED.is_pending())
    return start_stream(feed_lines, warehouse, "intake", write_batch, interval=interval)


def ingest_batch(warehouse: Warehouse, lines: DataFrame, batch_id: str) -> None:
    """Load one micro-batch of pending lines, then record its files in the intake log."""
    load_run = LoadRun(warehouse, load_id=batch_id)

    def load_feed(feed: Feed) -> DataFrame:
        with cached(
            parse_lines_for_load(
                repartition_for_parsing(lines.filter(feed.is_pending())), feed
            )
        ) as parsed:
            line_counts = checkpoint(_count_lines(parsed, feed))
            if not line_counts.isEmpty():
                load_run.feed_lines(feed, parsed)
            return line_counts

    user_files, place_files = run_concurrently(
        warehouse.spark, [partial(load_feed, feed) for feed in (USER_FEED, PLACE_FEED)]
    )
    log_table = warehouse.table(INTAKE_LOG)
    log_table.append(
        filter_new_records(
            user_files.unionByName(place_files), log_table.read(), ["file_path"]
        )
    )


def read_intake_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the accepted, quarantined and blank line counts for each ingested object."""
    log_df = read_table(spark, location, INTAKE_LOG)
    return log_df.groupBy("object_key", "feed").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _count_lines(parsed: DataFrame, feed: Feed) -> DataFrame:
    return parsed.groupBy("file_path", "object_key").agg(
        F.lit(feed.name).alias("feed"),
        F.count_if(F.col("verdict") == ACCEPTED).alias("accepted_count"),
        F.count_if(should_quarantine()).alias("quarantined_count"),
        F.count_if(F.col("verdict") == BLANK).alias("blank_count"),
    )
