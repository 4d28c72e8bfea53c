"""Batch load entry points: per-feed loads, the scheduled load cycle and the backfill."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import union_all
from dinemart.operators.upsert import keep_latest_delivery
from dinemart.plans.loading.documents import filter_users_with_id, list_rows
from dinemart.plans.loading.load import Changes, LoadRun
from dinemart.schemas import USER_LISTS, VISITS, WAREHOUSE_TABLES, ListTableSpec
from dinemart.session import cached, run_concurrently
from dinemart.sources.bucket import read_feed_lines, read_pending_lines
from dinemart.sources.catalog import get_catalog_names, register_tables
from dinemart.sources.feeds import (
    FEEDS,
    PLACE_FEED,
    USER_FEED,
    Feed,
    parse_lines_for_load,
)
from dinemart.sources.layout import repartition_for_parsing
from dinemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 60


def load_place_feed(
    spark: SparkSession,
    feed_path: str,
    location: str,
    load_time: datetime | None = None,
) -> Changes:
    """Load place documents from a JSON Lines file, directory or glob into the warehouse at ``location``."""
    load = LoadRun(Warehouse(spark, location), load_time)
    return _load_lines(load, PLACE_FEED, read_feed_lines(spark, feed_path))


def load_user_feed(
    spark: SparkSession,
    feed_path: str,
    location: str,
    load_time: datetime | None = None,
) -> Changes:
    """Load user documents from a JSON Lines file, directory or glob into the warehouse at ``location``."""
    load = LoadRun(Warehouse(spark, location), load_time)
    return _load_lines(load, USER_FEED, read_feed_lines(spark, feed_path))


def run_load_cycle(
    spark: SparkSession,
    bucket: str,
    location: str,
    load_time: datetime | None = None,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> Changes:
    """Load all pending files from both feeds as one batch, leaving the source files in place.

    The two loads run concurrently. A failed load is retried once and does not block the other.
    """
    load = LoadRun(Warehouse(spark, location), load_time)
    lines = read_pending_lines(spark, bucket)
    tasks = [
        partial(_load_lines, load, feed, lines.filter(feed.has_file_name()))
        for feed in FEEDS
    ]
    results = run_concurrently(
        spark, [partial(_retry_once, task, retry_delay_seconds) for task in tasks]
    )
    return {name: change for changes in results for name, change in changes.items()}


def load_documents(
    users: DataFrame,
    places: DataFrame,
    location: str,
    database: str | None = None,
    load_time: datetime | None = None,
) -> Changes:
    """Load a batch of parsed user and place documents, first registering the tables in ``database`` if needed."""
    spark = users.sparkSession
    if database and f"{database}.{VISITS.name}" not in get_catalog_names(
        spark, location, VISITS
    ):
        register_tables(spark, location, database)
    load = LoadRun(Warehouse(spark, location), load_time)
    tasks = [partial(load.user_documents, users), partial(load.place_documents, places)]
    user_changes, place_changes = run_concurrently(spark, tasks)
    return user_changes | place_changes


def backfill_preferences(documents: DataFrame, location: str) -> None:
    """Backfill preferences from missed user deliveries in one pass, equivalent to loading them sequentially."""
    spark = documents.sparkSession
    load = LoadRun(Warehouse(spark, location))
    steps = [
        partial(load.replace_rows, spec, get_latest_preferences(documents, spec))
        for spec in USER_LISTS
    ]
    run_concurrently(
        spark, [partial(load.quarantine_unidentified, USER_FEED, documents), *steps]
    )


def get_latest_preferences(documents: DataFrame, spec: ListTableSpec) -> DataFrame:
    """Return each user's rows from their latest delivery that yields any rows for this table."""
    return keep_latest_delivery(
        list_rows(filter_users_with_id(documents), spec, "delivered_at"), [spec.key]
    )


def count_table_rows(warehouse: Warehouse) -> dict[str, int]:
    """Count the rows in each of the seven tables in a single job that reads only file footers."""
    count_dfs = (
        warehouse.table(spec)
        .read()
        .select(F.lit(spec.name).alias("name"), F.count("*").alias("rows"))
        for spec in WAREHOUSE_TABLES
    )
    counts = dict(union_all(count_dfs).collect())
    return {spec.name: counts[spec.name] for spec in WAREHOUSE_TABLES}


def _load_lines(load: LoadRun, feed: Feed, lines: DataFrame) -> Changes:
    with cached(parse_lines_for_load(repartition_for_parsing(lines), feed)) as parsed:
        return load.feed_lines(feed, parsed)


def _retry_once[T](attempt: Callable[[], T], delay_seconds: float) -> T:
    try:
        return attempt()
    except Exception:
        log.exception("load failed; trying once more in %s seconds", delay_seconds)
        time.sleep(delay_seconds)
        return attempt()
