"""Dry runs that execute each load on a scratch copy of a snapshot and return the result.

Use them to preview a delivery's effect on the warehouse before loading it. The snapshot contains the
warehouse tables and the feeds' landing tables, and is never modified.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup, union_all
from dinemart.plans.loading.documents import filter_users_with_id
from dinemart.plans.loading.jobs import (
    backfill_preferences,
    get_latest_preferences,
    load_documents,
    load_place_feed,
    load_user_feed,
    run_load_cycle,
    count_table_rows,
)
from dinemart.plans.loading.load import LoadRun
from dinemart.plans.loading.setup import initialise_warehouse
from dinemart.plans.sales.rankings import top_places_per_cuisine
from dinemart.plans.views import (
    read_landed_users,
    to_common_list_schema,
    union_list_tables,
)
from dinemart.schemas import (
    BIGINT,
    BUCKET_LINES,
    PLACE_DETAILS,
    PLACE_LISTS,
    STRING,
    USER_CUISINES,
    USER_DETAILS,
    USER_LISTS,
    USER_PAYMENT_METHODS,
    USER_PROFILES,
    USER_TABLES,
    VISITS,
    WAREHOUSE_TABLES,
    struct_of,
)
from dinemart.session import new_scratch_path, run_concurrently
from dinemart.sources.bucket import write_pending_objects
from dinemart.sources.feeds import PLACE_FEED, USER_FEED, Feed
from dinemart.sources.outputs import build_job_summary
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse

# Use a fixed load timestamp so that dry runs can be compared row by row.
TRIAL_LOAD_TIME = datetime(2020, 6, 8, 2)


def place_details_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the place job on the pending place files and return all rows of the three place tables."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, PLACE_LISTS)
    load_place_feed(
        spark,
        _write_feed(spark, snapshot, PLACE_FEED),
        warehouse.location,
        TRIAL_LOAD_TIME,
    )
    return union_list_tables(spark, warehouse.location, PLACE_LISTS)


def user_details_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the user job on the pending user files and count each user's rows in the four user tables."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, USER_TABLES)
    load_user_feed(
        spark,
        _write_feed(spark, snapshot, USER_FEED),
        warehouse.location,
        TRIAL_LOAD_TIME,
    )
    specs_by_metric = {
        "profile_rows": USER_PROFILES,
        "payment_rows": USER_PAYMENT_METHODS,
        "cuisine_rows": USER_CUISINES,
        "visit_rows": VISITS,
    }
    rows = union_all(
        warehouse.read(spec).select("user_id", F.lit(True).alias(name))
        for name, spec in specs_by_metric.items()
    )
    return (
        rows.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(*(F.count(name).alias(name) for name in specs_by_metric))
    )


def user_profiles_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the profiles from all landed user documents as one batch and return the profile table."""
    load = LoadRun(
        Warehouse.scratch_clone(spark, snapshot, [USER_PROFILES]), TRIAL_LOAD_TIME
    )
    documents = read_table(spark, snapshot, USER_DETAILS)
    upsert_step = partial(load.profiles, filter_users_with_id(documents))
    run_concurrently(
        spark,
        [partial(load.quarantine_unidentified, USER_FEED, documents), upsert_step],
    )
    return load.warehouse.read(USER_PROFILES)


def user_preferences_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the preferences from all landed user documents as one batch and return both preference tables."""
    load = LoadRun(
        Warehouse.scratch_clone(spark, snapshot, USER_LISTS), TRIAL_LOAD_TIME
    )
    documents = read_table(spark, snapshot, USER_DETAILS)
    upsert_step = partial(load.lists, filter_users_with_id(documents), USER_LISTS)
    run_concurrently(
        spark,
        [partial(load.quarantine_unidentified, USER_FEED, documents), upsert_step],
    )
    return union_list_tables(spark, load.warehouse.location, USER_LISTS)


def visit_fact_append(
    spark: SparkSession, snapshot: str, load_time: datetime = TRIAL_LOAD_TIME
) -> DataFrame:
    """Load the visits from all landed user documents as one batch and return the appended rows."""
    load = LoadRun(Warehouse.scratch_clone(spark, snapshot, [VISITS]), load_time)
    load.visits(read_landed_users(spark, snapshot))
    return load.warehouse.table(VISITS).read_own()


def scheduled_load_cycle(spark: SparkSession, snapshot: str) -> DataFrame:
    """Run the load cycle twice on the same pending files and report row count changes per table."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, WAREHOUSE_TABLES)
    bucket = new_scratch_path(spark, "bucket")
    write_pending_objects(read_table(spark, snapshot, BUCKET_LINES), bucket)
    before = count_table_rows(warehouse)
    first_run_changes = run_load_cycle(
        spark, bucket, warehouse.location, TRIAL_LOAD_TIME
    )
    after = count_table_rows(warehouse)
    run_load_cycle(
        spark, bucket, warehouse.location, TRIAL_LOAD_TIME + timedelta(hours=2)
    )
    after_rerun = count_table_rows(warehouse)
    summary_rows = (
        (name, before[name], *first_run_changes[name], after[name], after_rerun[name])
        for name in before
    )
    count_fields = dict.fromkeys(
        ["rows_before", "rows_removed", "rows_added", "rows_after", "rows_after_rerun"],
        BIGINT,
    )
    return build_job_summary(
        spark, summary_rows, struct_of(table_name=STRING, **count_fields)
    )


def first_load_to_top_places(spark: SparkSession, snapshot: str) -> DataFrame:
    """Create an empty warehouse, load all landed documents, and return its first top-places report."""
    location = Warehouse.scratch(spark).location
    initialise_warehouse(spark, location)
    users, places = (
        read_table(spark, snapshot, spec) for spec in (USER_DETAILS, PLACE_DETAILS)
    )
    load_documents(users, places, location, load_time=TRIAL_LOAD_TIME)
    return top_places_per_cuisine(spark, location)


def deliveries_backfill(spark: SparkSession, snapshot: str) -> DataFrame:
    """Backfill all landed deliveries and return both preference tables, with each row's delivery timestamp."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, USER_LISTS)
    documents = read_table(spark, snapshot, USER_DETAILS)
    backfill_preferences(documents, warehouse.location)
    latest_preferences = union_all(
        to_common_list_schema(get_latest_preferences(documents, spec), spec)
        for spec in USER_LISTS
    )
    delivery_times = latest_preferences.select(
        "table_name", "user_id", "delivered_at"
    ).distinct()
    stored_preferences = union_list_tables(spark, warehouse.location, USER_LISTS)
    return join_lookup(
        stored_preferences, delivery_times, ["table_name", "user_id"], "left"
    )


def _write_feed(spark: SparkSession, snapshot: str, feed: Feed) -> str:
    """Write a feed's pending lines as JSON Lines files and return the output directory."""
    output_dir = f"{new_scratch_path(spark, 'feed')}/{feed.file_name}"
    read_table(spark, snapshot, BUCKET_LINES).filter(feed.is_pending()).select(
        "line_text"
    ).write.text(output_dir)
    return output_dir
