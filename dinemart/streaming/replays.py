"""Replay a snapshot's history through each stream into a scratch warehouse.

The history is written as files in a few batches, split by arrival time. The stream stops after each
batch and resumes from its checkpoint, so a replay also shows that no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.times import whole_seconds
from dinemart.operators.joins import join_lookup
from dinemart.plans.loading.trials import TRIAL_LOAD_TIME
from dinemart.plans.views import union_list_tables
from dinemart.schemas import (
    BUCKET_LINES,
    PLACE_CUISINES,
    PLACE_DETAILS,
    PLACE_LISTS,
    USER_DETAILS,
    USER_PROFILES,
    VISIT_KEY,
    VISITS,
    WAREHOUSE_TABLES,
    TableSpec,
)
from dinemart.session import new_scratch_path
from dinemart.sources.bucket import write_pending_objects
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.aggregates import (
    CUISINE_WINDOWS,
    CURRENT_TOP_PLACES,
    VISIT_GAPS,
    read_current_report,
)
from dinemart.streaming.alerts import ALERTS
from dinemart.streaming.documents import ledger_of, start_visit_appends
from dinemart.streaming.intake import read_intake_log, start_intake
from dinemart.streaming.live import (
    STREAMS,
    Stream,
    get_landing_folder,
    start_from_landing,
)

NUM_REPLAY_BATCHES = 3

_ARRIVAL_TIME_COLUMNS = {
    BUCKET_LINES.name: "modified_at",
    USER_DETAILS.name: "delivered_at",
    PLACE_DETAILS.name: "delivered_at",
    VISITS.name: "inserted_at",
}


def stream_pending_intake(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the bucket's uploads through the intake stream and return the intake log."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, WAREHOUSE_TABLES)
    bucket = new_scratch_path(spark, "bucket")
    for uploads in _split_by_arrival_time(spark, snapshot, BUCKET_LINES):
        write_pending_objects(uploads, bucket)
        start_intake(spark, bucket, warehouse.location).awaitTermination()
    return read_intake_log(spark, warehouse.location)


def stream_place_bridges_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the place documents and return all rows of the three place tables."""
    warehouse = _replay(spark, snapshot, STREAMS["place_lists"], PLACE_LISTS)
    return union_list_tables(spark, warehouse.location, PLACE_LISTS)


def stream_user_profiles_upsert(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the user documents and return the profile table, with the delivery time of each streamed row."""
    warehouse = _replay(spark, snapshot, STREAMS["profiles"], [USER_PROFILES])
    deliveries = (
        warehouse.read(ledger_of(USER_PROFILES))
        .select("user_id", "delivered_at")
        .distinct()
    )
    return join_lookup(warehouse.read(USER_PROFILES), deliveries, "user_id", "left")


def stream_visit_fact_append(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the user documents and return the visits that were appended."""
    stream = Stream(
        partial(start_visit_appends, load_time=TRIAL_LOAD_TIME), (USER_DETAILS,)
    )
    warehouse = _replay(spark, snapshot, stream, [VISITS])
    return (
        warehouse.table(VISITS)
        .read_own()
        .select(*VISIT_KEY, "visit_time", "sales_amount")
    )


def stream_top_places(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the visits and return the final leaderboard."""
    return _replay(spark, snapshot, STREAMS["top_places"], [PLACE_CUISINES]).read(
        CURRENT_TOP_PLACES
    )


def stream_cuisine_sales_windows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the visits and return the final two-hour windows."""
    warehouse = _replay(
        spark, snapshot, STREAMS["cuisine_sales_windows"], [PLACE_CUISINES]
    )
    return read_current_report(warehouse, CUISINE_WINDOWS)


def stream_visit_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the visits and return the final average gap between visits per user and day."""
    warehouse = _replay(spark, snapshot, STREAMS["visit_gaps"], [])
    return read_current_report(warehouse, VISIT_GAPS)


def stream_unlisted_place_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay both feeds and return the alerts that remain open."""
    return _replay(
        spark, snapshot, STREAMS["unlisted_place_alerts"], [PLACE_CUISINES]
    ).read(ALERTS)


def _replay(
    spark: SparkSession, snapshot: str, stream: Stream, seed_tables: Sequence[TableSpec]
) -> Warehouse:
    """Run the stream once per batch against a scratch warehouse initialised with ``seed_tables``."""
    warehouse = Warehouse.scratch_clone(spark, snapshot, seed_tables)
    landing = new_scratch_path(spark, "landing")
    for batch_dfs in zip(
        *(_split_by_arrival_time(spark, snapshot, spec) for spec in stream.inputs),
        strict=True,
    ):
        for df, spec in zip(batch_dfs, stream.inputs, strict=True):
            df.write.mode("append").parquet(get_landing_folder(landing, spec))
        start_from_landing(
            spark, stream, landing, warehouse.location
        ).awaitTermination()
    return warehouse


def _split_by_arrival_time(
    spark: SparkSession, snapshot: str, spec: TableSpec
) -> Iterator[DataFrame]:
    """Split a table into batches covering equal arrival time ranges, oldest first."""
    df = read_table(spark, snapshot, spec)
    arrival_col = _ARRIVAL_TIME_COLUMNS[spec.name]
    min_ts, max_ts = df.agg(
        whole_seconds(F.min(arrival_col)), whole_seconds(F.max(arrival_col))
    ).first()
    batch_seconds = ((max_ts or 0) - (min_ts or 0)) // NUM_REPLAY_BATCHES + 1
    batch_index = F.floor((whole_seconds(arrival_col) - (min_ts or 0)) / batch_seconds)
    return (df.filter(batch_index == i) for i in range(NUM_REPLAY_BATCHES))
