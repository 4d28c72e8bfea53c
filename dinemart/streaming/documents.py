"""Streaming upserts and appends of parsed documents into the warehouse tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dinemart.operators.joins import join_lookup
from dinemart.operators.upsert import keep_latest_delivery, upsert_by_key
from dinemart.plans.loading.documents import (
    EARLIEST_VISIT_ORDER,
    filter_places_with_id,
    filter_users_with_id,
    list_rows,
    build_profile_rows,
)
from dinemart.plans.loading.load import LoadRun
from dinemart.schemas import (
    BIGINT,
    PLACE_LISTS,
    TIMESTAMP,
    USER_PROFILES,
    TableSpec,
    struct_of,
)
from dinemart.session import cached, run_concurrently
from dinemart.sources.feeds import PLACE_FEED, USER_FEED
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import start_stream

_LINEAGE_SCHEMA = struct_of(delivered_at=TIMESTAMP, doc_id=BIGINT)


def start_place_upserts(
    documents: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into the three place tables, keeping the latest delivery regardless of arrival order."""
    warehouse = Warehouse(documents.sparkSession, location)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            places = filter_places_with_id(batch_df)
            updates = [
                (spec, list_rows(places, spec, *_LINEAGE_SCHEMA.names))
                for spec in PLACE_LISTS
            ]
            upserts = [
                partial(upsert_latest, warehouse, spec, df) for spec, df in updates
            ]
            quarantine = partial(
                LoadRun(warehouse, load_id=batch_id).quarantine_unidentified,
                PLACE_FEED,
                batch_df,
            )
            run_concurrently(warehouse.spark, [quarantine, *upserts])

    return start_stream(
        documents, warehouse, "place_lists", write_batch, interval=interval
    )


def start_profile_upserts(
    documents: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert into the profile table, keeping the latest delivery regardless of arrival order."""
    warehouse = Warehouse(documents.sparkSession, location)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            build_profile_rows(filter_users_with_id(batch_df), *_LINEAGE_SCHEMA.names)
        ) as profiles:
            quarantine = partial(
                LoadRun(warehouse, load_id=batch_id).quarantine_unidentified,
                USER_FEED,
                batch_df,
            )
            run_concurrently(
                warehouse.spark,
                [
                    quarantine,
                    partial(upsert_latest, warehouse, USER_PROFILES, profiles),
                ],
            )

    return start_stream(
        documents, warehouse, "profiles", write_batch, interval=interval
    )


def start_visit_appends(
    documents: DataFrame,
    location: str,
    load_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated visits, keeping the first version. Deliveries must arrive complete and in order.

    Visits are deduplicated against the target table, so there is no state to expire and no late-data cutoff.
    """
    warehouse = Warehouse(documents.sparkSession, location)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        LoadRun(warehouse, load_time, batch_id).visits(
            batch_df, keep_first_by=("delivered_at", *EARLIEST_VISIT_ORDER)
        )

    return start_stream(documents, warehouse, "visits", write_batch, interval=interval)


def ledger_of(spec: TableSpec) -> TableSpec:
    """Return the spec of the ledger, which records the source delivery and document of each streamed ``spec`` row."""
    schema = StructType(spec.schema.fields + _LINEAGE_SCHEMA.fields)
    return TableSpec(f"{spec.name}_ledger", schema, grouped_by=spec.grouped_by)


def upsert_latest(warehouse: Warehouse, spec: TableSpec, delivered: DataFrame) -> None:
    """For each id in ``delivered``, upsert all rows of its latest delivery across this and earlier batches.

    The ledger is updated first, and the target table is then updated from it. A replayed document
    overwrites its own rows in the ledger, so both steps are idempotent.
    """
    ledger = warehouse.ensure_table(ledger_of(spec))
    table = warehouse.table(spec)
    key = spec.columns[:1]
    parts = ledger.parts_of(delivered)
    ledger.replace_parts(
        parts,
        keep_latest_delivery(
            upsert_by_key(ledger.read_parts(parts), delivered, ["doc_id"]), key
        ),
    )
    latest_df = join_lookup(
        ledger.read_parts(parts), delivered.select(*key).distinct(), key, "left_semi"
    )
    parts = table.parts_of(delivered)
    table.replace_parts(parts, upsert_by_key(table.read_parts(parts), latest_df, key))
