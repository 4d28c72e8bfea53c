"""Alerts for visited places that are missing from the place feed or arrive late. Rankings omit such places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinemart.functions.numbers import parse_place_id
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.upsert import upsert_by_key
from dinemart.plans.loading.documents import filter_places_with_id
from dinemart.schemas import BIGINT, PLACE_CUISINES, TIMESTAMP, TableSpec, struct_of
from dinemart.session import cached
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import start_stream

GRACE_HOURS = 24

ALERTS = TableSpec(
    "unlisted_place_alerts",
    struct_of(
        doc_id=BIGINT, place_id=BIGINT, delivered_at=TIMESTAMP, visit_count=BIGINT
    ),
    grouped_by="place_id",
)
FIRST_DESCRIPTIONS = TableSpec(
    "place_first_descriptions",
    struct_of(place_id=BIGINT, described_at=TIMESTAMP),
    grouped_by="place_id",
)


def start_unlisted_place_alerts(
    user_documents: DataFrame,
    place_documents: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of (user document, place) pairs with no place description delivered within a day.

    The table always reflects the data received so far. A description can only clear alerts,
    so the only state needed is the open alerts and each place's first description time,
    and neither stream needs a watermark.
    """
    warehouse = Warehouse(user_documents.sparkSession, location)
    for spec in (ALERTS, FIRST_DESCRIPTIONS):
        warehouse.ensure_table(spec)
    visits = user_documents.select(
        "doc_id",
        "delivered_at",
        F.explode("place_interaction_details.place_id").alias("place_id"),
    ).withColumn("place_id", parse_place_id(F.col("place_id")))
    descriptions = filter_places_with_id(place_documents).select(
        "place_id", F.col("delivered_at").alias("described_at")
    )
    events = union_all([visits.dropna(subset="place_id"), descriptions])

    def write_batch(batch_df: DataFrame, _batch_id: str) -> None:
        with cached(batch_df):
            _update_alerts(warehouse, batch_df)

    return start_stream(events, warehouse, ALERTS.name, write_batch, interval=interval)


def _update_alerts(warehouse: Warehouse, events: DataFrame) -> None:
    descriptions_table = warehouse.table(FIRST_DESCRIPTIONS)
    descriptions = events.dropna(subset="described_at")
    parts = descriptions_table.parts_of(descriptions)
    combined = union_all([descriptions_table.read_parts(parts), descriptions])
    descriptions_table.replace_parts(
        parts,
        combined.groupBy("place_id").agg(F.min("described_at").alias("described_at")),
    )

    alerts_table = warehouse.table(ALERTS)
    visit_counts = (
        events.dropna(subset="doc_id")
        .groupBy("doc_id", "place_id", "delivered_at")
        .agg(F.count("*").alias("visit_count"))
    )
    stored_places = warehouse.read(PLACE_CUISINES).select("place_id").distinct()
    unmatched_visits = join_lookup(visit_counts, stored_places, "place_id", "left_anti")
    affected_places = union_all([unmatched_visits, descriptions])
    parts = alerts_table.parts_of(affected_places)
    candidates = upsert_by_key(
        alerts_table.read_parts(parts), unmatched_visits, ["doc_id", "place_id"]
    )
    delay = F.col("described_at") - F.col("delivered_at")
    is_on_time = F.coalesce(
        delay <= F.make_dt_interval(hours=F.lit(GRACE_HOURS)), F.lit(False)
    )
    first_descriptions = descriptions_table.read_parts(
        descriptions_table.parts_of(affected_places)
    )
    alerts_table.replace_parts(
        parts,
        join_lookup(candidates, first_descriptions, "place_id", "left").filter(
            ~is_on_time
        ),
    )
