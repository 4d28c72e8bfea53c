"""Registry of named streams that read Parquet files from a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dinemart.schemas import PLACE_DETAILS, USER_DETAILS, VISITS, TableSpec
from dinemart.streaming.aggregates import (
    start_cuisine_windows,
    start_top_places,
    start_visit_gaps,
)
from dinemart.streaming.alerts import start_unlisted_place_alerts
from dinemart.streaming.documents import (
    start_place_upserts,
    start_profile_upserts,
    start_visit_appends,
)
from dinemart.streaming.runner import stream_table_files


class Stream(NamedTuple):
    """A stream definition. ``start`` takes a streaming DataFrame per ``inputs`` table, then the warehouse location."""

    start: Callable[..., StreamingQuery]
    inputs: tuple[TableSpec, ...]


STREAMS = {
    "place_lists": Stream(start_place_upserts, (PLACE_DETAILS,)),
    "profiles": Stream(start_profile_upserts, (USER_DETAILS,)),
    "visits": Stream(start_visit_appends, (USER_DETAILS,)),
    "top_places": Stream(start_top_places, (VISITS,)),
    "cuisine_sales_windows": Stream(start_cuisine_windows, (VISITS,)),
    "visit_gaps": Stream(start_visit_gaps, (VISITS,)),
    "unlisted_place_alerts": Stream(
        start_unlisted_place_alerts, (USER_DETAILS, PLACE_DETAILS)
    ),
}


def start_from_landing(
    spark: SparkSession,
    stream: Stream,
    landing: str,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream on the files under ``<landing>/<table>.parquet``.

    The folder must be append-only. A table that is compacted or repaired would be read twice.
    """
    inputs = (
        stream_table_files(spark, get_landing_folder(landing, spec), spec)
        for spec in stream.inputs
    )
    return stream.start(*inputs, location, interval=interval)


def get_landing_folder(landing: str, spec: TableSpec) -> str:
    """Return the landing folder path for a streamed table."""
    return f"{landing.rstrip('/')}/{spec.name}.parquet"
