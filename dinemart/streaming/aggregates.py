"""Reports that are updated incrementally from a stream of visits.

Late visits always count, so state cannot be expired with a watermark. The leaderboard needs one row
per place, which is kept in Spark's state store. The other two reports grow with the history, so they use
their output tables as state: each micro-batch is aggregated and merged into the affected partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinemart.functions.numbers import valid_sales_amount, sum_money, round_to_cents
from dinemart.functions.times import SINGLE_VISIT_GAP, mean_gap_hours
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.upsert import upsert_by_key
from dinemart.plans.sales.rankings import (
    TOP_PLACES,
    join_sales_to_cuisines,
    build_leaderboard,
    aggregate_place_sales,
)
from dinemart.plans.views import read_value_sets
from dinemart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    PLACE_CUISINES,
    STRING,
    TIMESTAMP,
    UNKNOWN,
    TableSpec,
    struct_of,
)
from dinemart.session import cached, materialise, release_materialised
from dinemart.sources.warehouse import Warehouse
from dinemart.streaming.runner import start_stream, get_stream_id

WINDOW_LENGTH = "2 hours"
USER_GROUPS_PER_DAY = 2

CUISINE_TOTALS = TableSpec(
    "cuisine_place_totals",
    struct_of(place_id=BIGINT, cuisine=STRING, total_sales=DOUBLE),
    grouped_by="place_id",
)
CURRENT_TOP_PLACES = TableSpec(
    "top_places",
    struct_of(cuisine=STRING, sales_rank=INT, place_id=BIGINT, total_sales=DOUBLE),
    grouped_by="cuisine",
)

# Columns with a leading underscore are internal state, used only to merge later batches.
CUISINE_WINDOWS = TableSpec(
    "cuisine_sales_windows",
    struct_of(
        window_start=TIMESTAMP,
        cuisine=STRING,
        visit_count=BIGINT,
        total_sales=DOUBLE,
        _unrounded_sales=DOUBLE,
        _batch_id=STRING,
        week=DATE,
    ),
    partition_by=("week",),
)
VISIT_GAPS = TableSpec(
    "visit_gaps",
    struct_of(
        user_id=STRING,
        visit_date=DATE,
        visit_count=BIGINT,
        avg_hrs=DOUBLE,
        _first_time=TIMESTAMP,
        _last_time=TIMESTAMP,
        _batch_id=STRING,
        day=DATE,
        user_group=INT,
    ),
    partition_by=("day", "user_group"),
)


def read_current_report(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read the current state of a streaming report, without its partition and internal columns."""
    return warehouse.read(spec).drop(
        *spec.partition_by, *(name for name in spec.columns if name.startswith("_"))
    )


def start_top_places(
    visits: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Publish each cuisine's three best-selling places after every batch.

    A refund can drop a place from the top three and promote any other, so totals are kept for all places.
    Each batch updates the totals of the places it contains and re-ranks only their cuisines.
    """
    warehouse = Warehouse(visits.sparkSession, location)
    for spec in (CUISINE_TOTALS, CURRENT_TOP_PLACES):
        warehouse.ensure_table(spec)

    def write_batch(sales_df: DataFrame, _batch_id: str) -> None:
        with cached(sales_df):
            _update_leaderboard(warehouse, sales_df)

    totals_df = aggregate_place_sales(visits.dropna(subset="place_id"))
    return start_stream(
        totals_df, warehouse, CURRENT_TOP_PLACES.name, write_batch, "update", interval
    )


def start_cuisine_windows(
    visits: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain visit counts and sales per cuisine in two-hour event-time windows. Late data updates old windows."""
    events_df = visits.dropna(subset="visit_time").select(
        "place_id", "visit_time", "sales_amount"
    )
    return _start_merge_stream(
        events_df,
        location,
        CUISINE_WINDOWS,
        partial(_aggregate_cuisine_windows, location),
        _merge_windows,
        interval,
    )


def start_visit_gaps(
    visits: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each user's average hours between same-day visits. Visits may arrive out of order."""
    events_df = visits.select("user_id", "visit_date", "visit_time").dropna()
    return _start_merge_stream(
        events_df,
        location,
        VISIT_GAPS,
        _aggregate_visit_gaps,
        _merge_visit_gaps,
        interval,
    )


def _update_leaderboard(warehouse: Warehouse, sales_df: DataFrame) -> None:
    """Upsert the updated place totals, then re-rank the cuisines those places serve or were ranked in."""
    totals = warehouse.table(CUISINE_TOTALS)
    leaderboard = warehouse.table(CURRENT_TOP_PLACES)
    partitions = totals.parts_of(sales_df)
    updates_df = join_sales_to_cuisines(sales_df, warehouse.location)
    totals.replace_parts(
        partitions,
        upsert_by_key(
            totals.read_parts(partitions), updates_df, ["place_id"], replaced=sales_df
        ),
    )

    old_ranks_df = join_lookup(leaderboard.read(), sales_df, "place_id", "left_semi")
    cuisines_df = materialise(
        union_all([updates_df, old_ranks_df]).select("cuisine").distinct()
    )
    new_ranks_df = build_leaderboard(
        join_lookup(totals.read(), cuisines_df, "cuisine", "left_semi"), TOP_PLACES
    )
    partitions = leaderboard.parts_of(cuisines_df)
    leaderboard.replace_parts(
        partitions,
        upsert_by_key(
            leaderboard.read_parts(partitions),
            new_ranks_df,
            ["cuisine"],
            replaced=cuisines_df,
        ),
    )
    release_materialised(cuisines_df)


def _start_merge_stream(
    visits: DataFrame,
    location: str,
    spec: TableSpec,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that aggregates each batch and merges the result into the affected partitions.

    Each partition records the id of the last batch merged into it, so a replayed batch skips those it already
    updated. Without its checkpoint the stream cannot tell which visits were counted, so it fails to start.
    """
    warehouse = Warehouse(visits.sparkSession, location)
    batch_id_row = warehouse.ensure_table(spec).read().select("_batch_id").first()
    if batch_id_row and batch_id_row[0].rpartition("-")[0] != get_stream_id(
        warehouse, spec.name
    ):
        raise RuntimeError(
            f"{spec.name} is from a stream whose progress is gone; restore that, or drop the table"
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        table = warehouse.table(spec)
        with cached(aggregate(batch_df)) as aggregated_df:
            affected = table.parts_of(aggregated_df).keys()
            existing_df = table.read_parts(affected)
            committed = table.parts_of(
                existing_df.filter(F.col("_batch_id") == batch_id)
            ).keys()
            merged_df = merge(
                union_all([existing_df, aggregated_df]).filter(
                    ~table.part().isin(*committed)
                )
            )
            table.replace_parts(
                affected - committed, merged_df.withColumn("_batch_id", F.lit(batch_id))
            )

    return start_stream(visits, warehouse, spec.name, write_batch, interval=interval)


def _aggregate_cuisine_windows(location: str, visits: DataFrame) -> DataFrame:
    """Aggregate visits per window and cuisine. Pre-aggregating by place avoids hot keys in the cuisine join."""
    sales_df = visits.groupBy(F.window("visit_time", WINDOW_LENGTH), "place_id").agg(
        F.count("*").alias("visit_count"),
        sum_money(valid_sales_amount()).alias("_unrounded_sales"),
    )
    cuisines_df = read_value_sets(
        visits.sparkSession, location, PLACE_CUISINES, "cuisines"
    )
    return _merge_windows(
        join_lookup(sales_df, cuisines_df, "place_id", "left")
        .withColumn("window_start", F.col("window.start"))
        .withColumn(
            "cuisine", F.explode(F.coalesce("cuisines", F.array(F.lit(UNKNOWN))))
        )
    )


def _merge_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "cuisine").agg(
        F.sum("visit_count").alias("visit_count"),
        round_to_cents(sum_money("_unrounded_sales")).alias("total_sales"),
        sum_money("_unrounded_sales").alias("_unrounded_sales"),
        F.trunc(F.col("window_start").cast("date"), "week").alias("week"),
    )


def _aggregate_visit_gaps(visits: DataFrame) -> DataFrame:
    time = F.col("visit_time")
    return _merge_visit_gaps(
        visits.withColumns(
            {"visit_count": F.lit(1), "_first_time": time, "_last_time": time}
        )
    )


def _merge_visit_gaps(parts: DataFrame) -> DataFrame:
    count = F.sum("visit_count")
    first_time = F.min("_first_time")
    last_time = F.max("_last_time")
    return parts.groupBy("user_id", "visit_date").agg(
        count.alias("visit_count"),
        F.when(count == 1, SINGLE_VISIT_GAP)
        .otherwise(mean_gap_hours(first_time, last_time, count))
        .alias("avg_hrs"),
        first_time.alias("_first_time"),
        last_time.alias("_last_time"),
        F.col("visit_date").alias("day"),
        F.pmod(F.hash("user_id"), F.lit(USER_GROUPS_PER_DAY)).alias("user_group"),
    )
