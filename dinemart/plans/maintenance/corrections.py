"""Detect and merge sales amount corrections, which the regular load ignores as it keeps a visit's first version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import valid_sales_amount, round_to_cents
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import first_per_group
from dinemart.operators.sieve import split_by_bloom_filter
from dinemart.operators.upsert import filter_new_records
from dinemart.plans.loading.documents import (
    build_fact_rows,
    one_per_visit,
    parse_visits,
)
from dinemart.plans.loading.load import LoadRun
from dinemart.plans.views import read_landed_users
from dinemart.schemas import VISIT_KEY, VISITS
from dinemart.session import checkpoint, materialise, release_materialised
from dinemart.sources.tables import read_table
from dinemart.sources.visits import filter_by_visit_dates, collect_visit_dates
from dinemart.sources.warehouse import Warehouse


def dropped_visit_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return visits whose latest delivered sales amount differs from the first stored amount."""
    visits_with_amount = parse_visits(read_landed_users(spark, location)).dropna(
        subset="sales_amount"
    )
    latest_visits = checkpoint(
        one_per_visit(visits_with_amount, _latest_first()).select(
            *VISIT_KEY, "doc_id", F.col("sales_amount").alias("feed_amount")
        )
    )
    stored_visits = filter_by_visit_dates(
        read_table(spark, location, VISITS), collect_visit_dates(latest_visits)
    ).select(*VISIT_KEY, "inserted_at", valid_sales_amount().alias("stored_amount"))
    first_stored = first_per_group(
        join_lookup(stored_visits, latest_visits, VISIT_KEY),
        VISIT_KEY,
        ["inserted_at", F.asc_nulls_last("stored_amount")],
    )
    amount_differs = ~round_to_cents(F.col("stored_amount")).eqNullSafe(
        round_to_cents(F.col("feed_amount"))
    )
    return first_stored.filter(amount_differs).select(
        *VISIT_KEY, "doc_id", "stored_amount", "feed_amount"
    )


def merge_corrections(
    documents: DataFrame, location: str, load_time: datetime | None = None
) -> DataFrame:
    """Upsert visits: update existing rows with the latest delivered sales amount and insert new ones.

    Only partitions with an updated row are rewritten; inserted rows are appended. Returns the changed
    rows with their post-merge values and a ``merge_action``. Existing visits are Bloom-filtered before
    each join, so most non-matching rows avoid the shuffle.
    """
    load = LoadRun(Warehouse(documents.sparkSession, location), load_time)
    table = load.warehouse.table(VISITS)
    visits = parse_visits(documents)
    load.quarantine_invalid_visits(visits)
    latest_visits = materialise(one_per_visit(visits, _latest_first()))
    new_amounts = latest_visits.select(
        *VISIT_KEY, F.col("sales_amount").alias("new_amount")
    )
    candidate_matches = split_by_bloom_filter(
        table.on_dates(collect_visit_dates(latest_visits)), latest_visits, VISIT_KEY
    ).may_match
    matched = materialise(join_lookup(candidate_matches, new_amounts, VISIT_KEY))

    updates = matched.dropna(subset="new_amount").filter(
        ~F.col("sales_amount").eqNullSafe(F.col("new_amount"))
    )
    inserts = build_fact_rows(
        filter_new_records(latest_visits, matched, VISIT_KEY), load.time
    )
    changes = materialise(
        union_all(
            [
                _with_new_amount(updates).withColumn("merge_action", F.lit("updated")),
                inserts.withColumn("merge_action", F.lit("inserted")),
            ]
        )
    )
    release_materialised(latest_visits, matched)
    updated_rows = changes.filter(F.col("merge_action") == "updated")
    corrections = updated_rows.select(
        *VISIT_KEY, F.col("sales_amount").alias("new_amount")
    ).distinct()
    partitions = table.parts_of(updated_rows)
    update_candidates, unmatched = split_by_bloom_filter(
        table.read_parts(partitions), updated_rows, VISIT_KEY
    )
    merged = _with_new_amount(
        join_lookup(update_candidates, corrections, VISIT_KEY, "left")
    )
    table.replace_parts(partitions, unmatched.unionByName(merged))
    table.append_filed(changes.filter(F.col("merge_action") == "inserted"))
    return changes


def visit_corrections_merge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the merge on a copy of a snapshot and return every visit with its ``merge_action``."""
    warehouse = Warehouse.scratch_copy(spark, snapshot, [VISITS])
    changes = merge_corrections(read_landed_users(spark, snapshot), warehouse.location)
    output_cols = [*VISIT_KEY, "sales_amount"]
    candidate_matches, unmatched = split_by_bloom_filter(
        warehouse.read(VISITS).select(*output_cols), changes, VISIT_KEY
    )
    changed_keys = changes.select(*VISIT_KEY).distinct()
    # A changed key may also have a row that already had the new amount. Only rows with changed keys are shuffled.
    unchanged_duplicates = join_lookup(
        candidate_matches, changed_keys, VISIT_KEY, "left_semi"
    ).exceptAll(changes.select(*output_cols))
    unchanged = union_all(
        [
            unmatched,
            join_lookup(candidate_matches, changed_keys, VISIT_KEY, "left_anti"),
            unchanged_duplicates,
        ]
    )
    return union_all(
        [
            unchanged.withColumn("merge_action", F.lit("kept")),
            changes.select(*output_cols, "merge_action"),
        ]
    )


def _latest_first() -> list[Column]:
    return [F.desc("delivered_at"), F.desc("doc_id"), F.desc("visit_no")]


def _with_new_amount(visits: DataFrame) -> DataFrame:
    return visits.withColumn(
        "sales_amount", F.coalesce("new_amount", "sales_amount")
    ).select(*VISITS.columns)
