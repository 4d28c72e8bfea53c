"""Replay quarantined lines and visits after they have been corrected upstream."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinemart.functions.json_text import parse_object
from dinemart.functions.numbers import coalesce_zero, parse_place_id
from dinemart.functions.times import parse_written_date
from dinemart.operators.joins import union_all
from dinemart.operators.ranking import first_per_group
from dinemart.plans.loading.documents import filter_places_with_id, parse_visits
from dinemart.plans.loading.load import LoadRun
from dinemart.schemas import (
    PLACE_LISTS,
    QUARANTINE_CORRECTIONS,
    QUARANTINE_ENTRIES,
    RAW_VISIT,
    USER_LISTS,
    WAREHOUSE_TABLES,
    ListTableSpec,
)
from dinemart.session import materialise, release_materialised, run_concurrently
from dinemart.sources.feeds import (
    ACCEPTED,
    BAD_KEY,
    BLANK,
    NOT_JSON_OBJECT,
    PLACE_FEED,
    USER_FEED,
    Feed,
    parse_lines,
)
from dinemart.sources.tables import read_table
from dinemart.sources.warehouse import Warehouse

LOADED, UNCORRECTED = "loaded", "uncorrected"

_ENTRY_DEDUP_ORDER = ("doc_id", "visit_time", "visit_no")
_FEED_VISIT_SCHEMA = USER_FEED.json_schema[
    "placeInteractionDetails"
].dataType.elementType


def replay_quarantine(
    corrections: DataFrame, location: str, load_time: datetime | None = None
) -> DataFrame:
    """Validate the latest correction for each quarantine entry and load the valid ones as one batch.

    Returns each entry's ``outcome`` with its ``list_rows`` and ``new_visits`` counts. Loaded entries are removed from
    quarantine last, so an interrupted replay can be rerun. The rest stay quarantined with their outcome recorded.
    """
    spark = corrections.sparkSession
    load = LoadRun(Warehouse(spark, location), load_time)
    quarantine = load.warehouse.table(QUARANTINE_ENTRIES)
    entries = quarantine.read().select(
        "entry_id", "kind", F.col("outcome").alias("earlier_outcome")
    )
    latest_corrections = first_per_group(
        corrections, ["entry_id"], [F.desc("corrected_at"), F.desc("correction_id")]
    )
    validated = materialise(
        _validate_corrections(entries.join(latest_corrections, "entry_id"))
    )

    accepted = validated.filter(F.col("outcome") == LOADED)
    users = accepted.filter(F.col("kind") == "user")
    places = filter_places_with_id(accepted.filter(F.col("kind") == "place"))
    new_visit_counts = (
        load.new_visits(parse_visits(accepted), _ENTRY_DEDUP_ORDER)
        .groupBy("doc_id")
        .count()
    )
    report = materialise(
        entries.join(
            validated.join(new_visit_counts, "doc_id", "left"),
            F.col("entry_id") == F.col("doc_id"),
            "left",
        ).select(
            "entry_id",
            F.coalesce("outcome", F.lit(UNCORRECTED)).alias("outcome"),
            coalesce_zero("list_rows").alias("list_rows"),
            coalesce_zero("count").alias("new_visits"),
            "earlier_outcome",
        )
    )
    steps = [
        partial(load.lists, users, USER_LISTS),
        partial(load.lists, places, PLACE_LISTS),
    ]
    run_concurrently(
        spark,
        [
            *steps,
            partial(load.profiles, users),
            partial(load.visits, accepted, _ENTRY_DEDUP_ORDER),
        ],
    )
    release_materialised(validated)

    partitions = quarantine.parts_of(
        report.filter(~F.col("outcome").eqNullSafe(F.col("earlier_outcome")))
    )
    rejected = report.filter(F.col("outcome") != LOADED)
    quarantine.replace_parts(
        partitions,
        quarantine.read_parts(partitions).drop("outcome").join(rejected, "entry_id"),
    )
    return report.drop("earlier_outcome")


def quarantine_replay(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the replay on a copy of a snapshot and return the outcome of each quarantine entry."""
    warehouse = Warehouse.scratch_clone(
        spark, snapshot, [*WAREHOUSE_TABLES, QUARANTINE_ENTRIES]
    )
    return replay_quarantine(
        read_table(spark, snapshot, QUARANTINE_CORRECTIONS), warehouse.location
    )


def _validate_corrections(corrected_entries: DataFrame) -> DataFrame:
    """Parse each corrected entry into a document with a validation ``outcome``, using ``entry_id`` as ``doc_id``."""
    kind = F.col("kind")
    lines = corrected_entries.select("entry_id", "corrected_at", "kind", "entry_text")
    lines = lines.toDF("doc_id", "delivered_at", "kind", "line_text")
    validated_dfs = [
        _validate_lines(lines.filter(kind == "user"), USER_FEED, USER_LISTS),
        _validate_lines(lines.filter(kind == "place"), PLACE_FEED, PLACE_LISTS),
        _validate_visits(lines.filter(~kind.isin("user", "place"))),
    ]
    return union_all(validated_dfs).drop("line_text")


def _validate_lines(
    lines: DataFrame, feed: Feed, list_specs: tuple[ListTableSpec, ...]
) -> DataFrame:
    verdict = F.col("verdict")
    element_count = sum(
        F.coalesce(F.array_size(spec.source_list), F.lit(1)).cast("long")
        for spec in list_specs
    )
    outcome = (
        F.when(verdict == ACCEPTED, LOADED)
        .when(verdict == BLANK, NOT_JSON_OBJECT)
        .otherwise(verdict)
    )
    list_row_count = F.when(verdict == ACCEPTED, element_count)
    return parse_lines(lines, feed).withColumns(
        {"outcome": outcome, "list_rows": list_row_count}
    )


def _validate_visits(lines: DataFrame) -> DataFrame:
    """Validate each visit and wrap it in a user document containing only that visit."""
    payload = F.col("sent")
    schema = StructType([USER_FEED.json_schema["userId"], *_FEED_VISIT_SCHEMA])
    outcome = (
        F.when(payload.isNull(), NOT_JSON_OBJECT)
        .when(
            payload["userId"].isNull() | parse_place_id(payload["placeID"]).isNull(),
            BAD_KEY,
        )
        .when(parse_written_date(payload["visitDate"]).isNull(), "bad_date")
        .otherwise(LOADED)
    )
    visits = F.array(
        F.struct(*(payload[name] for name in _FEED_VISIT_SCHEMA.names)).cast(RAW_VISIT)
    )
    parsed = lines.withColumn("sent", parse_object(F.col("line_text"), schema))
    document_cols = {
        "user_id": payload["userId"],
        "place_interaction_details": visits,
        "outcome": outcome,
    }
    return parsed.withColumns(document_cols).drop("sent")
