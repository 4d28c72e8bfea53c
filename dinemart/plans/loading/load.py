"""Write a batch of documents to the warehouse.

Every step is idempotent: profiles and lists are upserted by key, and a visit is appended only if
it does not already exist. A load that fails at any point can therefore be recovered by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup
from dinemart.operators.ranking import Order
from dinemart.operators.sieve import split_by_bloom_filter
from dinemart.operators.upsert import without_keys_of
from dinemart.plans.loading.documents import (
    EARLIEST_VISIT_ORDER,
    VALID_VERDICT,
    build_fact_rows,
    filter_places_with_id,
    filter_users_with_id,
    list_rows,
    one_per_visit,
    build_profile_rows,
    parse_visits,
)
from dinemart.schemas import (
    PLACE_LISTS,
    USER_LISTS,
    USER_PROFILES,
    VISIT_KEY,
    VISITS,
    ListTableSpec,
    TableSpec,
)
from dinemart.session import cached, run_concurrently
from dinemart.sources.feeds import (
    ACCEPTED,
    BAD_KEY,
    PLACE_FEED,
    USER_FEED,
    Feed,
    should_quarantine,
)
from dinemart.sources.visits import collect_visit_dates
from dinemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class TableChange(NamedTuple):
    """Counts of the rows a load changed in one table. A replaced row counts as both removed and added."""

    rows_removed: int
    rows_added: int


# Keyed by table name.
Changes = dict[str, TableChange]
Step = Callable[[], Changes | None]


class LoadRun:
    """A single load run. ``time`` is the insert timestamp for its visits; ``load_id`` identifies its quarantine output."""

    def __init__(
        self,
        warehouse: Warehouse,
        load_time: datetime | None = None,
        load_id: str | None = None,
    ):
        self.warehouse = warehouse
        self.time = load_time or datetime.now(UTC).replace(tzinfo=None)
        self.load_id = load_id or f"{self.time:%Y%m%dT%H%M%S.%f}"

    def feed_lines(self, feed: Feed, parsed_lines: DataFrame) -> Changes:
        """Load the output of ``parse_lines_for_load`` and quarantine invalid lines. Callers should cache the input."""
        rejected = parsed_lines.filter(should_quarantine()).select(
            F.col("object_key").alias("origin"),
            F.col("verdict").alias("reason"),
            F.col("line_text").alias("record"),
        )
        documents = parsed_lines.filter(F.col("verdict") == ACCEPTED).select(
            "doc_id",
            F.lit(None).cast("timestamp_ntz").alias("delivered_at"),
            *feed.document_schema.fieldNames(),
        )
        quarantine_step = partial(
            self.warehouse.quarantine, rejected, f"{feed.name}_lines", self.load_id
        )
        return self._together([quarantine_step, *self._table_steps(feed, documents)])

    def place_documents(self, documents: DataFrame) -> Changes:
        """Upsert the payment methods, cuisines and parking of each place in a batch of documents."""
        return self._documents(PLACE_FEED, documents)

    def user_documents(self, documents: DataFrame) -> Changes:
        """Upsert the profile and preferences of each user in a batch, and append their new visits."""
        return self._documents(USER_FEED, documents)

    def quarantine_unidentified(self, feed: Feed, documents: DataFrame) -> None:
        """Quarantine documents without a valid ID."""
        rejected = documents.filter(feed.typed_key().isNull()).select(
            F.col("doc_id").alias("origin"),
            F.lit(BAD_KEY).alias("reason"),
            F.to_json(F.struct(*documents.columns)).alias("record"),
        )
        self.warehouse.quarantine(rejected, f"{feed.name}_documents", self.load_id)

    def profiles(self, users: DataFrame) -> Changes:
        """Upsert user profiles. The batch is not deduplicated, so a user with two documents gets two rows."""
        return self.replace_rows(USER_PROFILES, build_profile_rows(users))

    def lists(self, documents: DataFrame, specs: Iterable[ListTableSpec]) -> Changes:
        """Upsert each list table, replacing the existing rows of every ID that has at least one incoming row."""
        return self._together(
            partial(self.replace_rows, spec, list_rows(documents, spec))
            for spec in specs
        )

    def replace_rows(self, spec: TableSpec, updates: DataFrame) -> Changes:
        """Upsert ``updates``, replacing all existing rows with the same key (the table's first column)."""
        table = self.warehouse.table(spec)
        key_cols = spec.columns[:1]
        if not (partitions := table.parts_of(updates)):
            return _log_table_change(spec, TableChange(0, 0))
        update_keys = updates.select(
            *key_cols, F.lit(True).alias("replaced")
        ).distinct()
        observation = Observation()
        existing = join_lookup(
            table.read_parts(partitions), update_keys, key_cols, "left"
        ).observe(observation, F.count("replaced").alias("rows"))
        table.replace_parts(
            partitions,
            existing.filter(F.col("replaced").isNull())[spec.columns].union(
                updates[spec.columns]
            ),
        )
        return _log_table_change(
            spec,
            TableChange(_get_observed_row_count(observation), sum(partitions.values())),
        )

    def visits(
        self, documents: DataFrame, keep_first_by: Order = EARLIEST_VISIT_ORDER
    ) -> Changes:
        """Append visits with a new (user, place, date) key and quarantine invalid visits."""
        raw_if_invalid = F.when(F.col("verdict") != VALID_VERDICT, F.col("raw"))
        with cached(
            parse_visits(documents).withColumn("raw", raw_if_invalid)
        ) as visits:
            append_step = partial(
                self._append_visits, self.new_visits(visits, keep_first_by)
            )
            return self._together(
                [partial(self.quarantine_invalid_visits, visits), append_step]
            )

    def new_visits(self, visits: DataFrame, keep_first_by: Order) -> DataFrame:
        """Return the valid, deduplicated visits that are not already in the visit table.

        Existing visits are read only for the batch's dates, then Bloom-filtered to avoid shuffling them all when the
        batch is too large to broadcast. Pending files are reread on every run, so already loaded visits are dropped
        first and only new ones are ranked.
        """
        candidate_matches = split_by_bloom_filter(
            self.warehouse.table(VISITS).on_dates(collect_visit_dates(visits)),
            visits,
            VISIT_KEY,
        ).may_match
        valid_visits = visits.filter(F.col("verdict") == VALID_VERDICT)
        return one_per_visit(
            without_keys_of(valid_visits, candidate_matches, VISIT_KEY), keep_first_by
        )

    def quarantine_invalid_visits(self, visits: DataFrame) -> None:
        """Quarantine parsed visits without a valid user ID, place ID or date."""
        rejected = visits.filter(F.col("verdict") != VALID_VERDICT).select(
            F.concat_ws("#", "doc_id", "visit_no").alias("origin"),
            F.col("verdict").alias("reason"),
            F.to_json(F.struct("user_id", F.col("raw").alias("visit"))).alias("record"),
        )
        self.warehouse.quarantine(rejected, "visits", self.load_id)

    def _append_visits(self, new_visits: DataFrame) -> Changes:
        observation = Observation()
        self.warehouse.table(VISITS).append_filed(
            build_fact_rows(new_visits, self.time).observe(
                observation, F.count("*").alias("rows")
            )
        )
        return _log_table_change(
            VISITS, TableChange(0, _get_observed_row_count(observation))
        )

    def _documents(self, feed: Feed, documents: DataFrame) -> Changes:
        quarantine_step = partial(self.quarantine_unidentified, feed, documents)
        return self._together([quarantine_step, *self._table_steps(feed, documents)])

    def _table_steps(self, feed: Feed, documents: DataFrame) -> list[Step]:
        if feed is PLACE_FEED:
            return [partial(self.lists, filter_places_with_id(documents), PLACE_LISTS)]
        users = filter_users_with_id(documents)
        return [
            partial(self.visits, documents),
            partial(self.profiles, users),
            partial(self.lists, users, USER_LISTS),
        ]

    def _together(self, steps: Iterable[Step]) -> Changes:
        results = run_concurrently(self.warehouse.spark, steps)
        return {
            name: change
            for changes in results
            if changes
            for name, change in changes.items()
        }


def _get_observed_row_count(observation: Observation) -> int:
    """Return the row count observed during a write, or 0 if Spark pruned the branch as empty and has no metric."""
    try:
        return observation.get["rows"]
    except Py4JJavaError:
        return 0


def _log_table_change(spec: TableSpec, change: TableChange) -> Changes:
    log.info("%s: %d rows removed, %d added", spec.name, *change)
    return {spec.name: change}
