"""Erase users on request from every table that stores their data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.operators.joins import join_lookup, union_all
from dinemart.plans.maintenance.changes import (
    files_changed,
    partition_figures,
    sum_row_counts,
    sum_partition_sales,
)
from dinemart.plans.maintenance.side_tables import SIDE_TABLES
from dinemart.schemas import (
    ERASURE_REQUESTS,
    QUARANTINE_ENTRIES,
    USER_LISTS,
    USER_PROFILES,
    USER_TABLES,
    VISIT_PARTITION,
    VISITS,
)
from dinemart.session import cached, materialise, run_concurrently
from dinemart.sources.tables import Table, read_table
from dinemart.sources.warehouse import QUARANTINE, Warehouse

# Tables that store rejected raw text: (table spec, text column, regex for the prefix before a user id).
_QUARANTINE_TEXT_COLUMNS = (
    (QUARANTINE_ENTRIES, "entry_text", '"userId" *: *"'),
    (QUARANTINE, "record", '"user(?:Id|_id)" *: *"'),
)


def erase_users(requests: DataFrame, location: str) -> None:
    """Delete each requested ``user_id`` from the warehouse, its side tables and both quarantine tables.

    Only partitions containing a requested user are rewritten, so the job is idempotent. If a killed job
    left copies of rows behind, this one raises after the erasure and lists the directories to delete.
    """
    warehouse = Warehouse(requests.sparkSession, location)
    jobs = [
        (warehouse.table(spec), _erase_rows)
        for spec in (*USER_TABLES, *SIDE_TABLES)
        if "user_id" in spec.columns
    ]
    jobs += [
        (warehouse.table(spec), partial(_erase_rows_mentioning_users, column, lead))
        for spec, column, lead in _QUARANTINE_TEXT_COLUMNS
    ]
    with cached(requests.select("user_id").dropna().distinct()) as users:
        run_concurrently(
            warehouse.spark,
            [partial(erase, table, users) for table, erase in jobs if table.exists()],
        )
    if leftover_dirs := [path for table, _ in jobs for path in table.leftovers()]:
        raise RuntimeError(
            f"the tables are clean, but erased rows may remain in: {', '.join(leftover_dirs)}"
        )


def user_erasure(spark: SparkSession, snapshot: str) -> DataFrame:
    """Dry-run the requested erasures on a snapshot copy and report the changes per table and visit partition."""
    other_specs = (USER_PROFILES, *USER_LISTS, QUARANTINE_ENTRIES)
    warehouse = Warehouse.scratch_copy(spark, snapshot, [VISITS, *other_specs])

    def compute_table_stats(label: str) -> DataFrame:
        stats = {
            spec.name: warehouse.read(spec).agg(F.count("*").alias(f"rows_{label}"))
            for spec in other_specs
        }
        stats[VISITS.name] = partition_figures(warehouse.read(VISITS), label)
        return union_all(
            df.withColumn("table_name", F.lit(name)) for name, df in stats.items()
        )

    stats_before = materialise(compute_table_stats("before"))
    erase_users(read_table(spark, snapshot, ERASURE_REQUESTS), warehouse.location)
    return (
        union_all([stats_before, compute_table_stats("after")])
        .groupBy("table_name", *VISIT_PARTITION)
        .agg(
            sum_row_counts("before"),
            sum_row_counts("after"),
            sum_partition_sales("after"),
            files_changed(),
        )
    )


def _erase_rows(table: Table, users: DataFrame) -> None:
    partitions = table.parts_of(
        join_lookup(table.read(), users, "user_id", "left_semi")
    )
    table.replace_parts(
        partitions,
        join_lookup(table.read_parts(partitions), users, "user_id", "left_anti"),
    )


def _erase_rows_mentioning_users(
    column: str, lead: str, table: Table, users: DataFrame
) -> None:
    """Delete rows whose raw text contains a requested user id after the ``lead`` regex.

    The text may be malformed, so it is searched rather than parsed. The join key is the text up to the
    next quote, and the candidates are then checked against the full id.
    """
    text_hash = F.sha2(column, 256).alias("_digest")
    extracted_id = F.explode(
        F.array_distinct(F.regexp_extract_all(column, F.lit(f'(?={lead}([^"]*)")')))
    )
    candidates = join_lookup(
        table.read().withColumn("_named", extracted_id),
        users.withColumn("_named", F.substring_index("user_id", '"', 1)),
        "_named",
    )
    escaped_id = F.regexp_replace("user_id", r"\p{Punct}", r"\\$0")
    matches = candidates.filter(
        F.regexp_like(column, F.concat(F.lit(lead), escaped_id, F.lit('"')))
    )
    partitions = table.parts_of(matches)
    stored = table.read_parts(partitions).select("*", text_hash)
    table.replace_parts(
        partitions,
        join_lookup(
            stored, matches.select(text_hash).distinct(), "_digest", "left_anti"
        ),
    )
