"""Read-only data quality checks on the warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.numbers import (
    valid_sales_amount,
    coalesce_zero,
    sum_money,
    round_to_cents,
)
from dinemart.functions.times import interval_to_hours
from dinemart.operators.joins import union_all
from dinemart.operators.quantiles import exact_percentile
from dinemart.operators.ranking import top_per_group
from dinemart.plans.loading.documents import derive_visit_partition_columns
from dinemart.plans.views import (
    to_common_list_schema,
    union_list_tables,
    read_visits_with_non_null,
)
from dinemart.schemas import (
    PLACE_LISTS,
    USER_LISTS,
    USER_PROFILES,
    VISIT_KEY,
    VISIT_PARTITION,
    VISITS,
    TableSpec,
)
from dinemart.sources.tables import read_table

LATE_AFTER_HOURS = 24


def place_bridges_preview(
    spark: SparkSession, location: str, row_count: int = 20
) -> DataFrame:
    """Return the first ``row_count`` sorted rows of each place table, as a spot check after a place load."""
    sort_cols = ["place_id", "attr_value"]
    preview = union_all(
        to_common_list_schema(read_table(spark, location, spec), spec)
        .orderBy(*sort_cols)
        .limit(row_count)
        for spec in PLACE_LISTS
    )
    ranked = top_per_group(preview, ["table_name"], sort_cols, row_count, "row_no")
    return ranked.select("table_name", "row_no", *sort_cols)


def warehouse_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null keys, duplicate keys, orphan rows and rows in the wrong partition across the seven tables."""

    def read(spec: TableSpec) -> DataFrame:
        return read_table(spark, location, spec)

    user_ids = read(USER_PROFILES).select("user_id")
    place_ids = union_list_tables(spark, location, PLACE_LISTS).select("place_id")
    visits = read(VISITS)
    partition_matches_date = F.struct(*VISIT_PARTITION) == F.struct(
        *derive_visit_partition_columns().values()
    )
    wrong_partition_count = F.count_if(
        F.col("visit_date").isNotNull() & ~partition_matches_date
    )

    check_results = [
        (USER_PROFILES, _count_key_violations(read(USER_PROFILES), ["user_id"])),
        *(
            (spec, _count_key_violations(read(spec), spec.columns))
            for spec in (*USER_LISTS, *PLACE_LISTS)
        ),
        *(
            (spec, _count_orphans(read(spec), user_ids, "orphan_user"))
            for spec in (*USER_LISTS, VISITS)
        ),
        (VISITS, _count_key_violations(visits, VISIT_KEY)),
        (VISITS, _count_orphans(visits, place_ids, "orphan_place")),
        (
            VISITS,
            _aggregate_checks(
                visits, F.count("*"), wrong_partition=wrong_partition_count
            ),
        ),
    ]
    return union_all(
        result.select(F.lit(spec.name).alias("table_name"), "*")
        for spec, result in check_results
    )


def late_visit_report(spark: SparkSession, location: str) -> DataFrame:
    """Report ingestion latency per visit date, to help determine when that date's reports are final."""
    visits = read_visits_with_non_null(
        spark, location, "visit_date", "visit_time"
    ).withColumn("delay", F.col("inserted_at") - F.col("visit_time"))
    is_late = F.col("delay") > F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS))
    daily_stats = visits.groupBy("visit_date").agg(
        F.count("*").alias("visit_count"),
        F.count_if(is_late).alias("late_count"),
        coalesce_zero(
            round_to_cents(sum_money(F.when(is_late, valid_sales_amount())))
        ).alias("late_sales"),
        F.count_distinct("inserted_at").alias("load_count"),
        interval_to_hours(F.max("delay")).alias("max_delay_hours"),
    )
    delay_minutes = F.floor(F.col("delay").cast("bigint") / 60)
    return daily_stats.join(
        exact_percentile(visits, ["visit_date"], "delay", 95, delay_minutes),
        "visit_date",
    ).select(
        *daily_stats.columns[:-1],
        interval_to_hours(F.col("delay")).alias("p95_delay_hours"),
        "max_delay_hours",
    )


def _count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    row_count = F.col("rows")
    has_complete_key = reduce(and_, (F.col(column).isNotNull() for column in key_cols))
    return _aggregate_checks(
        df.groupBy(*key_cols).agg(F.count("*").alias("rows")),
        F.sum(row_count),
        null_key=F.sum(F.when(~has_complete_key, row_count)),
        repeated_key=F.sum(F.when(has_complete_key, row_count - 1)),
    )


def _count_orphans(df: DataFrame, parent_keys: DataFrame, check_name: str) -> DataFrame:
    """Count rows whose non-null foreign key is missing from ``parent_keys``, a single-column DataFrame."""
    (key_col,) = parent_keys.columns
    tagged_keys = union_all(
        [
            df.select(key_col, F.lit(1).alias("child")),
            parent_keys.withColumn("parent", F.lit(1)),
        ]
    )
    key_counts = tagged_keys.groupBy(key_col).agg(
        F.count("child").alias("rows"), F.count("parent").alias("parents")
    )
    is_orphan = F.col(key_col).isNotNull() & (F.col("parents") == 0)
    return _aggregate_checks(
        key_counts,
        F.sum("rows"),
        **{check_name: F.sum(F.when(is_orphan, F.col("rows")))},
    )


def _aggregate_checks(df: DataFrame, total_rows: Column, **checks: Column) -> DataFrame:
    """Return one row per named aggregate in ``checks``, even when ``df`` is empty."""
    counts = df.agg(
        coalesce_zero(total_rows).alias("total_rows"),
        *(coalesce_zero(expr).alias(name) for name, expr in checks.items()),
    )
    counts_by_check = F.create_map(
        *(expr for name in checks for expr in (F.lit(name), F.col(name)))
    )
    return counts.select(
        F.explode(counts_by_check).alias("check_name", "bad_rows"), "total_rows"
    )
