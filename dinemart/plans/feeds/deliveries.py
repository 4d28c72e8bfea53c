"""Feed delivery audits: schedule completeness and reconciliation of delivered visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinemart.functions.numbers import coalesce_zero, sum_money, round_to_cents
from dinemart.functions.times import whole_seconds
from dinemart.operators.joins import join_lookup, union_all
from dinemart.operators.ranking import first_per_group
from dinemart.operators.upsert import filter_new_records
from dinemart.plans.loading.documents import (
    EARLIEST_VISIT_ORDER,
    VALID_VERDICT,
    parse_visits,
)
from dinemart.plans.views import read_landed_users
from dinemart.schemas import USER_DETAILS, VISIT_KEY, VISITS
from dinemart.session import checkpoint, materialise
from dinemart.sources.feeds import FEEDS
from dinemart.sources.tables import read_table
from dinemart.sources.visits import filter_by_visit_dates, collect_visit_dates

SLOT_HOURS = 2

# A delivery is flagged as "thin" if its document count is below this fraction of the feed's median.
LOW_VOLUME_RATIO = 0.5


def delivery_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count the quarantined, already stored, duplicate and new visits in each user feed delivery.

    The four counts sum to ``sent_count``. Loading the deliveries in order must append exactly
    ``new_count`` rows; any other number means the load dropped or duplicated visits.
    """
    row_count = F.col("copies")
    is_valid = F.col("verdict") == VALID_VERDICT
    delivered = materialise(
        parse_visits(read_landed_users(spark, location))
        .groupBy("delivered_at", "verdict", *VISIT_KEY)
        .agg(F.count("*").alias("copies"))
    )
    existing_visits = filter_by_visit_dates(
        read_table(spark, location, VISITS), collect_visit_dates(delivered)
    )
    new_visits = checkpoint(
        filter_new_records(delivered.filter(is_valid), existing_visits, VISIT_KEY)
    )
    partial_counts = [
        read_table(spark, location, USER_DETAILS).select(
            "delivered_at", F.lit(1).alias("documents")
        ),
        delivered.select(
            "delivered_at",
            row_count.alias("sent"),
            F.when(is_valid, row_count).alias("loadable"),
        ),
        new_visits.select("delivered_at", row_count.alias("unstored")),
        new_visits.groupBy(*VISIT_KEY).agg(
            F.min("delivered_at").alias("delivered_at"), F.lit(1).alias("new")
        ),
    ]
    totals = {
        name: coalesce_zero(F.sum(name))
        for name in ("documents", "sent", "loadable", "unstored", "new")
    }
    return (
        union_all(partial_counts)
        .groupBy("delivered_at")
        .agg(
            totals["documents"].alias("doc_count"),
            totals["sent"].alias("sent_count"),
            (totals["sent"] - totals["loadable"]).alias("quarantined_count"),
            (totals["loadable"] - totals["unstored"]).alias("stored_count"),
            (totals["unstored"] - totals["new"]).alias("repeated_count"),
            totals["new"].alias("new_count"),
        )
    )


def same_day_return_visits(spark: SparkSession, location: str) -> DataFrame:
    """Report same-day return visits to a place and the sales lost when the load deduplicates them.

    The load keeps only the earliest visit per user, place and date. Records in the same second count as
    one visit, using the amount of the record the load would keep. Any later second is a return visit.
    """
    valid_visits = parse_visits(read_landed_users(spark, location)).filter(
        F.col("verdict") == VALID_VERDICT
    )
    with_second = valid_visits.withColumn("second", whole_seconds("visit_time"))
    visits = materialise(
        first_per_group(
            with_second, [*VISIT_KEY, "second"], EARLIEST_VISIT_ORDER
        ).select(*VISIT_KEY, "visit_time", "sales_amount")
    )
    visit_counts = visits.groupBy(*VISIT_KEY).agg(
        F.min("visit_time").alias("kept_time"), F.count("*").alias("visits")
    )
    return (
        join_lookup(visits, visit_counts.filter(F.col("visits") > 1), VISIT_KEY)
        .filter(F.col("visit_time") > F.col("kept_time"))
        .groupBy(*VISIT_KEY, "kept_time")
        .agg(
            F.max("visit_time").alias("last_time"),
            F.count("*").alias("return_count"),
            round_to_cents(sum_money("sales_amount")).alias("lost_sales"),
        )
    )


def delivery_schedule_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count documents per feed and two-hour slot, flagging ``missed`` and ``thin`` (low-volume) slots.

    Slots span the first to the last delivery across both feeds, so a feed that stops delivering is detected.
    """
    arrivals = union_all(
        read_table(spark, location, feed.landing).select(
            F.lit(feed.name).alias("feed"), "delivered_at"
        )
        for feed in FEEDS
    )
    slot_start = F.window("delivered_at", f"{SLOT_HOURS} hours")["start"].alias(
        "slot_start"
    )
    deliveries = checkpoint(
        arrivals.select("feed", slot_start).groupBy("feed", "slot_start").count()
    )
    slots = F.sequence(
        F.min("slot_start"),
        F.max("slot_start"),
        F.make_dt_interval(hours=F.lit(SLOT_HOURS)),
    )
    schedule = (
        deliveries.agg(slots.alias("slots"))
        .withColumn("feed", F.explode(F.lit([feed.name for feed in FEEDS])))
        .select("feed", F.explode("slots").alias("slot_start"))
    )
    count = F.col("count")
    median_count = F.median("count").over(Window.partitionBy("feed"))
    status = (
        F.when(count.isNull(), "missed")
        .when(count < LOW_VOLUME_RATIO * median_count, "thin")
        .otherwise("ok")
    )
    return schedule.join(deliveries, schedule.columns, "left").select(
        *schedule.columns,
        coalesce_zero(count).alias("doc_count"),
        status.alias("status"),
    )
