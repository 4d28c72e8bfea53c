"""Groups of users who eat out together.

Users share a bill when they visit the same place in the same second, and are companions if they do so on
at least three dates. Small groups are paired directly. A bill key can also be heavily skewed, such as
midnight at a busy place whose source sends no time, so large groups are never expanded into user pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinemart.functions.sets import overlap_upper_bound, set_fingerprint, set_sketch
from dinemart.functions.times import whole_seconds
from dinemart.operators.components import connected_components
from dinemart.operators.joins import join_lookup, union_all, with_group_size
from dinemart.operators.pairs import symmetrise_pairs, element_pairs, pairs_within
from dinemart.operators.ranking import top_per_group
from dinemart.plans.views import read_visits_with_non_null
from dinemart.session import materialise

MIN_DATES_TOGETHER = 3

# A bill with more users than this is treated as a large group. Affects performance only.
MAX_SMALL_GROUP_SIZE = 16

# Cohorts in up to this many large groups use pairs of groups as join keys. Affects performance only.
LARGE_GROUP_COUNT_THRESHOLD = 48

_BILL_KEY = ("place_id", "visit_date", "second")


def dining_circles(
    spark: SparkSession,
    location: str,
    largest_table: int = MAX_SMALL_GROUP_SIZE,
    few_crowds: int = LARGE_GROUP_COUNT_THRESHOLD,
) -> DataFrame:
    """Assign each user with a companion to a circle: a connected component of the companion graph."""
    edges = materialise(
        _build_companion_edges(
            materialise(_get_shared_bill_users(spark, location)),
            largest_table,
            few_crowds,
        )
    )
    members = connected_components(edges).select(
        F.col("node").alias("user_id"), F.col("component").alias("circle_id")
    )
    degrees = edges.groupBy(F.col("a").alias("user_id")).agg(
        F.sum("companions").alias("companion_count")
    )
    return (
        with_group_size(members, ["circle_id"], "circle_size")
        .join(degrees, "user_id")
        .select("user_id", "circle_id", "circle_size", "companion_count")
    )


def _get_shared_bill_users(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct (``user_id``, ``bill``) rows for multi-user bills. Bills sort by guest count, then by hash."""
    bill_users = (
        read_visits_with_non_null(
            spark, location, "user_id", "place_id", "visit_date", "visit_time"
        )
        .select(
            "user_id",
            "place_id",
            "visit_date",
            whole_seconds("visit_time").alias("second"),
        )
        .distinct()
    )
    shared_bills = (
        bill_users.groupBy(*_BILL_KEY)
        .agg(F.count("*").alias("guests"))
        .filter(F.col("guests") > 1)
    )
    bill = F.struct("guests", F.hash(*_BILL_KEY).alias("lot"), *_BILL_KEY)
    return join_lookup(bill_users, shared_bills, _BILL_KEY).select(
        "user_id", bill.alias("bill")
    )


def _build_companion_edges(
    bill_users: DataFrame, largest_table: int, few_crowds: int
) -> DataFrame:
    """Build edges from user ``a`` to ``b`` that span the circles. ``companions`` sums to the companion count of ``a``."""
    is_large_group = F.col("bill.guests") > largest_table
    small_group_pairs = (
        pairs_within(bill_users.filter(~is_large_group), ["bill"], "user_id")
        .groupBy(F.col("a.user_id").alias("a"), F.col("b.user_id").alias("b"))
        .agg(F.collect_set("bill.visit_date").alias("dates"))
    )
    large_group_users = bill_users.filter(is_large_group)
    if large_group_users.isEmpty():
        return _build_pairwise_edges(small_group_pairs)

    cohorts = materialise(_assign_cohorts(large_group_users))
    small_group_pairs = materialise(_with_cohort_pair(small_group_pairs, cohorts))
    leaders = cohorts.filter(F.col("user_id") == F.col("troupe.leader"))
    cohort_bills = materialise(
        join_lookup(large_group_users, leaders, "user_id").drop("user_id")
    )
    candidates = likely_troupe_pairs(cohort_bills, few_crowds)
    pairs = union_all(
        [candidates, small_group_pairs.select("low", "high").dropna()]
    ).distinct()
    shared_cohort_dates = materialise(_get_shared_cohort_dates(pairs, cohort_bills))

    # Exclude pairs that qualify through large groups alone, as the cohort edges already count them.
    remaining_pairs = (
        join_lookup(small_group_pairs, shared_cohort_dates, ["low", "high"], "left")
        .withColumn("crowd_dates", F.coalesce("crowd_dates", F.array()))
        .filter(~_has_enough_dates("crowd_dates"))
        .withColumn("dates", F.array_union("dates", "crowd_dates"))
    )
    return union_all(
        [
            _build_pairwise_edges(remaining_pairs),
            _build_cohort_edges(
                shared_cohort_dates.filter(_has_enough_dates("crowd_dates")), cohorts
            ),
        ]
    )


def _build_pairwise_edges(pairs: DataFrame) -> DataFrame:
    return symmetrise_pairs(
        pairs.filter(_has_enough_dates("dates")).select("a", "b")
    ).withColumn("companions", F.lit(1))


def _assign_cohorts(crowds: DataFrame) -> DataFrame:
    """Group users with identical sets of large groups into cohorts, comparing the sets by a 128-bit hash.

    The cohort column ``troupe`` is a struct of bill count (``bills``), lowest user id (``leader``) and size (``members``).
    """
    users = crowds.groupBy("user_id").agg(
        F.count("*").alias("bills"), set_fingerprint(F.col("bill")).alias("crowds")
    )
    cohort = F.struct(
        "bills", F.min("user_id").alias("leader"), F.count("*").alias("members")
    )
    cohorts = users.groupBy("bills", "crowds").agg(cohort.alias("troupe"))
    return join_lookup(users, cohorts, ["bills", "crowds"]).select("user_id", "troupe")


def _with_cohort_pair(pairs: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Add the users' cohorts as ``low`` and ``high``. ``low`` is null unless both users have a cohort."""
    for side in "ab":
        pairs = join_lookup(pairs, cohorts.toDF(side, f"troupe_{side}"), side, "left")
    low, high = (
        F.sort_array(F.array("troupe_a", "troupe_b"))[index] for index in range(2)
    )
    return pairs.select("a", "b", "dates", low.alias("low"), high.alias("high"))


def likely_troupe_pairs(cohort_bills: DataFrame, few_crowds: int) -> DataFrame:
    """Return cohort pairs (``low``, ``high``) that may share large groups on three dates, including self-pairs.

    Uses prefix filtering. After each cohort drops the date of its largest group, a qualifying pair still shares
    two groups, so cohorts are joined on pairs of groups and a single chance overlap yields no candidate. Frequent
    cohorts (more than ``few_crowds`` groups) would generate too many pairs and are joined to the others on single
    groups instead, which lets each side drop the two dates with its largest groups. Both joins prune pairs whose
    sketches show fewer than three shared groups.
    """
    daily_max_bills = cohort_bills.groupBy("troupe", "bill.visit_date").agg(
        F.max("bill").alias("limit")
    )
    ranked = top_per_group(
        daily_max_bills, ["troupe"], [F.desc("limit")], MIN_DATES_TOGETHER, "rank"
    )
    prefix_limits = ranked.groupBy("troupe").agg(
        F.sort_array(F.collect_list("limit")).alias("limits")
    )
    prefix_limits = prefix_limits.filter(_has_enough_dates("limits"))
    cohort_sketches = prefix_limits.join(
        cohort_bills.groupBy("troupe").agg(set_sketch(F.col("bill")).alias("sketch")),
        "troupe",
    )
    bill = F.col("bill")
    is_frequent = F.col("troupe.bills") > few_crowds
    prefix_bills = materialise(
        join_lookup(cohort_bills, cohort_sketches, "troupe").filter(
            bill <= F.col("limits")[1]
        )
    )
    is_candidate = (
        overlap_upper_bound(F.col("a.sketch"), F.col("b.sketch")) >= MIN_DATES_TOGETHER
    )

    signatures = (
        prefix_bills.filter(~is_frequent)
        .groupBy("troupe", "sketch")
        .agg(F.sort_array(F.collect_list(bill)).alias("bills"))
        .select("troupe", "sketch", F.inline(element_pairs(F.col("bills"))))
        .filter(F.col("a.visit_date") != F.col("b.visit_date"))
        .select("troupe", "sketch", F.xxhash64("a", "b").alias("signature"))
    )
    signature_matches = (
        pairs_within(signatures, ["signature"], "troupe")
        .filter(is_candidate)
        .select("a.troupe", "b.troupe")
    )
    frequent_first = F.struct((~is_frequent).alias("occasional"), "troupe").alias(
        "turn"
    )
    single_bills = prefix_bills.filter(bill <= F.col("limits")[0]).select(
        "troupe", "sketch", "bill", frequent_first
    )
    single_bill_matches = (
        pairs_within(single_bills, ["bill"], "turn", leads=is_frequent)
        .filter(is_candidate)
        .select(F.least("a.troupe", "b.troupe"), F.greatest("a.troupe", "b.troupe"))
    )
    return (
        signature_matches.union(single_bill_matches)
        .union(prefix_limits.select("troupe", "troupe"))
        .toDF("low", "high")
    )


def _get_shared_cohort_dates(pairs: DataFrame, cohort_bills: DataFrame) -> DataFrame:
    """Return the dates on which each cohort pair shared a large group, joining from the cohort with fewer bills."""
    low_bills = join_lookup(
        pairs, cohort_bills.withColumnRenamed("troupe", "low"), "low"
    )
    shared_bills = join_lookup(
        low_bills,
        cohort_bills.withColumnRenamed("troupe", "high"),
        ["high", "bill"],
        "left_semi",
    )
    return shared_bills.groupBy("low", "high").agg(
        F.collect_set("bill.visit_date").alias("crowd_dates")
    )


def _build_cohort_edges(companion_pairs: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Build edges between the leaders of companion cohorts, and from each member to their own leader."""
    low, high = F.col("low"), F.col("high")
    directed_pairs = symmetrise_pairs(
        companion_pairs.select("low", "high"), "low", "high"
    ).distinct()
    companion_count = F.sum(high["members"] - (low == high).cast("int"))
    cohort_degrees = directed_pairs.groupBy(low.alias("troupe")).agg(
        companion_count.alias("companions")
    )
    member_edges = join_lookup(cohorts, cohort_degrees, "troupe").select(
        "user_id", "troupe.leader", "companions"
    )
    return member_edges.union(
        companion_pairs.select("low.leader", "high.leader", F.lit(0))
    ).toDF("a", "b", "companions")


def _has_enough_dates(dates_col: str) -> Column:
    return F.size(dates_col) >= MIN_DATES_TOGETHER
