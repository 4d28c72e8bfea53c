"""Tests that visits are joined to guest columns within the tasks that write them."""

from pyspark.sql import functions as F

from dinemart.operators.monthly import MonthlyPartitioner
from dinemart.plans.views import read_visits_with_non_null
from tests.comparing import assert_same_rows
from tests.snapshots import make_visit


def test_guest_join_keeps_small_single_month_partitions_with_skewed_or_null_keys(
    spark, snapshot
):
    guests = [*(f"U{i}" for i in range(200)), *["U0", None] * 200]
    rows = [
        make_visit(guest, place, f"2020-0{month}-10")
        for month in (1, 2, 3)
        for place, guest in enumerate(guests)
    ]
    visits = read_visits_with_non_null(spark, snapshot(fct_visits=[*rows, *rows[:3]]))
    users = spark.createDataFrame(
        [(None, -1), *((f"U{n}", n) for n in range(0, 300, 2))],
        "user_id string, age int",
    )
    joined = MonthlyPartitioner(visits, visits_per_task=100).with_guests(visits, users)
    assert_same_rows(
        joined, visits.join(users, "user_id", "left").select(*joined.columns).collect()
    )
    partitions = (
        joined.withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
        .groupby("task")
    )
    assert partitions.size().max() < 150 and partitions.visit_month.nunique().max() == 1
