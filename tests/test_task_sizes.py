"""The number of rows per sort task stays bounded regardless of input size."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from dinemart.operators import ranking
from dinemart.plans.geography.areas import place_catchment
from dinemart.plans.sales.outliers import sales_amount_outliers
from dinemart.plans.sales.periods import place_rolling_sales
from dinemart.sources import layout
from tests.comparing import assert_matches_statement
from tests.snapshots import make_visit

ROWS_PER_TASK = 100


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


@pytest.fixture
def slice_sizes(monkeypatch):
    """Record the row count of the largest partition in each partitioned sort."""
    checkpoint, max_sizes = ranking.checkpoint, []

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        max_sizes.append(get_max_partition_size(checkpointed_df))
        return checkpointed_df

    monkeypatch.setattr(ranking, "checkpoint", spy_checkpoint)
    return max_sizes


def test_catchment_sort_partitions_are_bounded_with_duplicate_home_locations(
    spark, snapshot, slice_sizes
):
    location = snapshot(
        user_profiles=[
            {"user_id": f"U{n}", "latitude": n % 2 / 4, "longitude": n % 3 / 4}
            for n in range(900)
        ],
        fct_visits=[make_visit(f"U{n}", 7) for n in range(900)],
    )
    assert_matches_statement(
        place_catchment(spark, location), location, "place_catchment"
    )
    assert max(slice_sizes) < 2 * ROWS_PER_TASK


def test_rolling_sales_partition_sizing_includes_days_without_visits(spark, snapshot):
    days = [str(date(2020, 1, 1) + timedelta(day_offset)) for day_offset in (0, 9)]
    location = snapshot(
        fct_visits=[
            make_visit("U1", place, day, sales_amount=2.5)
            for place in range(300)
            for day in days
        ]
    )
    sales_df = place_rolling_sales(spark, location)
    assert_matches_statement(sales_df, location, "place_rolling_sales")
    assert get_max_partition_size(sales_df) < 3 * ROWS_PER_TASK


def test_outlier_sort_partitions_are_bounded_with_skewed_place_key(
    spark, snapshot, slice_sizes
):
    location = snapshot(
        fct_visits=[
            make_visit("U1", 7, sales_amount=n / 4)
            for n in (*range(1200), 90_000, 90_000)
        ]
    )
    assert_matches_statement(
        sales_amount_outliers(spark, location), location, "sales_amount_outliers"
    )
    assert max(slice_sizes) < 2 * ROWS_PER_TASK
