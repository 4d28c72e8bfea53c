"""Check the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest

from dinemart.plans.guests.gaps import get_visit_gaps_for_day
from dinemart.plans.sales.rankings import build_leaderboard_from_storage
from dinemart.reports import REPORTS
from dinemart.schemas import VISITS
from dinemart.sources.layout import rebalance_for_write
from dinemart.sources.visits import VisitTable
from dinemart.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_ranking_prunes_columns_and_limits_groups_before_shuffle(spark, small, plan_of):
    ranking_df = build_leaderboard_from_storage(spark, small, 3)
    assert "ReadSchema: struct<place_id:bigint,sales_amount:double>" in plan_of(
        ranking_df
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_of(ranking_df, "simple"))


def test_gap_report_prunes_partitions_and_avoids_window(spark, odd, plan_of):
    plan = plan_of(
        get_visit_gaps_for_day(
            spark, Warehouse.scratch_copy(spark, odd, [VISITS]).location, "2020-05-10"
        )
    )
    assert re.search(r"PartitionFilters: .*visit_day#\d+ = 10", plan)
    assert "Window" not in plan


def test_load_pushes_date_filter_down_to_history_scan(spark, odd, plan_of):
    history_df = VisitTable(spark, odd, VISITS).on_dates(
        [date(2020, 4, 28), date(2020, 4, 29)]
    )
    assert "PushedFilters: [In(visit_date" in plan_of(history_df)


@pytest.mark.parametrize("rows", [10, 10**12])
def test_write_rebalances_partitions_at_any_size(spark, plan_of, rows):
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_of(
        rebalance_for_write(spark.range(rows), ["id"])
    )


@pytest.mark.parametrize("count", [1000, 1001])
def test_rank_column_is_int_regardless_of_limit(spark, odd, count):
    assert (
        dict(build_leaderboard_from_storage(spark, odd, count).dtypes)["sales_rank"]
        == "int"
    )


@pytest.mark.parametrize(
    "name",
    [
        "user_json_read",
        "visit_outings",
        "favorite_cuisine_match",
        "approx_cuisine_guests",
    ],
)
def test_no_python_udf_cross_join_or_forced_broadcast(spark, small, plan_of, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|Broadcast",
        plan_of(REPORTS[name](session, small)),
    )
