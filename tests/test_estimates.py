"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import pytest

from dinemart.plans.estimates.audiences import (
    approx_cuisine_audience_overlap,
    approx_cuisine_guests,
)
from dinemart.plans.estimates.quantiles import approx_spend_quantiles
from tests.comparing import CUISINE_VISITS_SQL, fetch_sql_rows
from tests.snapshots import make_visit, write_snapshot


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a snapshot skewed towards one place, with audiences and months too large for exact sketch results."""
    rng = Random(7)
    visits = [
        make_visit(
            f"U{rng.randrange(90_000)}",
            place,
            f"2020-05-{day}",
            sales_amount=round(rng.lognormvariate(3, 1), 2),
        )
        for place in (1, 1, 2, 3, 4)
        for day in ("01", "28", "29")
        for _ in range(10_000)
    ]
    menus = {
        1: ["grill", "tapas", "vegan"],
        2: ["grill"],
        3: ["grill", "grill", None],
        4: ["soup", "tapas"],
    }
    cuisines = [(place, cuisine) for place, menu in menus.items() for cuisine in menu]
    return write_snapshot(
        tmp_path_factory.mktemp("crowded"), fct_visits=visits, place_cuisines=cuisines
    )


@pytest.fixture(params=["odd", "medium", "crowded"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def test_rolling_distinct_guest_counts_are_within_tolerance(spark, location):
    exact = fetch_sql_rows(
        location,
        f"""WITH visits AS (FROM {CUISINE_VISITS_SQL} WHERE user_id IS NOT NULL AND visit_date IS NOT NULL)
        SELECT cuisine, day.visit_date, day.n, count(DISTINCT user_id)
        FROM (SELECT cuisine, visit_date, count(*) AS n FROM visits GROUP BY ALL) AS day JOIN visits USING (cuisine)
        WHERE day.visit_date - visits.visit_date BETWEEN 0 AND 27 GROUP BY ALL""",
    )
    rows = sorted(approx_cuisine_guests(spark, location).collect())
    for row, (*exact_fields, guest_count) in zip(rows, sorted(exact), strict=True):
        assert list(row[:3]) == exact_fields
        assert row.guests_28d == pytest.approx(guest_count, rel=0.05, abs=1)


def test_audience_overlap_is_within_tolerance(spark, location):
    user_lists = fetch_sql_rows(
        location,
        f"SELECT cuisine, list(user_id) FROM {CUISINE_VISITS_SQL} WHERE user_id NOT NULL GROUP BY 1",
    )
    audiences = {cuisine: set(users) for cuisine, users in user_lists}
    rows = sorted(approx_cuisine_audience_overlap(spark, location).collect())
    assert [row[:2] for row in rows] == list(combinations(sorted(audiences), 2))
    for row in rows:
        a = audiences[row.cuisine_a]
        b = audiences[row.cuisine_b]
        assert row[2:] == pytest.approx(
            (len(a | b), len(a & b)), abs=max(1, 0.05 * len(a | b))
        )


def test_spend_quantiles_are_within_rank_error(spark, location):
    exact = fetch_sql_rows(
        location,
        f"""SELECT cuisine, date_trunc('month', visit_date)::DATE, list(sales_amount ORDER BY sales_amount)
        FROM {CUISINE_VISITS_SQL} WHERE visit_date IS NOT NULL AND isfinite(sales_amount) GROUP BY ALL""",
    )
    rows = sorted(approx_spend_quantiles(spark, location).collect())
    for row, (*key, amounts) in zip(rows, sorted(exact), strict=True):
        assert list(row[:3]) == [*key, len(amounts)]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (quantile + 0.005) * len(amounts)
            assert bisect_right(amounts, estimate) >= (quantile - 0.005) * len(amounts)
