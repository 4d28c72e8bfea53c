"""Compare reports with hand-computed results on a small synthetic dataset with ties, nulls and duplicates."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from dinemart.reports import REPORTS
from tests.comparing import assert_same_rows
from tests.snapshots import (
    FIRST_DELIVERY,
    list_data_files,
    make_document,
    sent_visit,
    make_visit,
    write_snapshot,
)

MAY, MAY_10 = date(2020, 5, 1), date(2020, 5, 10)
DELIVERY_TIMES = [FIRST_DELIVERY + timedelta(hours=2 * n) for n in range(4)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    noon = sent_visit("2", "2020-05-12 12:00:00", "5")
    evening = sent_visit("2", "2020-05-12 19:00:00", "7.5")
    existing = sent_visit("1", "2020-05-10")
    invalid_date = sent_visit("2", "soon")
    return write_snapshot(
        tmp_path_factory.mktemp("worked"),
        fct_visits=[
            make_visit("B", 1, "2020-05-10 09:00:00.900", sales_amount=30.0),
            make_visit("B", 2, "2020-05-10 10:30", sales_amount=30.0),
            make_visit("B", 5, "2020-05-10 15:00"),
            *[make_visit("A", 3, sales_amount=20.0)] * 2,
            make_visit("C", 4, sales_amount=25.0, inserted_at=datetime(2020, 6, 2)),
            make_visit(None, None, sales_amount=1.0),
            make_visit("D", 6, "2020-05-11", sales_amount=99.0),
        ],
        place_cuisines=[
            *((place, "tapas") for place in (1, 2, 3, 4, 4, 5, None)),
            *((place, "grill") for place in (4, 5)),
            (6, "unknown"),
            (6, None),
        ],
        user_cuisines=[
            ("A", "noodle bar"),
            *[("B", "noodle_bar")] * 2,
            ("C", "?"),
            ("C", ""),
            ("D", None),
        ],
        user_details=[
            make_document(
                1,
                0,
                user_id="B",
                place_interaction_details=[existing, noon, noon, invalid_date],
            ),
            make_document(2, 0, place_interaction_details=[noon]),
            make_document(
                3, 2, user_id="B", place_interaction_details=[evening, evening]
            ),
        ],
        place_details=[
            make_document(
                n,
                n,
                place_id="1",
                served_cuisines=cuisines,
                accepted_payments=[],
                parking_type=[],
            )
            for n, cuisines in enumerate(
                [["Tapas", "Tapas"], [], ["Grill"], ["Tapas", "Grill"]]
            )
        ],
    )


EXPECTED = {
    "top_places_per_cuisine": [
        ("tapas", 4, 50.0),
        ("tapas", 3, 40.0),
        ("tapas", 1, 30.0),
        ("grill", 4, 25.0),
        ("grill", 5, None),
    ],
    "nth_place_per_cuisine": [("tapas", 1, 30.0)],
    "avg_visit_gap_on_day": [(None, -9994.0), ("A", 0.0), ("B", 3.0), ("C", -9994.0)],
    "deduplicated_top_places": [
        ("tapas", 1, 1, 30.0, 4, 50.0, True),
        ("tapas", 2, 2, 30.0, 3, 40.0, True),
        ("tapas", 3, 4, 25.0, 1, 30.0, True),
        ("grill", 1, 4, 25.0, 4, 25.0, False),
        ("grill", 2, 5, None, 5, None, False),
    ],
    "ranking_coverage": [
        (MAY, "ranked", 6, 125.0, 0.75),
        (MAY, "no_place", 1, 1.0, 0.125),
        (MAY, "unknown_cuisine", 1, 99.0, 0.125),
    ],
    "monthly_ranking_restatements": [
        ("tapas", MAY, 1, 3, 40.0, 3, 40.0, False),
        ("tapas", MAY, 2, 1, 30.0, 1, 30.0, False),
        ("tapas", MAY, 3, 2, 30.0, 2, 30.0, False),
        ("grill", MAY, 1, 4, 25.0, 5, None, True),
        ("grill", MAY, 2, 5, None, None, None, True),
    ],
    "list_value_spellings": [
        ("user_cuisines", "noodle bar", 1, "noodle_bar"),
        ("user_cuisines", "noodle_bar", 2, "noodle_bar"),
    ],
    "delivery_reconciliation": [
        (DELIVERY_TIMES[0], 2, 5, 2, 1, 1, 1),
        (DELIVERY_TIMES[2], 1, 2, 0, 0, 2, 0),
    ],
    "delivery_schedule_audit": [
        *(("places", slot, 1, "ok") for slot in DELIVERY_TIMES),
        *(
            ("users", *row)
            for row in zip(
                DELIVERY_TIMES, (2, 0, 1, 0), ("ok", "missed", "ok", "missed")
            )
        ),
    ],
    "same_day_return_visits": [
        (
            "B",
            2,
            date(2020, 5, 12),
            datetime(2020, 5, 12, 12),
            datetime(2020, 5, 12, 19),
            1,
            7.5,
        )
    ],
    "place_attribute_history": [
        ("place_cuisines", 1, "tapas", DELIVERY_TIMES[0], DELIVERY_TIMES[2]),
        ("place_cuisines", 1, "grill", DELIVERY_TIMES[2], None),
        ("place_cuisines", 1, "tapas", DELIVERY_TIMES[3], None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, tables, name):
    assert_same_rows(REPORTS[name](spark, tables), EXPECTED[name])


def test_paginated_export_includes_all_complete_visits_in_order(spark, tables):
    assert_same_rows(
        REPORTS["user_visit_pages_export"](spark, tables, page_size=2),
        [
            ("A", 1, 1, [(MAY_10, 3, None, 20.0)] * 2),
            ("B", 1, 2, [(MAY_10, 1, None, 30.0), (MAY_10, 2, None, 30.0)]),
            ("B", 2, 2, [(MAY_10, 5, None, None)]),
            ("C", 1, 1, [(MAY_10, 4, None, 25.0)]),
            ("D", 1, 1, [(date(2020, 5, 11), 6, None, 99.0)]),
        ],
    )


@pytest.mark.parametrize(
    "name", ["top_places_per_cuisine", "nth_place_per_cuisine", "avg_visit_gap_on_day"]
)
def test_report_does_not_overwrite_existing_output(spark, tables, tmp_path, name):
    REPORTS[name](spark, tables, output=str(tmp_path / "report"))
    files_before = list_data_files(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        REPORTS[name](spark, tables, output=str(tmp_path / "report"))
    assert list_data_files(tmp_path) == files_before


def test_gap_report_output_is_sorted_by_user_id(spark, medium, tmp_path):
    REPORTS["avg_visit_gap_on_day"](spark, medium, output=str(tmp_path / "report"))
    users = [
        user or ""
        for file in sorted(list_data_files(tmp_path))
        for user in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert len(users) > 100 and users == sorted(users)
