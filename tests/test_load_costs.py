"""Tests that loads minimise work on already stored rows and do not cache unneeded raw text."""

import json

from dinemart.plans.loading import load
from dinemart.plans.loading.jobs import load_user_feed
from dinemart.plans.loading.setup import initialise_warehouse
from dinemart.plans.loading.trials import visit_fact_append
from dinemart.sources.feeds import USER_FEED, parse_lines
from tests.comparing import assert_same_rows
from tests.snapshots import make_document, sent_visit, make_visit


def spy_on(monkeypatch, target, name, capture):
    """Patch a function to record ``capture(*args)`` on each call, and return the list of recorded values."""
    original, captured = getattr(target, name), []

    def wrapper(*args):
        captured.append(capture(*args))
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)
    return captured


def test_only_new_visits_are_ranked(spark, snapshot, monkeypatch):
    ranked_counts = spy_on(
        monkeypatch, load, "one_per_visit", lambda visits, order: visits.count()
    )
    redelivered_visits = [sent_visit(str(place), "2020-05-10") for place in range(200)]
    new_visits = [
        sent_visit("900", "2020-05-10 19:00:00", "2"),
        sent_visit("900", "2020-05-10 08:00:00", "1"),
    ]
    location = snapshot(
        fct_visits=[make_visit("U1", place) for place in (*range(200), 7)],
        user_details=[
            make_document(
                1,
                user_id="U1",
                place_interaction_details=redelivered_visits + new_visits,
            )
        ],
    )
    assert_same_rows(
        visit_fact_append(spark, location).select("place_id", "sales_amount"),
        [(900, 1.0)],
    )
    assert ranked_counts == [2]


def test_stored_visits_are_prefiltered_before_anti_join(spark, snapshot, monkeypatch):
    stored_counts = spy_on(
        monkeypatch, load, "without_keys_of", lambda batch, stored, key: stored.count()
    )
    location = snapshot(
        fct_visits=[make_visit(f"U{i}", 7) for i in range(1000)],
        user_details=[
            make_document(
                1,
                user_id="U1",
                place_interaction_details=[sent_visit("7", "2020-05-10")],
            )
        ],
    )
    assert visit_fact_append(spark, location).isEmpty() and max(stored_counts) < 10


def test_raw_text_is_cached_only_for_invalid_lines(spark, tmp_path, monkeypatch):
    cached_texts = spy_on(
        monkeypatch,
        load.LoadRun,
        "feed_lines",
        lambda _, feed, parsed: {r.line_text for r in parsed.collect()},
    )
    # Both lines are synthetic; the second is deliberately truncated.
    (tmp_path / "users.json").write_text('{"userId": "U1"}\n{"userId": \n')
    initialise_warehouse(spark, location := str(tmp_path / "warehouse"))
    assert (
        load_user_feed(spark, str(tmp_path / "users.json"), location)[
            "user_profiles"
        ].rows_added
        == 1
    )
    assert cached_texts == [{None, '{"userId": '}]


def test_parse_lines_preserves_quoted_and_unquoted_numbers(spark):
    values = [
        "1.50",
        "1.50 \t",
        '1.50, "weight": "7"',
        "-0",
        '"1.50"',
        json.dumps('1.50, "2]'),
    ]
    lines = spark.createDataFrame(
        [(f'{{"userId": "U1", "height": {value}}}',) for value in values],
        "line_text string",
    )
    heights = [row.height for row in parse_lines(lines, USER_FEED).collect()]
    assert heights == ["1.50", "1.50", "1.50", "-0", "1.50", '1.50, "2]']
