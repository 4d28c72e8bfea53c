"""Bloom filters prune non-matching rows before joins without dropping any matches."""

import pytest

from dinemart.operators import upsert
from dinemart.operators.sieve import split_by_bloom_filter
from dinemart.plans.loading.trials import visit_fact_append
from dinemart.plans.maintenance import corrections
from tests.comparing import assert_matches_statement, assert_same_rows
from tests.snapshots import make_document, sent_visit, make_visit


def track_lookup_input_counts(monkeypatch, module):
    """Patch `module.join_lookup` and return a list recording the input row count of each call."""
    original_join, row_counts = module.join_lookup, []

    def spy_join_lookup(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(module, "join_lookup", spy_join_lookup)
    return row_counts


@pytest.mark.parametrize(("words", "most"), [(1, 2002), (1024, 220)])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, words, most
):
    rows = [(key,) for key in (*range(2000), 10, None)]
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.createDataFrame(rows, "id long"), spark.range(0, 2000, 10), ["id"], words
    )
    assert_same_rows(candidates_df.union(unmatched_df), rows)
    assert (
        unmatched_df.filter("id % 10 = 0").isEmpty() and candidates_df.count() <= most
    )


def test_merge_joins_only_visits_in_incoming_batch(spark, snapshot, monkeypatch):
    row_counts = track_lookup_input_counts(monkeypatch, corrections)
    incoming = [
        sent_visit("7", "2020-05-10", "9"),
        sent_visit("8", "2020-05-10"),
        sent_visit("9", "2020-05-10", "3"),
    ]
    location = snapshot(
        fct_visits=[
            make_visit(f"U{n}", place, sales_amount=5.0)
            for n in range(500)
            for place in (7, 8)
        ],
        user_details=[
            make_document(1, user_id="U1", place_interaction_details=incoming)
        ],
    )
    assert_matches_statement(
        corrections.visit_corrections_merge(spark, location),
        location,
        "visit_corrections_merge",
    )
    assert max(row_counts) < 10


def test_load_joins_only_redelivered_stored_visits(spark, snapshot, monkeypatch):
    row_counts = track_lookup_input_counts(monkeypatch, upsert)
    incoming = [sent_visit("7", "2020-05-10"), sent_visit("9", "2020-05-10")]
    location = snapshot(
        fct_visits=[make_visit(f"U{n}", 7) for n in range(1000)],
        user_details=[
            make_document(1, user_id="U1", place_interaction_details=incoming)
        ],
    )
    assert_same_rows(
        visit_fact_append(spark, location).select("user_id", "place_id"), [("U1", 9)]
    )
    assert max(row_counts) < 10
