"""Iterative algorithms neither reshuffle their edges nor broadcast data that grows with the edge count."""

import re

import pytest

from dinemart.operators import communities, linear
from dinemart.operators.resident import resident
from dinemart.plans.models.recommendations import place_recommendations
from dinemart.plans.models.visit_outcomes import (
    rating_prediction,
    visit_spend_prediction,
)
from dinemart.plans.networks.markets import place_communities
from dinemart.plans.networks.standing import place_flow_rank
from tests.comparing import assert_same_rows


def has_shuffle_free_join(df):
    """Return whether the plan has a hash join that reads cached data with no exchange in between."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(
        re.search(r"(?s)ShuffledHashJoin(?:(?!Exchange).)*InMemoryTableScan", plan)
    )


def track_shuffle_free_joins(monkeypatch, module):
    """Patch `module.materialise` and return a list recording whether each input has a shuffle-free join."""
    materialise = module.materialise
    shuffle_free_flags = []

    def spy_materialise(df):
        shuffle_free_flags.append(has_shuffle_free_join(df))
        return materialise(df)

    monkeypatch.setattr(module, "materialise", spy_materialise)
    return shuffle_free_flags


@pytest.mark.parametrize("rows_per_share", [50, 5000])
def test_resident_join_does_not_reshuffle_with_or_without_hot_key(
    spark, rows_per_share
):
    df = spark.range(900).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 40 END AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id AS key").groupBy("key").count()
    with resident(df, "key", rows_per_share) as join_cached:
        assert has_shuffle_free_join(join_cached(lookup_df))
        assert_same_rows(join_cached(lookup_df), df.join(lookup_df, "key").collect())


def test_recommendations_do_not_reshuffle_edges(spark, small, monkeypatch):
    shuffle_free_flags = track_shuffle_free_joins(monkeypatch, communities)
    assert (
        not place_recommendations(spark, small).isEmpty()
        and sum(shuffle_free_flags) >= 4
    )


def test_flow_rank_does_not_reshuffle_edges(spark, small, monkeypatch):
    shuffle_free_flags = track_shuffle_free_joins(monkeypatch, linear)
    assert (
        not place_flow_rank(spark, small).isEmpty()
        and sum(shuffle_free_flags) >= linear.STEPS_PER_CYCLE
    )


def test_rating_prediction_does_not_reshuffle_pairs(spark, small, monkeypatch):
    shuffle_free_flags = track_shuffle_free_joins(monkeypatch, linear)
    assert (
        not rating_prediction(spark, small).isEmpty()
        and sum(shuffle_free_flags) >= linear.STEPS_PER_CYCLE
    )


def test_community_detection_does_not_reshuffle_edges(spark, small, monkeypatch):
    shuffle_free_flags = track_shuffle_free_joins(monkeypatch, communities)
    assert (
        not place_communities(spark, small).isEmpty() and sum(shuffle_free_flags) >= 4
    )


def test_spend_prediction_does_not_reshuffle_pairs(spark, small, monkeypatch):
    shuffle_free_flags = track_shuffle_free_joins(monkeypatch, linear)
    assert (
        not visit_spend_prediction(spark, small).isEmpty()
        and sum(shuffle_free_flags) >= linear.STEPS_PER_CYCLE
    )
