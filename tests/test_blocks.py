"""Links partitioned into user blocks are aggregated per user locally, and blocks stay bounded under skew."""

from functools import partial

import pytest

from dinemart.operators import communities
from dinemart.operators.blocks import user_blocks
from dinemart.plans.networks.markets import place_communities
from tests.comparing import assert_same_rows
from tests.snapshots import make_visit


def shuffles_by_user(df):
    return (
        "Exchange hashpartitioning(user_id"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def record_user_shuffles(monkeypatch, module):
    """Spy on ``module.materialise`` and return a list recording whether each DataFrame shuffles by user."""
    materialise = module.materialise
    shuffle_flags = []

    def materialise_spy(df):
        shuffle_flags.append(shuffles_by_user(df))
        return materialise(df)

    monkeypatch.setattr(module, "materialise", materialise_spy)
    return shuffle_flags


@pytest.fixture
def links(spark):
    """Return user-place links for two communities, plus a hot-key user with more links than all others combined."""
    local_links = [
        (f"U{user}", user % 2 * 10 + place) for user in range(12) for place in range(3)
    ]
    return spark.createDataFrame(
        [*local_links, *(("busy", place) for place in range(200))],
        "user_id string, place_id long",
    )


@pytest.mark.parametrize(("links_per_block", "is_split"), [(60, True), (1000, False)])
def test_blocks_stay_bounded_and_match_regular_joins(links, links_per_block, is_split):
    users_df = links.groupBy("user_id").count().filter("user_id != 'U3'")
    places_df = (
        links.selectExpr("place_id", "place_id * 2 AS value")
        .distinct()
        .filter("place_id != 1")
    )
    expected_df = (
        links.join(users_df, "user_id")
        .join(places_df, "place_id")
        .groupBy("user_id")
        .sum("count", "value")
    )
    with user_blocks(links, links_per_block) as blocks:
        result_df = (
            blocks.joined(users=users_df, places=places_df)
            .groupBy(*blocks.per_user)
            .sum("count", "value")
        )
        assert_same_rows(result_df[expected_df.columns], expected_df.collect())
        assert max(blocks.links.rdd.glom().map(len).collect()) < 2 * links_per_block
        assert (
            shuffles_by_user(
                blocks.joined(places=places_df).groupBy(*blocks.per_user).count()
            )
            == is_split
        )


def test_community_detection_does_not_shuffle_by_user(spark, snapshot, monkeypatch):
    shuffle_flags = record_user_shuffles(monkeypatch, communities)
    visits = [
        make_visit(f"U{user}", user % 2 * 10 + place)
        for user in range(8)
        for place in (1, 2)
    ]
    communities_df = place_communities(spark, snapshot(fct_visits=visits))
    assert_same_rows(
        communities_df["place_id", "community_id"], [(1, 1), (2, 1), (11, 11), (12, 11)]
    )
    assert shuffle_flags and not any(shuffle_flags)


def test_splitting_user_across_blocks_preserves_communities(links, monkeypatch):
    baseline = communities.find_communities(links)
    monkeypatch.setattr(
        communities, "user_blocks", partial(user_blocks, links_per_block=60)
    )
    for result_df, expected_df in zip(
        communities.find_communities(links), baseline, strict=True
    ):
        assert_same_rows(result_df, expected_df.collect())
