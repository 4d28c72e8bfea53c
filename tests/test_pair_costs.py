"""Pair generation limits the number and width of shuffled rows without dropping any pairs."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from dinemart.operators.pairs import pairs_within
from dinemart.plans.networks import similar_places
from tests.comparing import assert_matches_statement, assert_same_rows


@pytest.mark.parametrize("tile_side", [8, 64])
def test_explicit_task_partitioning_emits_each_pair_once(spark, tile_side):
    groups = {
        "hot": range(300),
        "pair": [3, 4],
        "no lead": [1, 2],
        "single": [0],
        None: [0, 1],
    }
    members_df = spark.createDataFrame(
        [(g, value) for g in groups for value in groups[g]], "group string, value int"
    )
    pairs_df = pairs_within(
        members_df,
        ["group"],
        "value",
        tile_side,
        leads=F.col("value") % 3 == 0,
        tasks=7,
    )
    expected = [
        (g, a, b)
        for g in groups
        if g
        for a, b in combinations(groups[g], 2)
        if a % 3 == 0
    ]
    assert_same_rows(
        pairs_df.selectExpr("group", "a.value AS low", "b.value AS high"), expected
    )
    assert max(
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ) < 0.6 * len(expected)


def test_similar_places_pairs_only_id_columns(spark, small, monkeypatch):
    input_columns = []

    def spy_pairs_within(members_df, *args, **kwargs):
        input_columns.extend(members_df.columns)
        return pairs_within(members_df, *args, **kwargs)

    monkeypatch.setattr(similar_places, "pairs_within", spy_pairs_within)
    assert_matches_statement(
        similar_places.similar_places(spark, small), small, "similar_places"
    )
    assert sorted(input_columns) == ["place_id", "user_id"]
