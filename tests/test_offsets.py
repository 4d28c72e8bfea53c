"""Offset fitting avoids shuffling per-user sums and matches the exact solution."""

from functools import partial

import numpy as np
import pytest

from dinemart.operators import linear, offsets
from dinemart.operators.blocks import user_blocks
from dinemart.plans.models.visit_outcomes import visit_spend_prediction
from tests.test_blocks import record_user_shuffles


def test_spend_prediction_steps_do_not_shuffle_by_user(spark, small, monkeypatch):
    shuffle_flags = record_user_shuffles(monkeypatch, linear)
    assert not visit_spend_prediction(spark, small).isEmpty()
    assert len(shuffle_flags) > linear.STEPS_PER_CYCLE and not any(shuffle_flags)


@pytest.mark.parametrize("links_per_block", [30, 1000])
def test_offsets_match_exact_solution_with_user_in_one_or_many_blocks(
    spark, monkeypatch, links_per_block
):
    monkeypatch.setattr(
        offsets, "user_blocks", partial(user_blocks, links_per_block=links_per_block)
    )
    edges = [
        *((0, place) for place in range(90)),
        *((user, user * step) for user in range(1, 10) for step in range(3)),
    ]
    pairs = [
        (user, place, 1 + place % 3, float((user * 7 + place) % 5 - 2))
        for user, place in edges
    ]
    design_matrix = np.array(
        [np.eye(100)[user] + np.eye(100)[10 + place] for user, place in edges]
    )
    counts, totals = np.array(pairs)[:, 2:].T
    expected = np.linalg.solve(
        design_matrix.T * counts @ design_matrix + 3 * np.eye(100),
        design_matrix.T @ totals,
    )

    pairs_df = spark.createDataFrame(
        pairs, "user_id long, place_id long, observations long, total double"
    )
    fitted = [
        offset
        for df in offsets.fit_offsets(pairs_df, 3, 1e-4)
        for _, offset in sorted(df.collect())
    ]
    assert fitted == pytest.approx(expected, abs=1e-4)
