"""Tests that the bit-packed sort matches NumPy's stable sort."""

import numpy as np
import pytest

from dinemart.llm.hash_arrays import sort_with_indices


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize(("low", "high"), [(0, 9), (0, 2**64), (2**64 - 50, 2**64)])
def test_sorts_values_that_differ_only_in_low_bits(size, low, high):
    values = np.random.default_rng(1).integers(low, high, size, np.uint64)
    sorted_values, indices = sort_with_indices(values)
    assert np.array_equal(
        indices, np.argsort(values, kind="stable")
    ) and np.array_equal(sorted_values, np.sort(values))
