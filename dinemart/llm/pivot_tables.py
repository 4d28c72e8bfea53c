"""Exact Hamming-distance self-join of 64-bit fingerprints using pivot distance tables.

Each fingerprint is represented by its distances to a fixed set of reference fingerprints (pivots). By the triangle
inequality, the largest per-pivot difference is a lower bound on the distance between two fingerprints. This prunes
almost all pairs, so exact distances are only computed for the remaining candidates.

A single table over the whole corpus would take quadratic time. Fingerprints are therefore partitioned into cells of
bounded size such that every matching pair shares at least one cell, and each task builds the table for its cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinemart.llm.workers import prepare_workers
from dinemart.operators.joins import join_lookup

PIVOTS = 32
CELL_SIZE = 1024

_BITS = 64
_ROWS_PER_BATCH = 512


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    num_pivots: int = PIVOTS,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``. Each task emits
    at most one edge per fingerprint, so a dense cluster of near duplicates never produces quadratic output.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError("the distance must be from 0 to 63 bits")
    prepare_workers(fingerprints.sparkSession)
    pivots = np.random.default_rng(0).integers(0, 2**_BITS, num_pivots, np.uint64)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for left, right in PivotTable(
            values.view(np.uint64), pivots, max_distance
        ).close_pairs():
            roots = _merge_components(roots, left, right)
        non_root = roots != np.arange(len(values))
        return pa.table({"a": values[non_root], "b": values[roots[non_root]]})

    tiles = _assign_tiles(fingerprints, max_distance, cell_size)
    return tiles.groupBy("cell", "low_slice", "high_slice").applyInArrow(
        find_tile_edges, "a long, b long"
    )


class PivotTable:
    """Fingerprint-to-pivot distances, indexed with bitsets to prune candidate pairs in bulk."""

    def __init__(
        self, values: np.ndarray, pivots: np.ndarray, max_distance: int
    ) -> None:
        self._values = values
        self._max_distance = max_distance
        self._coordinates = np.bitwise_count(pivots[:, None] ^ values).astype(np.int8)
        # For each pivot and distance d, build a bitset of fingerprints whose pivot distance is within max_distance of d.
        distances = np.arange(_BITS + 1, dtype=np.int8)[:, None]
        self._near = [
            np.packbits(np.abs(distances - row) <= max_distance, axis=1)
            for row in self._coordinates
        ]

    def survivors(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs (left < right) whose pivot distances all differ by at most ``max_distance``."""
        for start in range(0, len(self._values), _ROWS_PER_BATCH):
            batch = self._coordinates[:, start : start + _ROWS_PER_BATCH]
            candidate_bits = self._near[0][batch[0]]
            for bitsets, distances in zip(self._near[1:], batch[1:]):
                candidate_bits &= bitsets[distances]
            rows, byte_indices = np.nonzero(candidate_bits)
            matches, bit_indices = np.nonzero(
                np.unpackbits(candidate_bits[rows, byte_indices][:, None], axis=1)
            )
            left = rows[matches] + start
            right = byte_indices[matches] * 8 + bit_indices
            yield left[left < right], right[left < right]

    def close_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs whose exact Hamming distance is at most ``max_distance``."""
        for left, right in self.survivors():
            is_match = (
                np.bitwise_count(self._values[left] ^ self._values[right])
                <= self._max_distance
            )
            yield left[is_match], right[is_match]


def routing_masks(max_distance: int, num_cells: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    The bits are split into blocks, and a matching pair differs in at most ``max_distance`` of them. Each mask covers
    one combination of the remaining blocks. Uses the fewest blocks that can still distinguish ``num_cells`` cells.
    """
    valid_counts = (
        n
        for n in range(max_distance + 1, _BITS)
        if 2 ** (_BITS * (n - max_distance) // n) >= num_cells
    )
    num_blocks = next(valid_counts, _BITS)
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(subset).to_bytes(8), signed=True)
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint to its cells. Skewed cells are split into slices, with one tile per pair of slices."""
    num_cells = max(1, math.ceil(fingerprints.count() / cell_size))
    fingerprint = F.col("fingerprint")
    cell_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(num_cells))
        + mask_index * num_cells
        for mask_index, mask in enumerate(routing_masks(max_distance, num_cells))
    ]
    routed = fingerprints.select(
        fingerprint, F.explode(F.array(*cell_ids)).alias("cell")
    )
    slice_counts = routed.groupBy("cell").agg(
        F.ceil(F.count("*") / (2 * cell_size)).alias("slices")
    )
    sliced = join_lookup(
        routed, slice_counts.filter(F.col("slices") > 1), "cell", "left"
    ).fillna({"slices": 1})
    slice_id = F.pmod(F.hash(fingerprint), F.col("slices"))
    replicated = sliced.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return replicated.select(
        fingerprint,
        "cell",
        F.least(slice_id, "other").alias("low_slice"),
        F.greatest(slice_id, "other").alias("high_slice"),
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return each index's root, the lowest index in its connected component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
