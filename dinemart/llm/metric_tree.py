"""An M-tree (Ciaccia, Patella and Zezula, 1997) over integer vectors, for exact maximum inner product search.

Inner product is not a metric, so each vector is augmented with one component that brings its norm up to the maximum,
and queries are padded with a zero. The nearest neighbors are then the vectors with the highest inner product.
"""

from __future__ import annotations

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

PAGE_SIZE = 64

_QUERY_BATCH_SIZE = 256
_NO_SCORE = -np.iinfo(np.int64).max
# Floating-point distances are only used for pruning. This tolerance, relative to the norms, covers rounding error.
_PRUNING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node: row indices of its ``entries``, their distances to the parent routing entry, and covering radii."""

    entries: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[Page]


class Matches(NamedTuple):
    """Top-k search results as parallel arrays of query index, matched vector ID and score."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class MetricTree:
    """A bulk-loaded M-tree over at least one vector. ``products`` counts the inner products computed by searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = PAGE_SIZE
    ) -> None:
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        squared_norms = np.square(vectors, dtype=float).sum(axis=1)
        self._longest = np.sqrt(squared_norms.max())
        self._points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self._root = self._load(
            np.random.default_rng(0).permutation(len(ids)), np.zeros(len(ids))
        )
        self.products = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Matches:
        """Return each query's top ``k`` matches by inner product, excluding its own ID. Ties go to the smaller ID.

        Queries nearest to the same root entry tend to visit the same pages, so they are batched together.
        """
        order = np.argsort(
            (queries @ self._points[self._root.entries, :-1].T).argmax(axis=1)
        )
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        for start in range(0, len(order), _QUERY_BATCH_SIZE):
            batch = order[start : start + _QUERY_BATCH_SIZE]
            scores[batch], ids[batch] = self._best_first(
                query_ids[batch], queries[batch], k
            )
        is_match = scores != _NO_SCORE
        return Matches(np.nonzero(is_match)[0], ids[is_match], scores[is_match])

    def _best_first(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit pages by ascending distance lower bound, evaluating only queries whose top k can still improve."""
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        norms = np.sqrt(np.square(queries, dtype=float).sum(axis=1))
        tolerance = _PRUNING_TOLERANCE * (norms + self._longest)
        search_radii = np.full(len(queries), np.inf)
        exact_dtype = float if norms.max() * self._longest < 2**52 else np.int64
        queries = queries.astype(exact_dtype)

        def to_distances(active: np.ndarray, products: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(
                    norms[active, None] ** 2 + self._longest**2 - 2.0 * products, 0
                )
            )

        tiebreaker = count()
        zeros = np.zeros(len(queries))
        queue = [
            (0.0, next(tiebreaker), self._root, np.arange(len(queries)), zeros, zeros)
        ]
        while queue:
            _, _, page, active, parent_dist, min_dist = heapq.heappop(queue)
            in_range = min_dist <= search_radii[active]
            active, parent_dist = active[in_range], parent_dist[in_range]
            # Prune with the triangle inequality on stored distances before computing any inner products.
            is_candidate = (
                np.abs(parent_dist[:, None] - page.parent_distances) - page.radii
                <= search_radii[active, None]
            )
            active, slots = active[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            if not len(active):
                continue
            rows = page.entries[slots]
            products = (
                queries[active] @ self._vectors[rows].T.astype(exact_dtype)
            ).astype(np.int64)
            self.products += products.size
            if page.children:
                entry_dists = to_distances(active, products).T
                for slot, dist, min_dist in zip(
                    slots, entry_dists, entry_dists - page.radii[slots, None]
                ):
                    heapq.heappush(
                        queue,
                        (
                            min_dist.min(),
                            next(tiebreaker),
                            page.children[slot],
                            active,
                            dist,
                            min_dist,
                        ),
                    )
            else:
                products[query_ids[active, None] == self._ids[rows]] = _NO_SCORE
                can_improve = products.max(axis=1) >= scores[active, -1]
                active = active[can_improve]
                scores[active], ids[active] = _merge_top_k(
                    scores[active], ids[active], products[can_improve], self._ids[rows]
                )
                filled = active[scores[active, -1] != _NO_SCORE]
                search_radii[filled] = (
                    to_distances(filled, scores[filled, -1:])[:, 0] + tolerance[filled]
                )
        return scores, ids

    def _load(self, rows: np.ndarray, parent_dists: np.ndarray) -> Page:
        """Bulk-load a subtree from randomly ordered rows. The first become routing entries; rows go to the nearest."""
        if len(rows) <= self._page_size:
            return Page(rows, parent_dists, np.zeros(len(rows)), [])
        points = self._points[rows]
        fan_out = min(self._page_size, len(rows) // self._page_size * 3 // 2 + 1)
        nearest = (points @ points[:fan_out].T).argmax(axis=1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            # Distance cannot separate duplicate vectors, so fall back to equal-sized groups when the split is skewed.
            groups = np.array_split(np.argsort(nearest, kind="stable"), fan_out)
        else:
            groups = [np.flatnonzero(nearest == entry) for entry in np.unique(nearest)]
        pivots = np.array([group[0] for group in groups])
        pivot_dists = [
            np.linalg.norm(points[group] - points[group[0]], axis=1) for group in groups
        ]
        children = [
            self._load(rows[group], dists) for group, dists in zip(groups, pivot_dists)
        ]
        return Page(
            rows[pivots],
            parent_dists[pivots],
            np.array([dists.max() for dists in pivot_dists]),
            children,
        )


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, new_scores: np.ndarray, new_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each row's top k, where k is the number of columns in ``scores``."""
    k = scores.shape[1]
    scores = np.hstack([scores, new_scores])
    ids = np.hstack([ids, np.broadcast_to(new_ids, new_scores.shape)])
    top_k = np.lexsort((ids, -scores))[:, :k]
    return np.take_along_axis(scores, top_k, axis=1), np.take_along_axis(
        ids, top_k, axis=1
    )
