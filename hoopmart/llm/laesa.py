"""Exact pivot-based nearest-neighbour search (LAESA; Micó, Oncina and Vidal, 1994), vectorized over integer points.

By the triangle inequality, ``|d(point, pivot) - d(entry, pivot)|`` is a lower bound on the distance from a point to an
entry. Given precomputed distances to a few fixed pivots, entries are evaluated in ascending order of that bound, and
the search stops once the next bound exceeds the best distance found.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of query points per block. Each search starts with a few candidates per step and grows the step size as it goes.
_BLOCK_POINTS = 256
_FIRST_STEP, _LONGEST_STEP = 8, 64
# Pivot distances are quantized to 16-bit integers. Lower bounds are reduced by a margin larger than the rounding error.
_GRID_UNITS = np.iinfo(np.int16).max
_ROUNDING_UNITS = 2


def choose_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select ``num_pivots`` points by farthest-first traversal. Pivots repeat if there are too few points."""
    pivot_indices = [int(compute_pivot_distances(points, points[:1]).argmax())]
    while len(pivot_indices) < num_pivots:
        pivot_indices.append(
            int(
                compute_pivot_distances(points, points[pivot_indices])
                .min(axis=1)
                .argmax()
            )
        )
    return points[pivot_indices]


def compute_pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    return np.sqrt(
        np.stack([_squared_norms(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


@dataclass(frozen=True)
class NearestNeighbors:
    """Per-point search results: nearest entry index, squared distance, and number of exact distance evaluations."""

    index: np.ndarray
    squared_distance: np.ndarray
    evaluations: np.ndarray


class PivotIndex:
    """Search index of up to 65,536 entries and their precomputed pivot distances."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries = entries
        self._lengths = _squared_norms(entries)
        distances = compute_pivot_distances(entries, pivots)
        self._unit = (2 * float(distances.max()) + 1) / _GRID_UNITS
        self._distances = np.ascontiguousarray(self._on_grid(distances).T)

    def nearest(
        self, points: np.ndarray, pivot_distances: np.ndarray
    ) -> NearestNeighbors:
        """Find each point's nearest entry, given its ``compute_pivot_distances`` output. Ties go to the lowest index."""
        entries = self.entries.astype(
            _select_exact_dtype(max(self._lengths.max(), _squared_norms(points).max()))
        )
        blocks = (
            slice(start, start + _BLOCK_POINTS)
            for start in range(0, len(points), _BLOCK_POINTS)
        )
        return NearestNeighbors(
            *np.hstack(
                [
                    self._search(points[block], pivot_distances[block], entries)
                    for block in blocks
                ]
            )
        )

    def _on_grid(self, distances: np.ndarray) -> np.ndarray:
        """Quantize distances to int16. Clipping out-of-range values is safe because it can only lower the bounds."""
        return np.minimum(distances / self._unit, _GRID_UNITS).astype(np.int16)

    def _by_bound(self, pivot_distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all entry indices and their quantized lower bounds for each point, sorted by ascending bound."""
        bounds = np.zeros((len(pivot_distances), len(self.entries)), np.int16)
        diffs = np.empty_like(bounds)
        for point_distances, entry_distances in zip(
            self._on_grid(pivot_distances).T, self._distances
        ):
            np.subtract(point_distances[:, None], entry_distances, out=diffs)
            np.maximum(bounds, np.abs(diffs, out=diffs), out=bounds)
        # Packing the bound and entry index into one sort key is several times faster than ``argsort``.
        sort_keys = np.sort(
            bounds.astype(np.int32) << 16
            | np.arange(len(self.entries), dtype=np.int32),
            axis=1,
        )
        return sort_keys & 0xFFFF, (sort_keys >> 16) - _ROUNDING_UNITS

    def _search(
        self, points: np.ndarray, pivot_distances: np.ndarray, entries: np.ndarray
    ) -> np.ndarray:
        (order, bounds), sentinel_index = self._by_bound(pivot_distances), len(entries)
        squared_norms = _squared_norms(points)
        queries = points.astype(entries.dtype)[:, None]
        best_distance = np.full(len(points), np.iinfo(np.int64).max)
        best_index = np.full(len(points), sentinel_index)
        evaluations = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        start = 0
        while start < len(entries):
            # An entry whose bound equals the best distance may still win the tie-break.
            active = active[
                bounds[active, start] * self._unit <= np.sqrt(best_distance[active])
            ]
            if not len(active):
                break
            end = min(start + np.clip(start, _FIRST_STEP, _LONGEST_STEP), len(entries))
            candidates = np.sort(order[active, start:end], axis=1).astype(np.intp)
            dot_products = (queries[active] @ entries.take(candidates, axis=0).mT)[
                :, 0
            ].astype(np.int64)
            partial_distances = self._lengths.take(candidates) - 2 * dot_products
            nearest = np.arange(len(active)), partial_distances.argmin(axis=1)
            distance = squared_norms[active] + partial_distances[nearest]
            candidate = candidates[nearest]
            is_better = (distance < best_distance[active]) | (
                (distance == best_distance[active]) & (candidate < best_index[active])
            )
            best_distance[active[is_better]], best_index[active[is_better]] = (
                distance[is_better],
                candidate[is_better],
            )
            evaluations[active] = start = end
        return np.stack([best_index, best_distance, evaluations])


def _select_exact_dtype(max_squared_norm: int) -> type:
    """Return the fastest dtype that gives exact dot products for integer vectors up to ``max_squared_norm``.

    By the Cauchy-Schwarz inequality, no partial sum exceeds that squared norm, regardless of summation order.
    """
    exact_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_squared_norm <= 2 << np.finfo(dtype).nmant
    )
    return next(exact_dtypes, np.int64)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
