"""Pivot selection, cell assignment and pruning bounds for a Voronoi-partitioned join.

Pivots are unit vectors and distances to them are angular. By the triangle inequality, the angle
between a query and any row in a cell is at least the query's angle to the pivot minus the cell
radius (Lu, Shen, Chen and Ooi, 2012). An inner product is the product of two norms and the cosine
of their angle, so this gives the minimum norm a row needs to reach a given score. The threshold is
applied per row, so a few outliers with very large norms do not loosen the bound for the others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from filmlake.llm.arrays import chunk_by_size

# Well above the floating-point error of an angle or score, so that a bound never prunes a tie.
_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 5
_NUM_PROBE_CELLS = 4


class CellSummaries(NamedTuple):
    """Per-cell statistics. ``radii`` holds the largest angle between a pivot and a row in its cell.

    ``longest`` holds each cell's largest-norm vectors, of which the first ``counts`` are valid.
    """

    pivots: np.ndarray
    counts: np.ndarray
    radii: np.ndarray
    longest: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit norm, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def find_nearest_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell id of each unit vector and its angle to that cell's pivot."""
    batches = np.array_split(points, 1 + len(points) * len(pivots) // (1 << 20))
    cell_ids = np.concatenate([(batch @ pivots.T).argmax(axis=1) for batch in batches])
    # A zero vector scores 0 at any angle, so it does not need to increase the cell radius.
    return cell_ids, cosines_to_angles(
        (points * pivots[cell_ids]).sum(axis=1)
    ) * points.any(axis=1)


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots by running spherical k-means on a shuffled sample."""
    points = normalize_vectors(sample)
    pivots = np.unique(points[:max_pivots], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids = find_nearest_pivots(points, pivots)[0]
        sums = np.zeros_like(pivots)
        np.add.at(sums, cell_ids, points)
        pivots = normalize_vectors(sums[np.unique(cell_ids)])
    return pivots


def group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Assign group ids to cells with queries, packing neighbours to about ``group_size`` queries."""
    unvisited, visit_order = query_counts > 0, []
    while unvisited.any():
        similarities = pivots @ pivots[visit_order[-1] if visit_order else 0]
        visit_order.append(np.where(unvisited, similarities, -np.inf).argmax())
        unvisited[visit_order[-1]] = False
    group_ids = np.zeros(len(pivots), np.int64)
    for group_id, (start, stop) in enumerate(
        chunk_by_size(query_counts[visit_order], group_size)
    ):
        group_ids[visit_order[start:stop]] = group_id
    return group_ids


def compute_min_lengths(queries: np.ndarray, cells: CellSummaries) -> np.ndarray:
    """Return, per query and cell, the minimum norm a row needs to reach the query's top k.

    The largest-norm rows of a few promising cells are scored first. Because these are actual rows,
    their k-th best score is a lower bound on the final top-k scores.
    """
    points = normalize_vectors(queries)
    k = cells.longest.shape[1]
    cosines = points @ cells.pivots.T
    norms = np.linalg.norm(cells.longest, axis=2)
    probe_ids = np.argsort(-cosines * np.median(norms, axis=1), axis=1)[
        :, :_NUM_PROBE_CELLS
    ]
    scores = (
        np.einsum("qhrc,qc->qhr", cells.longest[probe_ids], points)
        - _TOLERANCE * norms[probe_ids]
    )
    scores[np.arange(k) >= cells.counts[probe_ids][:, :, None]] = -np.inf
    min_scores = np.sort(scores.reshape(len(points), -1), axis=1)[:, [-k]]

    max_cosines = np.cos(
        np.maximum(cosines_to_angles(cosines) - cells.radii - _TOLERANCE, 0)
    )
    min_norms = np.divide(
        min_scores,
        max_cosines,
        out=np.full(max_cosines.shape, np.inf),
        where=max_cosines > 0,
    )
    return np.where(min_scores > 0, min_norms, 0)
