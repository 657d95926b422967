"""Nearest-centroid search for integer vectors, using partial Walsh-Hadamard distances.

The transform uses only addition and subtraction, and scales every squared distance by the number of
dimensions. A partial sum over the coefficients is therefore an exact lower bound on the distance.
Sequency order puts the coarse coefficients first, so the more correlated adjacent components are,
the earlier that bound prunes a centroid. The distance over the remaining coefficients is at least
the difference of their norms, which tightens the bound before any of them is compared.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Points at which candidate centroids are pruned, in eighths of the coefficient count.
_PRUNING_CHECKPOINTS = (1, 2, 4, 6, 7)


class NearestCentroidResult(NamedTuple):
    """Nearest centroid and squared distance per vector, and the count of coefficients compared."""

    centroids: np.ndarray
    distances: np.ndarray
    compared: int


def walsh_transform(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its coefficients in sequency order."""
    num_vectors, num_dims = vectors.shape
    coeffs = np.zeros(
        (num_vectors, 1, 1 << max(num_dims - 1, 0).bit_length()), vectors.dtype
    )
    coeffs[:, 0, :num_dims] = vectors
    while coeffs.shape[2] > 1:
        left = coeffs[:, :, 0::2]
        right = coeffs[:, :, 1::2]
        # Negate the right half for odd sequencies, so that joining the halves adds no sign change.
        right[:, 1::2] *= -1
        num_sequencies, length = left.shape[1:]
        coeffs = np.stack([left + right, left - right], axis=2).reshape(
            num_vectors, 2 * num_sequencies, length
        )
    return coeffs[:, :, 0]


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray
) -> NearestCentroidResult:
    """Find each vector's nearest centroid by squared Euclidean distance; the lower index wins ties.

    At each checkpoint, if the candidate with the smallest lower bound has changed, its full
    distance is computed as an upper bound. Only candidates whose lower bound strictly exceeds the
    best upper bound are pruned, so all potential ties are compared through the last coefficient.
    """
    max_distance = sum(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in (vectors, centroids)
    )
    # Fall back to arbitrary-precision Python integers if the scaled distances could overflow int64.
    dtype = np.int64 if 2 * vectors.shape[1] * max_distance**2 < 2**62 else object
    vector_coeffs, centroid_coeffs = (
        walsh_transform(matrix.astype(dtype)) for matrix in (vectors, centroids)
    )
    num_vectors, num_coeffs = vector_coeffs.shape

    vector_idx, centroid_idx = np.divmod(
        np.arange(num_vectors * len(centroid_coeffs)), len(centroid_coeffs)
    )
    partial_sums = np.zeros(len(vector_idx), dtype)
    num_compared = 0
    best_centroids = np.full(num_vectors, -1)
    upper_bounds = np.zeros(num_vectors, dtype)
    for start, stop in pairwise(
        sorted(
            {
                0,
                *(num_coeffs * eighths // 8 for eighths in _PRUNING_CHECKPOINTS),
                num_coeffs,
            }
        )
    ):
        if start:
            vector_tails = vector_coeffs[:, start:]
            centroid_tails = centroid_coeffs[:, start:]
            norm_diffs = abs(
                _lengths(vector_tails).take(vector_idx)
                - _lengths(centroid_tails).take(centroid_idx)
            )
            # Both norms are rounded down, which can overstate their difference by up to one.
            lower_bounds = partial_sums + np.maximum(norm_diffs - 1, 0) ** 2
            best_pairs = _argmin_per_group(vector_idx, lower_bounds, num_vectors)
            changed = np.flatnonzero(centroid_idx[best_pairs] != best_centroids)
            diffs = (
                vector_tails[changed]
                - centroid_tails[centroid_idx[best_pairs[changed]]]
            )
            full_sums = partial_sums[best_pairs[changed]] + _squared_norms(diffs)
            is_first = best_centroids[changed] < 0
            upper_bounds[changed] = np.where(
                is_first, full_sums, np.minimum(full_sums, upper_bounds[changed])
            )
            best_centroids = centroid_idx[best_pairs]
            active = np.flatnonzero(lower_bounds <= upper_bounds.take(vector_idx))
            vector_idx = vector_idx.take(active)
            centroid_idx = centroid_idx.take(active)
            partial_sums = partial_sums.take(active)
            num_compared += diffs.size
        diffs = vector_coeffs[:, start:stop].take(vector_idx, axis=0)
        diffs -= centroid_coeffs[:, start:stop].take(centroid_idx, axis=0)
        partial_sums += _squared_norms(diffs)
        num_compared += diffs.size
    nearest = _argmin_per_group(vector_idx, partial_sums, num_vectors)
    return NearestCentroidResult(
        centroid_idx[nearest],
        (partial_sums[nearest] // num_coeffs).astype(np.int64),
        num_compared,
    )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def _lengths(rows: np.ndarray) -> np.ndarray:
    """Return the exact floor of each row's Euclidean norm."""
    squares = _squared_norms(rows)
    if squares.dtype == object:
        return np.frompyfunc(math.isqrt, 1, 1)(squares)
    # A float64 square root can round up to the next integer, but never drops below the true floor.
    roots = np.sqrt(squares).astype(np.int64)
    return roots - (roots * roots > squares)


def _argmin_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the index of the first minimum in each group. Groups must be sorted and non-empty."""
    unique_ids = np.arange(num_groups)
    minima = np.minimum.reduceat(values, np.searchsorted(group_ids, unique_ids))
    min_indices = np.flatnonzero(values == minima[group_ids])
    return min_indices[np.searchsorted(group_ids[min_indices], unique_ids)]
