"""Executor-side helpers for shingle sets, min-max hash signatures and intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmlake.llm.arrays import lengths_to_offsets, mix_bits64
from filmlake.llm.words import WordSpans

_SHINGLES_PER_BATCH = 2048


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word n-gram hashes of each ASCII-lowercased text, with their offsets."""
    hashes, offsets = WordSpans(pc.ascii_lower(texts)).grams(shingle_size)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def compute_min_max_signatures(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return each non-empty set's minimum under every permutation, followed by its maxima.

    The probability that two sets share a minimum, or a maximum, equals their Jaccard similarity.
    The fraction of matching values is therefore an unbiased estimator, with slightly lower variance
    than MinHash with twice as many permutations (Ji, Li, Yan, Tian and Zhang, 2013).
    """
    values = (hashes >> 32).astype(np.uint32)
    seeds = mix_bits64(np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)).astype(
        np.uint32
    )
    signatures = np.empty((2, num_permutations, len(starts)), np.uint32)
    for i, (mask, multiplier) in enumerate(seeds.reshape(-1, 2)):
        permuted = (values ^ mask) * (multiplier | 1)
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, -1).T


def band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH bucket key per band of each signature. The key includes the band index."""
    banded = signatures.reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64) << 32
    for values in np.moveaxis(banded, 2, 0):
        keys = mix_bits64(keys + values)
    return keys.view(np.int64)


def compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the intersection size for every pair of a left set and a right set."""
    (left_values, left_rows), (right_values, right_rows) = _flatten_and_sort(
        left
    ), _flatten_and_sort(right)
    common = np.intersect1d(left_values, right_values)
    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), _SHINGLES_PER_BATCH):
        batch = common[start : start + _SHINGLES_PER_BATCH]
        left_matrix = _build_incidence_matrix(left_values, left_rows, len(left), batch)
        right_matrix = _build_incidence_matrix(
            right_values, right_rows, len(right), batch
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _flatten_and_sort(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    return values[order], np.repeat(np.arange(len(sets)), sets.value_lengths())[order]


def _build_incidence_matrix(
    values: np.ndarray, rows: np.ndarray, num_sets: int, targets: np.ndarray
) -> np.ndarray:
    """Build a binary matrix of which sets contain which ``targets`` (sorted ascending)."""
    in_range = slice(
        np.searchsorted(values, targets[0]),
        np.searchsorted(values, targets[-1], "right"),
    )
    columns = np.searchsorted(targets, values[in_range])
    is_match = targets[columns] == values[in_range]
    matrix = np.zeros((num_sets, len(targets)), np.float32)
    matrix[rows[in_range][is_match], columns[is_match]] = 1
    return matrix
