"""Map-side combiner for hard-negative mining: the top-k rows per anchor and slot (score range).

Rows are processed in chunks of increasing size. Once a slot is full, its lower bound is raised to
just above its lowest score, so progressively fewer rows need sorting. This matters when most scores
fall inside the slots, as with anisotropic embeddings or many duplicates of one vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_INITIAL_CHUNK_SIZE = 32
_CHUNK_GROWTH_FACTOR = 4


class SlotSelection(NamedTuple):
    """Indices and scores of the selected rows, plus the number of candidates ``ranked``."""

    anchors: np.ndarray
    slots: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    ranked: int


def top_k_per_slot(
    scores: np.ndarray,
    mask: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> SlotSelection:
    """Select the top ``k`` scores within each slot's inclusive bounds, where ``mask`` is true.

    All four matrices have one row per anchor. ``scores`` and ``mask`` have one column per data row,
    and the bounds have one per slot. Ties are broken by the lowest column index. The result is
    sorted by anchor, slot and rank.
    """
    lower_bounds = lower_bounds.copy()
    top_k = np.zeros((4, 0), np.int64)
    num_ranked = 0
    start, stop = 0, _INITIAL_CHUNK_SIZE
    while start < scores.shape[1]:
        meets_min_bound = scores[:, start:stop] >= lower_bounds.min(
            axis=1, keepdims=True
        )
        rows = start + np.flatnonzero(meets_min_bound.any(axis=0))
        chunk = scores.take(rows, axis=1)
        chunk_mask = mask.take(rows, axis=1)
        candidates = [top_k]
        for slot in range(lower_bounds.shape[1]):
            in_slot = (
                chunk_mask
                & (chunk >= lower_bounds[:, [slot]])
                & (chunk <= upper_bounds[:, [slot]])
            )
            anchor, col = np.unravel_index(np.flatnonzero(in_slot), in_slot.shape)
            candidates.append(
                [anchor, np.full_like(anchor, slot), rows[col], chunk[anchor, col]]
            )
            num_ranked += len(anchor)
        top_k, ranks = _rank_candidates(np.hstack(candidates))
        anchor, slot, _, kth_score = top_k[:, ranks == k]
        lower_bounds[anchor, slot] = kth_score + 1
        top_k = top_k[:, ranks <= k]
        start = stop
        stop = stop * _CHUNK_GROWTH_FACTOR
    return SlotSelection(*top_k, num_ranked)


def _rank_candidates(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort (anchor, slot, row, score) columns and rank them from 1 per anchor and slot."""
    anchors, slots, _, scores = candidates
    group_ids = anchors * (slots.max(initial=0) + 1) + slots
    order = np.lexsort((-scores, group_ids))
    group_ids = group_ids[order]
    return candidates[:, order], np.arange(1, len(order) + 1) - np.searchsorted(
        group_ids, group_ids
    )
