"""Bin packing within one partition: best-fit decreasing and a lower bound on the bin count."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_NUM_STEP_FUNCTIONS = 64


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first into the fullest bin that fits; return their bins and offsets."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count over a set of dual-feasible functions.

    A dual-feasible function maps sizes so that items that fit in one bin still fit after mapping.
    The mapped total therefore gives a lower bound, often tighter than the unmapped total. The
    function families come from Fekete and Schepers (2001) and Carlier, Clautiaux and Moukrim (2007).
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    return max(
        -(-int(mapped_sizes @ counts) // mapped_capacity)
        for mapped_sizes, mapped_capacity in _apply_dual_feasible_functions(
            sizes, capacity
        )
    )


def _apply_dual_feasible_functions(sizes: np.ndarray, capacity: int):
    """Yield the mapped sizes and mapped capacity for each dual-feasible function."""
    yield sizes, capacity
    for steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        yield np.where(
            remainder == 0, sizes * steps, quotient * capacity
        ), capacity * steps
    is_large = 2 * sizes > capacity
    is_half = 2 * sizes == capacity
    breakpoints = np.union1d(sizes, capacity - sizes + 1)
    for threshold in breakpoints[
        (breakpoints > 0) & (2 * breakpoints <= capacity)
    ].tolist():
        # Map items below ``threshold`` to zero, and items leaving less space than that to a full bin.
        yield np.where(
            sizes > capacity - threshold, capacity, sizes * (sizes >= threshold)
        ), capacity
        # Weight each item by the number of items of size ``threshold`` that it displaces.
        items_per_bin = capacity // threshold
        displaced = np.where(
            is_large,
            items_per_bin - (capacity - sizes) // threshold,
            sizes // threshold,
        )
        yield np.where(is_half, items_per_bin, 2 * displaced), 2 * items_per_bin
