"""A compressed FM-index over integer sequences, with vectorized multi-pattern search.

The index stores the Burrows-Wheeler transform in a Huffman-shaped wavelet tree, so the bits per
symbol are close to the entropy, and the original text is discarded. A range-minimum tree over the
suffix positions determines whether a pattern occurs before a given position.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from filmlake.llm.arrays import lengths_to_offsets
from filmlake.llm.huffman import HuffmanCode, compute_code_lengths


class BitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree over symbol ids ``0, 1, ...``, numbered in canonical Huffman code order.

    Level ``d`` stores bit ``d`` of every code longer than ``d`` bits, sorted by the preceding bits.
    Short codes sort first, so each level covers a suffix of the positions in the sorted sequence.
    """

    def __init__(self, symbol_ids: np.ndarray, huffman_code: HuffmanCode) -> None:
        self._width = huffman_code.width
        self._codes = huffman_code.padded[huffman_code.symbols]
        self._lengths = huffman_code.lengths[huffman_code.symbols].astype(np.uint8)
        symbol_offsets = lengths_to_offsets(np.bincount(symbol_ids))
        codes, self._levels = self._codes[symbol_ids], []
        for depth in range(self._width):
            remaining_bits = self._width - 1 - depth
            first_symbol = np.searchsorted(self._lengths, depth, "right")
            level_start = symbol_offsets[first_symbol]
            min_prefix = self._codes[first_symbol] >> remaining_bits
            prefixes = np.arange(min_prefix, 2 << depth)
            child_offsets = symbol_offsets[
                np.searchsorted(self._codes, prefixes << remaining_bits)
            ]
            bits = BitVector((codes[level_start:] >> remaining_bits & 1).astype(bool))
            ones = bits.ones_before(child_offsets[::2] - level_start)
            shifts = np.column_stack([ones, child_offsets[1::2] - ones]).ravel()
            self._levels.append((bits, level_start, min_prefix, shifts))
            level_codes = codes[level_start:].copy()
            codes[
                self._descend(depth, level_codes, np.arange(level_start, len(codes)))
            ] = level_codes

    def _descend(
        self, depth: int, codes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Map positions at ``depth`` to positions in the child nodes selected by ``codes``."""
        bits, level_start, min_prefix, shifts = self._levels[depth]
        prefixes = codes >> (self._width - 1 - depth)
        ones = bits.ones_before(positions - level_start)
        return (
            shifts[prefixes - min_prefix]
            + ones
            + (~prefixes & 1) * (positions - 2 * ones)
        )

    def sorted_positions(
        self, symbol_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the LF mapping ``C[c] + rank(c, position)``, with one column per symbol ``c``."""
        lengths = self._lengths[symbol_ids]
        order = np.argsort(lengths, kind="stable")
        codes = self._codes[symbol_ids[order]]
        mapped_positions = positions.take(order, axis=1)
        finished_by_depth = np.cumsum(np.bincount(lengths))
        for depth, num_finished in enumerate(finished_by_depth[:-1]):
            mapped_positions[:, num_finished:] = self._descend(
                depth, codes[num_finished:], mapped_positions[:, num_finished:]
            )
        result = np.empty_like(mapped_positions)
        result[:, order] = mapped_positions
        return result


class RangeMinTree:
    """A segment tree storing values and the minima of their aligned blocks of 2, 4, 8 and so on."""

    def __init__(self, values: np.ndarray) -> None:
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, start: np.ndarray, stop: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[start, stop)`` contains a value below its limit."""
        found = np.zeros(len(limits), bool)
        active = np.arange(len(limits))
        for level in self._levels:
            pending = np.flatnonzero((start < stop) & ~found[active])
            if not len(pending):
                break
            active = active[pending]
            start = start[pending]
            stop = stop[pending]
            found[active] = np.minimum(level[start], level[stop - 1]) < limits[active]
            start, stop = (start + 1) >> 1, stop >> 1
        return found


class FmIndex:
    """An FM-index of the texts in ``symbols``, delimited by ``offsets``. Matches never span texts.

    ``positions`` holds each symbol's position, which must be consecutive within a text.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> None:
        separator = symbols.max() + 1
        text = np.insert(symbols, offsets[1:], separator)
        huffman_code = HuffmanCode(
            compute_code_lengths(np.bincount(text), len(text).bit_length())
        )
        self._letters = np.zeros(separator + 1, np.int64)
        self._letters[huffman_code.symbols] = np.arange(len(huffman_code.symbols))
        text = self._letters[text]
        suffix_array = _build_suffix_array(text, np.diff(offsets).max())
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], huffman_code)
        self._places = RangeMinTree(
            np.insert(positions, offsets[1:], 0).astype(np.int32)[suffix_array]
        )

    def matching_statistics(
        self, stream: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest earlier match ending at each of ``ends`` in ``stream``.

        A substring has an earlier match if the index contains it at a position before its own start.
        Lengths are capped at ``max_lengths``, which must be at least 1. ``stream`` may contain only
        symbols that are in the index.
        """
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        suffix_ranges = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in count(1):
            if not len(active):
                return lengths
            starts = ends[active] - length
            # Backward search step: prepend one symbol to each pattern and update its suffix range.
            suffix_ranges = self._transform.sorted_positions(
                self._letters[stream[starts]], suffix_ranges
            )
            occurs_earlier = self._places.any_below(*suffix_ranges, starts)
            lengths[active[occurs_earlier]] = length
            pending = np.flatnonzero(occurs_earlier & (max_lengths[active] > length))
            active = active[pending]
            suffix_ranges = suffix_ranges.take(pending, axis=1)


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return all suffix start positions, sorted by at least their first ``depth`` symbols.

    Each pass sorts by as many ranks from the previous pass as fit in one 64-bit key.
    """
    ranks, prefix_length = text, 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // bits_per_rank, -(-depth // prefix_length))
        keys = np.zeros_like(ranks)
        for i in range(ranks_per_key):
            keys = keys << bits_per_rank | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks = np.empty_like(keys)
        ranks[order] = lengths_to_offsets(np.diff(keys[order]) != 0)
