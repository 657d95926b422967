"""Vectorized encoding and decoding with canonical, length-limited Huffman codes."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from filmlake.llm.arrays import lengths_to_offsets

WORD_DTYPE = np.dtype(">u4")


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_bits``, with 0 for unused symbols.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). Ties are broken by symbol id.
    """
    used_symbols = np.flatnonzero(counts)
    if len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"{len(used_symbols)} symbols need codes of more than {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_symbols) < 2:
        lengths[used_symbols] = 1
        return lengths

    leaf_weights = counts[used_symbols].astype(np.int64)
    weights, leaf_masks = leaf_weights[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))
    num_selected = 2 * len(leaf_weights) - 2
    for leaf_mask in reversed(leaf_masks):
        num_leaves = np.count_nonzero(leaf_mask[:num_selected])
        lengths[used_symbols[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes assigned by length, then symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        by_length = np.argsort(self.lengths, kind="stable")
        #: Symbols with a nonzero code length, sorted by code.
        self.symbols = by_length[self.lengths[by_length] > 0]
        self._spans = 1 << (self.width - self.lengths[self.symbols])
        #: Each symbol's code, right-padded with zeros to ``width`` bits.
        self.padded = np.zeros(len(lengths), np.int64)
        self.padded[self.symbols] = lengths_to_offsets(self._spans)[:-1]

    def encode(self, symbols: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Return the codes packed MSB-first into 32-bit words, and each code's bit offset."""
        offsets = lengths_to_offsets(self.lengths[symbols])
        starts = offsets[:-1]
        left_aligned = self.padded.view(np.uint64) << (64 - self.width)
        shifted = left_aligned[symbols] >> (starts & 31).view(np.uint64)
        # Codes starting in the same word never overlap, and extend at most into the next word.
        packed = np.add.reduceat(
            shifted, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.zeros(len(packed) + 1, np.uint64)
        words[:-1] = packed >> 32
        words[1:] |= packed & 0xFFFFFFFF
        return words[: -(-offsets[-1] // 32)].astype(WORD_DTYPE).tobytes(), starts

    def decode(self, data: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Decode the blocks that begin at bit offsets ``starts`` and contain ``counts`` symbols.

        All blocks are decoded in lockstep, with one table lookup per symbol.
        """
        words = np.frombuffer(data + bytes(8), WORD_DTYPE).astype(np.uint64)
        windows = words[:-1] << 32 | words[1:]
        bit_pos = starts.astype(np.int64)
        entries = np.empty((counts.max(initial=0), len(bit_pos)), np.uint32)
        for row in entries:
            window = windows.take(bit_pos >> 5, mode="clip") << (bit_pos & 31).view(
                np.uint64
            )
            row[:] = self._table[(window >> (64 - self.width)).view(np.int64)]
            bit_pos += row & 31
        return entries.T[np.arange(len(entries)) < counts[:, None]] >> 5

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from ``width`` bits to their first symbol and its length (low 5 bits)."""
        entries = self.symbols << 5 | self.lengths[self.symbols]
        return np.resize(
            np.repeat(entries.astype(np.uint32), self._spans), 1 << self.width
        )
