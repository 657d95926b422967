"""Split batches of texts into words on ASCII whitespace (space and U+0009 to U+000D)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from filmlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    mix_bits64,
    to_bytes,
)

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading the full span in 8-byte chunks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        excess_bytes = np.maximum(chunk_starts + 8 - span_ends, 0).view(np.uint64)
        return mix_bits64(uint64_windows[chunk_starts] << 8 * excess_bytes)

    lengths = ends - starts
    hashes = hash_chunks(starts, ends) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, num_extra_chunks)
    chunk_idx = concat_ranges(1, num_extra_chunks)
    chunk_hashes = hash_chunks(starts[span_idx] + 8 * chunk_idx, ends[span_idx])
    np.add.at(hashes, span_idx, mix_bits64(chunk_hashes + chunk_idx.view(np.uint64)))
    return hashes


class WordSpans:
    """Byte ranges (``starts``, ``ends``) of the words in a batch; ``offsets`` delimit the texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_offsets = to_bytes(texts)
        self._inside = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = find_true_runs(self._inside, self.text_offsets)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words as a flat string array, in text order."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        return from_bytes(self.data[self._inside], offsets, pa.string())

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all word n-grams and their per-text offsets.

        A text with fewer than ``n`` words yields a single hash, and one with no words yields none.
        """
        offsets = lengths_to_offsets(self.counts + n - 1)
        padded_hashes = np.zeros(offsets[-1] + n, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], self.counts)] = hash_spans(
            self.data, self.starts, self.ends
        )
        ngram_hashes = np.zeros(offsets[-1], np.uint64)
        for i in range(n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded_hashes[i : i + len(ngram_hashes)]
        counts = np.maximum(self.counts - n + 1, np.minimum(self.counts, 1))
        return mix_bits64(
            ngram_hashes[concat_ranges(offsets[:-1], counts)]
        ), lengths_to_offsets(counts)
