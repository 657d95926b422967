"""Exact per-document counts of words, symbols, lines and repetitions.

No count relies on comparing hashes. Words are dictionary-encoded per text, and three rounds of
factorizing pairs of ids (prefix doubling) give each eight-word window an id in linear time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filmlake.llm.arrays import lengths_to_offsets, split_batches
from filmlake.llm.corpus import select_texts, configure_arrow_batch_size
from filmlake.llm.words import WordSpans

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

COUNT_DESCRIPTIONS = {
    "n_words": "runs of anything but space and U+0009 to U+000D",
    "word_chars": "code points in words",
    "n_symbols": "characters that are one of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window that occurs twice or more, its first occurrence included",
    "n_lines": "lines with a word; only a line feed ends a line",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words with a capital and no small letter",
}
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def compute_text_statistics(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_DESCRIPTIONS`` columns for each untruncated ``text``.

    All counts are zero for null or empty text. Rows with a null ``doc_id`` are dropped, the rest
    are deduplicated by ``doc_id``, and extra columns are ignored. Empty input gives empty output.
    """

    def compute_counts(batches):
        for batch in split_batches(batches, "text", 1 << 18):
            counts = _count_words(batch["text"]) | _count_lines(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: counts[name] for name in COUNT_DESCRIPTIONS},
                }
            )

    configure_arrow_batch_size(docs_df.sparkSession)
    schema = ", ".join(f"{name} long" for name in ("doc_id", *COUNT_DESCRIPTIONS))
    return select_texts(docs_df).mapInArrow(compute_counts, schema)


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = WordSpans(texts)
    encoded = words.strings().dictionary_encode()
    vocabulary = encoded.dictionary
    vocab_indices = encoded.indices.to_numpy()
    row_indices = np.repeat(np.arange(len(texts), dtype=np.int32), words.counts)
    word_ids = _factorize_pairs(row_indices, vocab_indices)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets])

    def lookup_and_sum(vocab_values: pa.Array) -> np.ndarray:
        return sum_per_text(np.asarray(vocab_values)[vocab_indices])

    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, row_indices, np.bincount(word_ids)[word_ids])
    symbol_positions = np.flatnonzero(_IS_SYMBOL[words.data])
    return {
        "n_words": words.counts,
        "word_chars": lookup_and_sum(pc.utf8_length(vocabulary)),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        "n_repeat_words": sum_per_text(_in_repeated_window(word_ids)),
        "n_distinct_words": sum_per_text(_is_first_occurrence(word_ids)),
        "n_top_word": top_word_counts,
        "n_letter_words": lookup_and_sum(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_capital_words": lookup_and_sum(pc.utf8_is_upper(vocabulary)),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    row_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    line_ids = _factorize_pairs(
        row_indices, lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(row_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            row_indices[~_is_first_occurrence(line_ids)], minlength=len(texts)
        ),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based id, in order of first occurrence."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once.

    Word ids are not shared between texts, so a window that crosses a text boundary is always unique.
    """
    window_ids, length = word_ids, 1
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        window_ids = _factorize_pairs(window_ids[:-step], window_ids[step:])
        length = length + step
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[offset : offset + len(is_repeated)] |= is_repeated
    return is_covered
