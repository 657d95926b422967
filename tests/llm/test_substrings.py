"""Tests for the FM-index and substring deduplication against brute-force references."""

import numpy as np
import pytest

from filmlake.llm.arrays import lengths_to_offsets, concat_ranges
from filmlake.llm.fm_index import FmIndex
from filmlake.llm.jobs import remove_repeated_substrings
from filmlake.llm.substrings import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_reference_sql,
    add_dirty_data,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, words in enumerate(map(words_of, texts)):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words, sorted(
            removed_positions
        )


def to_word_level_rows(result):
    return [
        (
            *counts,
            words_of(text),
            [position for span in removed_spans for position in range(*span)],
        )
        for *counts, text, removed_spans in collect_sorted_rows(result)
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 5, 200])
def test_matching_statistics_match_brute_force(alphabet):
    rng = np.random.default_rng(alphabet)
    sizes = rng.integers(1, 40, 40)
    offsets = lengths_to_offsets(sizes)
    symbols = rng.zipf(1.5, offsets[-1]) % alphabet
    positions = np.arange(len(symbols))
    limits = concat_ranges(1, sizes)
    match_lengths = FmIndex(symbols, offsets, positions).matching_statistics(
        symbols, positions + 1, limits
    )

    text = bytes(np.insert(symbols, offsets[1:], 255).tolist())
    ends = positions + 1 + np.repeat(np.arange(len(sizes)), sizes)
    for end, limit, length in zip(ends, limits, match_lengths):
        repeat_lengths = [
            n for n in range(1, limit + 1) if text.find(text[end - n : end]) < end - n
        ]
        assert length == max(repeat_lengths, default=0)


def test_handles_edge_cases_and_window_size_boundary(spark):
    below_window = random_text(1, 19)
    at_window = random_text(2, 20)
    texts = [
        f"{below_window} and {at_window}",
        f"first\n{below_window} or\t{at_window}\n\nlast line\n",
        at_window.replace(" ", " \n"),
        at_window.upper(),
        f"{random_text(3, 30)} {random_text(3, 30)}",
        "again " * 21,
        "to and fro " * 3000,
        *EDGE_CASE_TEXTS,
        random_text(4, 30_000),
        random_text(4, 25_000),
    ]
    result = remove_repeats(
        add_dirty_data(documents(spark, texts), "marks", "start", "removed")
    )
    assert to_word_level_rows(result) == list(reference_substring_dedup(texts, 20))
    assert (
        result.filter("doc_id = 1").first().text
        == f"first\n{below_window} or\tlast line\n"
    )


def test_matches_reference_with_many_shards_and_skewed_anchors(spark, many_partitions):
    texts = [
        f"{random_text(n, n % 17, 3)} {random_text(0, 12)} {random_text(-n, n % 23, 3)}"
        for n in range(150)
    ]
    result = remove_repeats(documents(spark, texts), window=6, shard_words=500, crowd=8)
    assert to_word_level_rows(result) == list(reference_substring_dedup(texts, 6))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, tiny):
    expected = run_reference_sql(tiny, "remove_repeated_substrings")
    assert_same_rows(remove_repeated_substrings(spark, tiny), expected)
