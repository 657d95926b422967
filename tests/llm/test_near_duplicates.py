"""Tests for min-max hashing and near-duplicate grouping against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm import near_duplicates, prefix_tree
from filmlake.llm.jobs import group_near_duplicates
from filmlake.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from filmlake.llm.shingles import (
    compute_min_max_signatures,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    run_reference_sql,
    add_dirty_data,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted_rows


def shingles_of(text):
    words = [word.encode().lower() for word in words_of(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_duplicate_groups(texts, threshold_percent):
    shingle_sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]
    component_ids = {
        n: min(group) for group in brute_force.components(edges) for n in group
    }
    return [
        (n, len(shingles), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_hashed_shingle_intersection_sizes_match_word_shingles():
    long_words = [
        "a" * 8,
        "a" * 9,
        "a" * 16 + "b",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a\x00",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *long_words,
        "a",
        "A",
        "É",
        "é",
        random_text(1, 9000, 6),
        random_text(2, 9000, 6),
    ]
    hashes, offsets = compute_shingle_sets(pa.array(texts), 5)
    hashed_sets = pa.ListArray.from_arrays(
        offsets.astype(np.int32), hashes.view(np.int64)
    )
    reference_sets = list(map(shingles_of, texts))
    assert compute_intersection_sizes(hashed_sets, hashed_sets).tolist() == [
        [len(a & b) for b in reference_sets] for a in reference_sets
    ]


def test_min_max_estimate_is_unbiased_with_lower_variance_than_minhash():
    hashes = np.random.default_rng(1).integers(0, 2**64, (4000, 4), np.uint64)
    a, b = (
        compute_min_max_signatures(subset.ravel(), np.arange(4000) * 3, 16)
        for subset in (hashes[:, :3], hashes[:, 1:])
    )
    estimates = (a == b).mean(axis=1)
    assert a.shape == (4000, 32)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.8 * 0.25 / 32


def test_handles_dirty_data_and_threshold_boundary(spark):
    words = random_text(1, 24).split()
    at_threshold = words[:21]
    below_threshold = random_text(2, 24).split()[:20]
    texts = [
        " ".join(doc_words) for doc_words in (words, at_threshold, below_threshold)
    ] + [random_text(2, 24)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        random_text(3, 50_000),
        random_text(3, 48_000),
    ]
    docs_df = add_dirty_data(
        documents(spark, texts), "kept", "component", "digest", "bucket"
    )
    expected = brute_force_duplicate_groups(texts, 85)
    assert [row[2] for row in expected[:4]] == [0, 0, 2, 3]
    assert_same_rows(
        find_near_duplicate_groups(docs_df, SimilarityConfig(0.85)), expected
    )


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(spark, monkeypatch):
    # All documents share one bucket whose leader is unrelated, so only tiled comparison finds matches.
    monkeypatch.setattr(
        near_duplicates, "band_buckets", lambda s, n: np.zeros((len(s), n), int)
    )
    monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 12)
    rng = random.Random(4)
    texts = [
        random_text(0, 100),
        *(
            apply_random_edits(random_text(0, 100), rng, rng.randint(1, 3))
            for _ in range(30)
        ),
    ]
    texts += [
        apply_random_edits(random_text(1, 100), rng, rng.randint(0, 4))
        for _ in range(50)
    ]
    texts += [
        f"{random_text(2, 80)} {random_text(n, rng.randint(0, 30))}"
        for n in range(10, 40)
    ]
    texts += [
        " ".join(random_text(3, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, texts)),
        brute_force_duplicate_groups(texts, 80),
    )


def generate_templated_texts(num_texts, num_values=20, longest=1):
    """Yield texts from a 200-word template with 8 slots, each a random value of up to `longest` words."""
    rng = random.Random(num_texts)
    words = random_text(5, 200).split()
    for _ in range(num_texts):
        for slot in range(8):
            value = rng.randrange(num_values)
            words[12 + 24 * slot] = " ".join(
                f"v{value}.{n}" for n in range(1 + value % longest)
            )
        yield " ".join(words)


@pytest.fixture
def comparisons(monkeypatch):
    """Record each run's pair count: candidates verified after the leader pass plus pairs in dense groups."""
    pair_counts = []

    def narrow_groups_spy(*args):
        narrowed = prefix_tree.narrow_groups(*args)
        pairs = collect_sorted_rows(narrowed.pairs)
        group_sizes = collect_sorted_rows(narrowed.dense.groupBy("group").count())
        assert len({frozenset(pair[:2]) for pair in pairs}) == len(pairs)
        pair_counts.append(
            len(pairs) + sum(size * (size - 1) // 2 for _, size in group_sizes)
        )
        return narrowed

    monkeypatch.setattr(near_duplicates, "narrow_groups", narrow_groups_spy)
    return pair_counts


def test_templated_texts_scale_near_linearly_without_missing_matches(
    spark, comparisons
):
    for num_texts in (2000, 4000):
        texts = list(generate_templated_texts(num_texts))
        slots = np.array([text.split()[12::24] for text in texts])
        # Jaccard similarity is 0.858 when three slots differ and 0.815 when four differ.
        matching_slot_counts = sum(
            value_ids[:, None] == value_ids
            for value_ids in np.unique(slots, return_inverse=True)[1].T
        )
        groups = brute_force.components(np.argwhere(matching_slot_counts >= 5).tolist())
        actual_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(0.85)
        )
        expected = [(doc_id, min(group)) for group in groups for doc_id in group]
        assert_same_rows(actual_df.select("doc_id", "component_id"), expected)
    assert comparisons[0] < 50_000 and comparisons[1] < 2.5 * comparisons[0]


@pytest.mark.parametrize(("values", "leaf"), [(3, 16), (12, 2)])
def test_variable_length_templated_texts_match_brute_force(
    spark, monkeypatch, values, leaf
):
    monkeypatch.setattr(prefix_tree, "LEAF_DOCUMENTS", leaf)
    texts = list(generate_templated_texts(300, values, longest=4))
    actual_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(0.85)
    )
    assert_same_rows(actual_df, brute_force_duplicate_groups(texts, 85))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    assert_same_rows(
        group_near_duplicates(spark, sample),
        run_reference_sql(sample, "group_near_duplicates"),
    )
