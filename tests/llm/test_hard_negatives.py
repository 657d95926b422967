"""Test hard-negative mining against a brute-force search of every score window."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm.hard_negatives import MiningConfig, hard_negatives
from filmlake.llm.jobs import mine_hard_negatives, build_training_triplets
from filmlake.llm.slots import top_k_per_slot
from filmlake.llm.vectors import quantize
from tests.llm.support import create_df, run_reference_sql, add_dirty_data
from tests.support import assert_same_rows, collect_sorted_rows


def create_labelled_df(spark, rows, label_type="int"):
    schema = f"vec_id long, embedding array<double>, label {label_type}"
    return create_df(spark, [(vec_id, *row) for vec_id, row in enumerate(rows)], schema)


def brute_force_hard_negatives(rows, anchor_every, config=MiningConfig()):
    valid_rows = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, (vector, label) in enumerate(rows)
        if None not in (vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_every == 0):
        anchor_vector, label = valid_rows[anchor]
        scores = {
            n: sum(a * b for a, b in zip(anchor_vector, valid_rows[n][0]))
            for n in valid_rows
        }
        sorted_ids = sorted(set(valid_rows) - {anchor}, key=lambda n: (-scores[n], n))
        for p in [n for n in sorted_ids if valid_rows[n][1] == label][
            : config.positives
        ]:
            low, high = (
                config.lowest_percent * scores[p],
                config.highest_percent * scores[p],
            )
            candidates = [
                n
                for n in sorted_ids
                if valid_rows[n][1] != label and low <= 100 * scores[n] <= high
            ]
            ranked = enumerate(candidates[: config.negatives], 1)
            triplets += [
                (anchor, p, rank, n, scores[p], scores[n]) for rank, n in ranked
            ]
    return sorted(triplets)


@pytest.mark.parametrize(
    ("rows", "extent", "count"), [(1, 3, 1), (700, 4, 5), (3000, 500, 40)]
)
def test_top_k_per_slot_matches_full_sort(rows, extent, count):
    rng = np.random.default_rng(rows)
    scores = rng.integers(-extent, extent, (20, rows))
    mask = rng.random((20, rows)) < 0.8
    scores[0].sort()
    lower_bounds, upper_bounds = rng.integers(-extent, extent, (2, 20, 3))
    expected = []
    for anchor, slot in np.ndindex(lower_bounds.shape):
        anchor_scores, low, high = (
            scores[anchor],
            lower_bounds[anchor, slot],
            upper_bounds[anchor, slot],
        )
        candidates = [
            row
            for row in np.flatnonzero(mask[anchor])
            if low <= anchor_scores[row] <= high
        ]
        top_k = sorted(candidates, key=lambda row: (-anchor_scores[row], row))[:count]
        expected += [(anchor, slot, row, anchor_scores[row]) for row in top_k]
    *actual, _ = top_k_per_slot(scores, mask, lower_bounds, upper_bounds, count)
    assert list(zip(*actual)) == expected


@pytest.mark.parametrize("distinct_scores", [1, 10**6])
def test_ranks_few_rows_even_when_all_fall_in_one_slot(distinct_scores):
    scores = np.random.default_rng(2).integers(0, distinct_scores, (10, 30_000))
    lower_bounds = np.full((10, 1), 0)
    upper_bounds = np.full((10, 1), distinct_scores)
    result = top_k_per_slot(
        scores, np.ones(scores.shape, bool), lower_bounds, upper_bounds, 5
    )
    assert (
        result.rows.tolist()
        == np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    )
    assert result.ranked < 0.01 * scores.size


def test_handles_near_parallel_and_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(1, 0.1, (6000, 4))
    vectors[::3] = 1.15
    rows = list(zip(vectors.tolist(), rng.integers(0, 10, 6000).tolist()))
    expected = brute_force_hard_negatives(rows, 100)
    assert (
        len(expected) == 1500
        and collect_sorted_rows(
            build_training_triplets(create_labelled_df(spark, rows))
        )
        == expected
    )


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(8, 3, 35, 120), MiningConfig(2, 4, 100, 100)],
)
def test_handles_overlapping_windows_ties_and_label_skew_with_small_tiles(
    spark, mining
):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-4, 5, (300, 3)) / 256).tolist() + [[0.01, 0.01, 0.0]] * 100
    rows = list(zip(vectors, rng.choice([0] * 6 + list(range(1, 12)), 400).tolist()))
    quantized_df = quantize(create_labelled_df(spark, rows), 256, keep=["label"])
    result_df = hard_negatives(
        quantized_df.filter(F.col("vec_id") % 4 == 0),
        quantized_df,
        mining,
        tile_side=30,
    )
    expected = brute_force_hard_negatives(rows, 4, mining)
    assert len(expected) > 300 and collect_sorted_rows(result_df) == expected


def test_handles_edge_case_rows(spark):
    rows = [([1.0, 0.0], "a"), ([0.9], "a"), ([0.8, 5.0, 5.0], "b"), ([0.71, 0.0], "b")]
    rows += [([0.9, 0.0], None), (None, "a"), ([0.9, None], "b"), ([math.nan], "b")]
    rows += [
        ([math.inf], "a"),
        ([], "a"),
        ([0.0, 1.0], "b"),
        ([-1.0], "a"),
        ([-0.9], "b"),
    ]
    rows += [([0.85], "alone")]
    embeddings_df = add_dirty_data(
        create_labelled_df(spark, rows, "string"), "vector", "slot", "score", "upper"
    )
    actual = collect_sorted_rows(build_training_triplets(embeddings_df, anchor_every=1))
    assert actual == brute_force_hard_negatives(rows, 1)
    assert actual[:2] == [(0, 1, 1, 13, 58880, 55552), (0, 1, 2, 2, 58880, 52224)]
    assert actual[2] == (0, 9, 1, 10, 0, 0)


def test_window_bounds_are_exact_beyond_double_precision(spark):
    large = 5 * 2**26 + 5
    quantized_rows = [
        (large, 0),
        (large, 0),
        (large + 1, 1),
        (large, 1),
        (large * 4 // 5, 1),
        (large * 4 // 5 - 1, 1),
    ]
    rows = [([value / 256], label) for value, label in quantized_rows]
    actual = collect_sorted_rows(
        build_training_triplets(create_labelled_df(spark, rows))
    )
    assert actual == brute_force_hard_negatives(rows, 100) and [
        row[3] for row in actual
    ] == [3, 4]
    with pytest.raises(OverflowError):
        build_training_triplets(create_labelled_df(spark, [([1e9], 0), ([1e9], 0)]))


@pytest.mark.parametrize(
    ("own", "other"), [(127, 2**31), (128, 2**15 - 1), (2**15, 2**31 - 1)]
)
def test_handles_components_at_integer_type_boundaries(spark, own, other):
    schema = "vec_id long, vector array<long>, label int"
    anchors_df = create_df(spark, [(0, [own], 0)], schema)
    candidates_df = create_df(
        spark, [(1, [other], 0), (2, [other - 1], 1), (3, [-other], 1)], schema
    )
    assert collect_sorted_rows(hard_negatives(anchors_df, candidates_df)) == [
        (0, 1, 1, 2, own * other, own * (other - 1))
    ]


@pytest.mark.parametrize(
    "rows", [[], [([1.0], 0)], [(None, 0), ([1.0], 0), ([1.0], 1)]]
)
def test_returns_no_rows_without_anchors_or_positives(spark, rows):
    assert build_training_triplets(create_labelled_df(spark, rows)).isEmpty()


def test_job_matches_reference_sql(spark, sample):
    expected = run_reference_sql(sample, "mine_hard_negatives")
    assert expected.num_rows > 50
    assert_same_rows(mine_hard_negatives(spark, sample), expected)
