"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm.jobs import nearest_embeddings
from filmlake.llm.neighbours import assign_tiles, find_top_k
from filmlake.llm.vectors import quantize
from tests.llm.support import create_df, run_reference_sql, add_dirty_data
from tests.support import assert_same_rows, collect_sorted_rows


def create_embeddings_df(spark, vectors):
    return create_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


def brute_force_top_k(vectors, query_stride, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in enumerate(vectors)
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        scores = {
            n: sum(a * b for a, b in zip(quantized[query_id], quantized[n]))
            for n in quantized
        }
        top_ids = sorted(set(quantized) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


def test_prunes_clustered_data_and_returns_exact_results(spark):
    rng = np.random.default_rng(1)
    centroids = rng.permutation(
        np.repeat(np.vstack([np.eye(8), -np.eye(8)]), 150, axis=0)
    )
    vectors = (centroids + rng.normal(0, 0.02, centroids.shape)).tolist()
    embeddings = quantize(create_embeddings_df(spark, vectors))
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    assert collect_sorted_rows(find_top_k(queries, embeddings, pivots=64)) == list(
        brute_force_top_k(vectors, 20, 10)
    )

    tiles = assign_tiles(
        queries, embeddings, k=10, pivots=64, tile_queries=12, tile_rows=100
    )
    groups = collect_sorted_rows(tiles.filter("NOT is_query").select("group"))
    assert len(groups) < 0.3 * len(set(groups)) * len(vectors)


@pytest.mark.parametrize(("longest", "tile_queries"), [(1, 12), (10, 12), (10, 8192)])
def test_pruning_is_robust_to_varying_norms_and_an_outlier(
    spark, longest, tile_queries
):
    rng = np.random.default_rng(3)
    centroids = rng.permutation(np.repeat(rng.normal(0, 0.125, (16, 64)), 150, axis=0))
    vectors = (centroids + rng.normal(0, 0.02, centroids.shape)) * rng.uniform(
        1, longest, (2400, 1)
    )
    vectors[7] *= 100
    embeddings = quantize(create_embeddings_df(spark, vectors.tolist()))
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    result = find_top_k(queries, embeddings, tile_queries=tile_queries)
    assert collect_sorted_rows(result) == list(
        brute_force_top_k(vectors.tolist(), 20, 10)
    )

    tiles = assign_tiles(queries, embeddings, 10, None, tile_queries, 100)
    pair_count = F.count_if("is_query") * F.count_if(~F.col("is_query"))
    pairs_per_tile = tiles.groupBy("group", "block", "slice").agg(pair_count)
    assert sum(row[-1] for row in pairs_per_tile.collect()) < 0.2 * 120 * 2400


def test_handles_ties_edge_case_vectors_and_skewed_cell(spark):
    rng = np.random.default_rng(2)
    vectors = [
        [0.0] * 3,
        None,
        [1.0, None, 0.0],
        [math.nan] * 3,
        [math.inf] * 3,
        [],
        [-0.0001],
    ]
    vectors += [[0.5, 0.5, 0.5]] * 120
    vectors += (
        rng.integers(-2, 3, (200, 3)) * rng.choice([0.01, 0.3], (200, 1))
    ).tolist()
    embeddings = quantize(
        add_dirty_data(create_embeddings_df(spark, vectors), "vector", "cell", "score")
    )
    result = find_top_k(
        embeddings.filter(F.col("vec_id") % 3 == 0),
        embeddings,
        tile_queries=16,
        tile_rows=50,
    )
    assert collect_sorted_rows(result) == list(brute_force_top_k(vectors, 3, 10))


def test_handles_fewer_than_k_candidates_and_scores_beyond_double_precision(spark):
    vectors = [[1e6 + 1 / 1024, 3.0], [1e6 + 3 / 1024, 0.0], [-1e6, 1.0]]
    embeddings = quantize(create_embeddings_df(spark, vectors))
    assert collect_sorted_rows(find_top_k(embeddings, embeddings)) == list(
        brute_force_top_k(vectors, 1, 10)
    )
    overflow_df = quantize(create_embeddings_df(spark, [[1e9], [1e9]]))
    with pytest.raises(OverflowError):
        find_top_k(overflow_df, overflow_df)


def test_empty_candidates_return_no_rows(spark):
    assert find_top_k(
        quantize(create_embeddings_df(spark, [[1.0]])),
        quantize(create_embeddings_df(spark, [])),
    ).isEmpty()


def test_job_matches_reference_sql(spark, tiny):
    assert_same_rows(
        nearest_embeddings(spark, tiny), run_reference_sql(tiny, "nearest_embeddings")
    )
