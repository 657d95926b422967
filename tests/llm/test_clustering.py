"""Test Walsh-Hadamard nearest-centroid search, and clustering against reference integer k-means."""

import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from filmlake.llm.clustering import assign_vectors, collect_centroids, cluster_vectors
from filmlake.llm.jobs import cluster_embeddings
from filmlake.llm.walsh import find_nearest_centroids, walsh_transform
from tests.llm.support import create_df, add_dirty_data
from tests.support import collect_sorted_rows


def brute_force_nearest_centroids(vectors, centroids):
    distances = ((vectors[:, None].astype(object) - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_clustering(rows, num_clusters=40):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if len(vector or []) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    seed_ids = sorted(
        quantized, key=lambda vec_id: sha256(f"2:{vec_id}".encode()).hexdigest()
    )[:num_clusters]
    vectors = np.array(list(quantized.values()))
    centroids = np.array([quantized[n] for n in seed_ids])
    for _ in range(5):
        nearest, _ = brute_force_nearest_centroids(vectors, centroids)
        for cluster in set(nearest):
            centroids[cluster] = (
                vectors[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
            )
    nearest, distances = brute_force_nearest_centroids(vectors, centroids)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    return sorted(
        (
            vec_id,
            cluster,
            distance,
            distances[nearest == cluster].sum(),
            distances.sum(),
            digests[cluster],
        )
        for vec_id, cluster, distance in zip(quantized, nearest, distances)
    )


def run_clustering(spark, data_dir, vectors, **options):
    df = create_df(
        spark, list(enumerate(vectors, -3)), "vec_id long, embedding array<double>"
    )
    conflicting_columns = ("vector", "cluster", "distance", "inertia")
    add_dirty_data(df, *conflicting_columns).write.parquet(
        str(data_dir / "embeddings.parquet")
    )
    return collect_sorted_rows(cluster_embeddings(spark, str(data_dir), **options))


def test_walsh_transform_is_orthogonal_and_sequency_ordered():
    basis = walsh_transform(np.eye(64, dtype=np.int64)).T
    assert (basis @ basis.T == 64 * np.eye(64)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(64))


@pytest.mark.parametrize(
    ("width", "extent"), [(64, 1), (64, 100), (5, 2), (1, 9), (64, 10**8)]
)
def test_search_matches_brute_force_with_ties_and_large_components(width, extent):
    rng = np.random.default_rng(width)
    vectors, centroids = (
        rng.integers(-extent, extent + 1, (n, width)) for n in (300, 12)
    )
    centroids = np.vstack([centroids, centroids[::-1], vectors[:2]])
    result = find_nearest_centroids(vectors, centroids)
    nearest, distances = brute_force_nearest_centroids(vectors, centroids)
    assert (result.centroids == nearest).all() and (result.distances == distances).all()


def test_prunes_distant_centroids_after_few_coefficients():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-100, 100, (40, 64))
    vectors = np.repeat(centroids, 10, axis=0) + rng.integers(-9, 10, (400, 64))
    assert find_nearest_centroids(vectors, centroids).compared < 0.3 * 400 * 40 * 64


def test_prunes_centroids_by_norm_before_reaching_distinguishing_coefficients():
    highest_sequency_basis = np.resize([1, -1], 64)
    centroids = np.outer(np.arange(0, 400, 10), highest_sequency_basis)
    result = find_nearest_centroids(centroids + highest_sequency_basis, centroids)
    assert (
        result.centroids.tolist() == list(range(40))
        and result.compared < 0.2 * 40 * 40 * 64
    )


@pytest.mark.parametrize("unit", [1, 7, 10**5, 10**7])
def test_norm_rounding_preserves_ties_for_collinear_vectors(unit):
    # For collinear vectors the bound equals the distance, so any rounding up would be detected.
    for direction in np.random.default_rng(unit).integers(-2, 3, (50, 64)) * unit:
        vectors = np.outer(range(9), direction)
        centroids = np.outer([6, 4, 0, 2, 8], direction)
        result = find_nearest_centroids(vectors, centroids)
        nearest, distances = brute_force_nearest_centroids(vectors, centroids)
        assert (result.centroids == nearest).all() and (
            result.distances == distances
        ).all()


def test_job_matches_reference_kmeans(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").to_pydict()
    expected = reference_clustering(zip(table["vec_id"], table["embedding"]))
    assert collect_sorted_rows(cluster_embeddings(spark, sample)) == expected


@pytest.mark.parametrize(("count", "clusters"), [(1, 40), (150, 40), (300, 3)])
def test_handles_invalid_vectors_and_empty_clusters_from_duplicates(
    spark, tmp_path, count, clusters
):
    vectors = [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        [None] * 64,
        [math.nan] * 64,
        [-math.inf] * 64,
    ]
    vectors += [[-0.3] * 64] * (count // 2 + 2)
    vectors += np.random.default_rng(2).normal(0, 0.01, (count, 64)).tolist()
    actual = run_clustering(spark, tmp_path, vectors, clusters=clusters)
    assert actual == reference_clustering(enumerate(vectors, -3), clusters)


def test_returns_no_rows_without_valid_vectors(spark, tmp_path):
    assert run_clustering(spark, tmp_path, [None]) == []


def test_reports_cluster_stats_and_zero_pads_short_vectors(spark):
    schema = "vec_id long, vector array<long>"
    vectors_df = create_df(spark, [(1, [9]), (2, [9, 0]), (3, [-2, 5])], schema)
    stats_df = cluster_vectors(vectors_df).clusters.select(
        "centroid", "size", "inertia"
    )
    assert collect_sorted_rows(stats_df) == [
        ([-2, 5], 1, 0),
        ([9, 0], 0, 0),
        ([9, 0], 2, 0),
    ]
    with pytest.raises(OverflowError):
        cluster_vectors(create_df(spark, [(1, [2**62]), (2, [2**62])], schema))


def test_resuming_from_saved_centroids_matches_uninterrupted_run(spark, tmp_path):
    rows = list(
        enumerate(np.random.default_rng(3).integers(-99, 99, (400, 6)).tolist())
    )
    vectors_df = create_df(spark, rows, "vec_id long, vector array<long>")
    cluster_vectors(vectors_df, 7, 1).clusters.repartition(3).write.parquet(
        str(tmp_path / "saved")
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    resumed = cluster_vectors(
        vectors_df, iterations=2, start=collect_centroids(saved_df)
    )
    full_run = cluster_vectors(vectors_df, 7, 3)
    assert collect_sorted_rows(resumed.members) == collect_sorted_rows(full_run.members)
    assert (
        collect_sorted_rows(resumed.clusters)
        == collect_sorted_rows(full_run.clusters)
        != collect_sorted_rows(saved_df)
    )
    with pytest.raises(ValueError, match="components"):
        collect_centroids(saved_df.limit(0))


def test_assigns_streaming_vectors_of_any_dimension_to_given_centroids(spark, tmp_path):
    schema = "vec_id long, vector array<long>"
    input_path = f"{tmp_path}/in"
    output_path = f"{tmp_path}/out"
    create_df(
        spark, [(1, []), (2, [9]), (3, [0, 4, 3]), (4, [2, 2])], schema
    ).write.parquet(input_path)
    stream_df = spark.readStream.schema(schema).parquet(input_path)
    writer = assign_vectors(stream_df, np.array([[0, 5], [5, 0]])).writeStream
    query = writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=f"{tmp_path}/state"
    )
    assert query.awaitTermination(120)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 0, 25),
        (2, 1, 16),
        (3, 0, 10),
        (4, 0, 13),
    ]
