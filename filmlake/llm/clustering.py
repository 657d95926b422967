"""Centroid clustering of integer vectors, with the same result on any cluster and partitioning.

This is Lloyd's iteration in whole numbers. Tasks find the nearest centroids by the progressive
search of ``walsh`` and add up their vectors per centroid. The vectors are never shuffled, so it
does not matter how many of them one centroid attracts. Only the centroids are collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import store, materialize_with_metrics
from filmlake.llm.vectors import to_padded_matrix
from filmlake.llm.walsh import NearestCentroidResult, find_nearest_centroids

#: The most components that all centroids may have, which bounds what is collected and broadcast.
MAX_COMPONENTS = 1 << 22
_PAIRS_PER_BATCH = 1 << 14


class ClusteringResult(NamedTuple):
    """Rows of ``vec_id, cluster, distance``, and of ``cluster, centroid, size, inertia``."""

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    iterations: int = 5,
    seed: int = 2,
    start: np.ndarray | None = None,
) -> ClusteringResult:
    """Cluster rows as ``quantize`` returns them, by squared Euclidean distance.

    The centroids start as the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order; with fewer vectors than ``clusters``, each starts one. An iteration moves every centroid
    to the mean of its vectors, rounded down, and leaves one without vectors where it is. In the end
    the vectors are assigned once more. Ties go to the smaller number, so copies stay together.

    Centroids given as ``start`` take the place of ``clusters`` and ``seed``. Going on from those of
    an earlier run keeps the cluster numbers as a corpus grows.

    Shorter vectors are filled up with zeros, other columns are ignored, and no vectors give no
    rows. Raises ``OverflowError`` if a sum or a distance might not fit 64 bits.
    """
    extremes = [
        F.abs(extreme("vector").cast("double"))
        for extreme in (F.array_min, F.array_max)
    ]
    vectors, facts = materialize_with_metrics(
        vectors.select("vec_id", "vector"),
        total=F.count("*"),
        width=F.zeroifnull(F.max(F.size("vector"))),
        mass=F.zeroifnull(F.sum(F.greatest(*extremes))),
    )
    if facts["mass"] >= 2**63:
        raise OverflowError("the sums of these vectors may not fit 64 bits")
    if start is None:
        _validate_centroid_size(clusters, facts["width"])
        centroids = to_padded_matrix(
            _sample_initial_centroids(vectors, facts["total"], clusters, seed),
            facts["width"],
        )
    else:
        _validate_centroid_size(len(start), max(start.shape[1], facts["width"]))
        centroids = _pad_centroids(start, facts["width"])

    for _ in range(iterations):
        centroids, before = _update_centroids(vectors, centroids), centroids
        if np.array_equal(centroids, before):
            break
    members = store(assign_vectors(vectors, centroids))
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def collect_centroids(clusters: DataFrame) -> np.ndarray:
    """The centroids of saved ``Clustering.clusters``. Their size is checked first."""
    _validate_centroid_size(
        *clusters.agg(F.count("*"), F.zeroifnull(F.max(F.size("centroid")))).first()
    )
    found = clusters.select("cluster", "centroid").toArrow()
    return to_padded_matrix(found.sort_by("cluster")["centroid"])


def assign_vectors(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance``: each vector's nearest row of ``centroids``.

    The shorter of the two is filled up with zeros. Nothing is shuffled, so this suits a stream too.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign(batches):
        for batch, _, nearest in _search_nearest_centroids(batches, shared.value):
            found = [
                batch["vec_id"],
                nearest.centroids.astype(np.int32),
                nearest.distances,
            ]
            yield pa.record_batch(found, names=["vec_id", "cluster", "distance"])

    rows = vectors.select("vec_id", "vector")
    return rows.mapInArrow(assign, "vec_id long, cluster int, distance long")


def _validate_centroid_size(clusters: int, width: int) -> None:
    if not 1 <= clusters <= MAX_COMPONENTS // max(width, 1):
        raise ValueError(
            f"the centroids must have from 1 to {MAX_COMPONENTS} components in all"
        )


def _pad_centroids(centroids: np.ndarray, width: int) -> np.ndarray:
    return np.pad(centroids, [(0, 0), (0, max(width - centroids.shape[1], 0))])


def _search_nearest_centroids(
    batches: Iterable[pa.RecordBatch], centroids: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroidResult]]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        centroids = _pad_centroids(centroids, lengths.max(initial=0))
        # Enough vectors go together that transforming the centroids costs little beside them.
        step = max(_PAIRS_PER_BATCH // len(centroids), 16)
        for start in range(0, batch.num_rows, step):
            some = batch.slice(start, step)
            matrix = to_padded_matrix(some["vector"], centroids.shape[1])
            yield some, matrix, find_nearest_centroids(matrix, centroids)


def _sample_initial_centroids(
    vectors: DataFrame, total: int, count: int, seed: int
) -> pa.ChunkedArray:
    """The ``count`` vectors with the smallest hashes.

    Asking for leading zeros keeps every task from sending that many. Should too few hashes have
    them, fewer zeros are asked for.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    for zeros in range(int(math.log(max(total / (4 * count), 1), 16)), -1, -1):
        found = (
            vectors.filter(draw.startswith("0" * zeros))
            .orderBy(draw)
            .limit(count)
            .toArrow()
        )
        if found.num_rows == count:
            break
    return found["vector"]


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one iteration."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)
    # The last column counts the vectors.
    shape = (len(centroids), centroids.shape[1] + 1)

    def add_up(batches):
        sums = np.zeros(shape, np.int64)
        for _, matrix, nearest in _search_nearest_centroids(batches, shared.value):
            np.add.at(
                sums,
                nearest.centroids,
                np.pad(matrix, [(0, 0), (0, 1)], constant_values=1),
            )
        yield pa.record_batch({"entry": np.flatnonzero(sums), "part": sums[sums != 0]})

    parts = vectors.select("vector").mapInArrow(add_up, "entry long, part long")
    found = parts.groupBy("entry").agg(F.sum("part").alias("total")).toArrow()
    shared.unpersist()
    totals = np.zeros(shape, np.int64)
    totals.flat[found["entry"].to_numpy()] = found["total"].to_numpy()
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    table = pa.table(
        {"cluster": list(range(len(centroids))), "centroid": centroids.tolist()}
    )
    named = members.sparkSession.createDataFrame(
        table, "cluster int, centroid array<long>"
    )
    figures = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return store(named.join(figures, "cluster", "left").fillna(0))
