"""Exact top-k inner product search, implemented as a Voronoi k-nearest-neighbour join.

Queries and data rows are assigned to their nearest pivots. Cell summaries give a lower bound on
each query's top-k scores, and from that a pruning bound for each query group and cell. A data row
is replicated only to the groups whose results it can affect. Each group is solved locally in tiles
of bounded size, so a skewed cell is spread over many tasks. The choice of pivots affects the amount
of replication but never the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.corpus import store, materialize_with_metrics
from filmlake.llm.selection import collect_sample
from filmlake.llm.vectors import to_padded_matrix, iter_inner_products, l2_norm
from filmlake.llm.voronoi import (
    CellSummaries,
    choose_pivots,
    normalize_vectors,
    group_cells,
    find_nearest_pivots,
    compute_min_lengths,
)

#: Size limits for the cell-to-group routing table and the cell summaries, which are both broadcast.
MAX_PIVOTS = 4096
MAX_GROUPS = 256
MAX_SUMMARY_NUMBERS = 1 << 22
SAMPLES_PER_PIVOT = 16
_QUERIES_PER_BATCH = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


def find_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    pivots: int | None = None,
    tile_queries: int = 8192,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` integer inner products.

    Both inputs must be in the format returned by ``quantize``. A query never matches the row with
    its own id. Ties are broken by the smaller ``vec_id``, a query with fewer than ``k`` candidates
    gets all of them, and empty input returns no rows. Shorter vectors are zero-padded. Raises
    ``OverflowError`` if scores might not fit in 64 bits.

    ``pivots`` defaults to the square root of the data row count, capped at ``MAX_PIVOTS``. Pivots
    are fitted on a sample of at most ``SAMPLES_PER_PIVOT`` rows per pivot.
    """
    tiles = assign_tiles(queries, data, k, pivots, tile_queries, tile_rows)
    if tiles is None:
        return data.sparkSession.createDataFrame([], _RESULT_SCHEMA)

    def search_tile(tile):
        data_rows = tile.filter(~pc.field("is_query")).sort_by("vec_id")
        return _top_k_in_tile(tile.filter(pc.field("is_query")), data_rows, k)

    by_tile = tiles.groupBy("group", "block", "slice")
    candidates = by_tile.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def assign_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int | None,
    tile_queries: int,
    tile_rows: int,
) -> DataFrame | None:
    """Assign queries and required data to ``group, block, slice`` tiles; None if either is empty."""
    if k < 1 or not (pivots is None or 1 <= pivots <= MAX_PIVOTS):
        raise ValueError(f"k must be positive and pivots from 1 to {MAX_PIVOTS}")
    combined, metrics = _union_queries_and_data(queries, data)
    if not metrics["queries"] or not metrics["data"]:
        return None
    if metrics["longest"] * metrics["longest_query"] >= 2**63:
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    # A query's own row may be in its top k, so the bounds allow for one extra candidate.
    num_candidates, dim = k + 1, metrics["width"] or 1
    pivot_limit = min(MAX_PIVOTS, max(1, MAX_SUMMARY_NUMBERS // (num_candidates * dim)))
    pivots = min(pivots or math.isqrt(metrics["data"]), pivot_limit)
    data_rows = combined.filter("NOT is_query")
    sample = collect_sample(
        data_rows, "vec_id", SAMPLES_PER_PIVOT * pivots, metrics["data"]
    )
    pivot_vectors = choose_pivots(to_padded_matrix(sample["vector"], dim), pivots)
    assigned = store(_assign_cells(combined, pivot_vectors))

    # Use smaller tiles for small inputs to keep all cores busy.
    tiles_per_axis = math.isqrt(
        4 * combined.sparkSession.sparkContext.defaultParallelism
    )
    tile_queries = min(tile_queries, -(-metrics["queries"] // tiles_per_axis))
    tile_rows = min(tile_rows, -(-metrics["data"] // tiles_per_axis))
    query_routes, data_routes = _plan_routes(
        assigned, pivot_vectors, num_candidates, tile_queries, tile_rows
    )
    query_tiles = _replicate_to_tiles(
        assigned.filter("is_query"), query_routes, own="block", every="slice"
    )
    return query_tiles.union(
        _replicate_to_tiles(
            assigned.filter("NOT is_query"), data_routes, own="slice", every="block"
        )
    )


def _union_queries_and_data(
    queries: DataFrame, data: DataFrame
) -> tuple[DataFrame, dict]:
    combined = queries.select("vec_id", "vector", F.lit(True).alias("is_query"))
    combined = combined.union(data.select("vec_id", "vector", F.lit(False)))
    is_query, norm = F.col("is_query"), l2_norm()
    return materialize_with_metrics(
        combined,
        queries=F.count_if(is_query),
        data=F.count_if(~is_query),
        width=F.max(F.size("vector")),
        longest=F.max(F.when(~is_query, norm)),
        longest_query=F.max(F.when(is_query, norm)),
    )


def _assign_cells(df: DataFrame, pivot_vectors: np.ndarray) -> DataFrame:
    """Add each row's ``cell``, its ``angle`` to that cell's pivot, and its L2 norm (``length``)."""
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivot_vectors)

    def assign_batch_cells(batches):
        for batch in batches:
            vectors = to_padded_matrix(batch["vector"], broadcast_pivots.value.shape[1])
            cells, angles = find_nearest_pivots(
                normalize_vectors(vectors), broadcast_pivots.value
            )
            new_columns = {
                "cell": cells,
                "angle": angles,
                "length": np.linalg.norm(vectors, axis=1),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | new_columns
            )

    schema = f"{df.schema.toDDL()}, cell long, angle double, length double"
    return df.mapInArrow(assign_batch_cells, schema)


def _summarize_cells(
    assigned: DataFrame, pivot_vectors: np.ndarray, num_candidates: int
) -> tuple[CellSummaries, np.ndarray]:
    """Return cell summaries and query counts, collecting up to ``num_candidates + 2`` rows per cell."""
    num_cells, dim = pivot_vectors.shape
    summaries = CellSummaries(
        pivot_vectors,
        np.zeros(num_cells, int),
        np.zeros(num_cells),
        np.zeros((num_cells, num_candidates, dim)),
    )
    query_counts = np.zeros(num_cells, int)
    cell_stats = assigned.groupBy("is_query", "cell").agg(F.count("*"), F.max("angle"))
    for is_query, cell, row_count, radius in cell_stats.collect():
        if is_query:
            query_counts[cell] = row_count
        else:
            summaries.counts[cell], summaries.radii[cell] = row_count, radius
    length_rank = F.row_number().over(
        Window.partitionBy("cell").orderBy(F.desc("length"), "vec_id")
    )
    ranked = assigned.filter("NOT is_query").select(
        "cell", "vector", length_rank.alias("place")
    )
    longest = ranked.filter(F.col("place") <= num_candidates).toArrow()
    indices = longest["cell"].to_numpy(), longest["place"].to_numpy() - 1
    summaries.longest[indices] = to_padded_matrix(longest["vector"], dim)
    return summaries, query_counts


def _compute_length_bounds(
    queries: DataFrame, summaries: CellSummaries, cell_groups: np.ndarray
) -> DataFrame:
    """Return ``group, cell, needed``: the minimum norm for a row in the cell to affect the group."""
    broadcast_summaries = queries.sparkSession.sparkContext.broadcast(summaries)
    num_cells, dim = summaries.pivots.shape

    def compute_partition_bounds(batches):
        min_lengths = np.full((cell_groups.max() + 1, num_cells), np.inf)
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERIES_PER_BATCH):
                chunk = batch.slice(start, _QUERIES_PER_BATCH)
                chunk_bounds = compute_min_lengths(
                    to_padded_matrix(chunk["vector"], dim), broadcast_summaries.value
                )
                np.minimum.at(
                    min_lengths, cell_groups[chunk["cell"].to_numpy()], chunk_bounds
                )
        group, cell = np.nonzero(np.isfinite(min_lengths))
        yield pa.record_batch(
            {"group": group, "cell": cell, "needed": min_lengths[group, cell]}
        )

    partition_bounds = queries.mapInArrow(
        compute_partition_bounds, "group long, cell long, needed double"
    )
    return partition_bounds.groupBy("group", "cell").agg(
        F.min("needed").alias("needed")
    )


def _plan_routes(
    assigned: DataFrame,
    pivot_vectors: np.ndarray,
    num_candidates: int,
    tile_queries: int,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the query and data routing tables, which map cells to groups with a minimum norm."""
    summaries, query_counts = _summarize_cells(assigned, pivot_vectors, num_candidates)
    cell_groups = group_cells(
        pivot_vectors,
        query_counts,
        max(tile_queries, -(-query_counts.sum() // MAX_GROUPS)),
    )
    data_routes = store(
        _compute_length_bounds(assigned.filter("is_query"), summaries, cell_groups)
    )

    block_counts = F.lit(
        np.maximum(np.bincount(cell_groups, query_counts) // tile_queries, 1)
        .astype(int)
        .tolist()
    )
    tile_counts = store(
        _join_routes(assigned.filter("NOT is_query"), data_routes)
        .groupBy("group")
        .agg(F.ceil(F.count("*") / tile_rows).alias("slices"))
        .withColumn("blocks", block_counts[F.col("group")])
    )
    cell_to_group = F.posexplode(F.lit(cell_groups.tolist()).cast("array<long>")).alias(
        "cell", "group"
    )
    query_routes = assigned.sparkSession.range(1).select(
        cell_to_group, F.lit(0.0).alias("needed")
    )
    return query_routes.join(tile_counts, "group"), data_routes.join(
        tile_counts, "group"
    )


def _join_routes(df: DataFrame, routes: DataFrame) -> DataFrame:
    return df.join(F.broadcast(routes), "cell").filter(
        F.col("length") >= F.col("needed")
    )


def _replicate_to_tiles(
    df: DataFrame, routes: DataFrame, own: str, every: str
) -> DataFrame:
    """Route rows to their groups, hashing on the ``own`` tile axis and replicating along ``every``."""
    return (
        _join_routes(df, routes)
        .withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s"))
        .withColumn(every, F.explode(F.sequence(F.lit(0), F.col(f"{every}s") - 1)))
        .select("group", "block", "slice", "is_query", "vec_id", "vector")
    )


def _top_k_in_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` or ``k + 1`` rows of ``data``, which must be sorted by id."""
    results = [np.zeros((3, 0), np.int64)]
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    num_candidates = min(k + 1, len(data_ids))
    for query_slice, scores in iter_inner_products(queries["vector"], data["vector"]):
        cutoff = np.partition(scores, -num_candidates, axis=1)[:, [-num_candidates]]
        above, tied = scores > cutoff, scores == cutoff
        remaining_slots = num_candidates - above.sum(axis=1, keepdims=True)
        query_idx, data_idx = np.nonzero(
            above | tied & (tied.cumsum(axis=1) <= remaining_slots)
        )
        results.append(
            np.stack(
                [
                    query_ids[query_slice][query_idx],
                    data_ids[data_idx],
                    scores[query_idx, data_idx],
                ]
            )
        )
    matches = np.hstack(results)
    return pa.table(
        list(matches[:, matches[0] != matches[1]]),
        names=["query_id", "vec_id", "score"],
    )
