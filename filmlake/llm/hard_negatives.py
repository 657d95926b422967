"""Hard negative mining for contrastive training, using slot-decomposed top-k selection.

Each positive of an anchor needs the top candidates with a different label within a score window,
and these windows overlap. Their upper bounds, in descending order, split the scores into disjoint
slots. A window starts at its own slot and extends into the lower ones, so its result is the first
rows of that suffix of slots. Each candidate is therefore scored and bucketed once, however many
windows contain it, and a task emits only the top k candidates per anchor and slot.

Blocks of anchors are cogrouped with slices of candidates into tiles of bounded size. Both sides are
hash-partitioned by id, so frequent labels or vectors cause no skew, and nothing is broadcast or
collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.corpus import store, materialize_with_metrics
from filmlake.llm.slots import top_k_per_slot
from filmlake.llm.vectors import to_padded_matrix, iter_inner_products, l2_norm
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import repartition_across_cores, collect_ordered_list

TILE_SIZE = 32_768
_CANDIDATE_COLUMNS = ["anchor_id", "slot", "vec_id", "score"]
_SCORE_LIMITS = np.iinfo(np.int64)
_NARROW_INT_LIMITS = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the score window for negatives."""

    positives: int = 5
    negatives: int = 5
    #: Inclusive window bounds, as a percentage of the positive's score.
    lowest_percent: int = 80
    highest_percent: int = 100

    def __post_init__(self) -> None:
        if self.positives < 1 or self.negatives < 1:
            raise ValueError("positives and negatives must be at least 1")
        if not 0 <= self.lowest_percent <= self.highest_percent:
            raise ValueError("the percentages must ascend from 0")


def hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    config: MiningConfig = MiningConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Mine hard negatives for each anchor's positives.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both inputs have the output schema of ``quantize`` plus a ``label``; extra columns are ignored.
    The score is the inner product with the anchor, with shorter vectors zero-padded. Positives are
    the top-scoring candidates with the anchor's label, excluding the anchor itself. Each positive
    gets the top-scoring candidates with a different label in its window, ranked from 1. Ties go to
    the smaller ``vec_id``.

    Rows with a null label are dropped. A positive produces no rows if its window is empty, or if its
    score is negative, which inverts the window bounds. Empty input gives empty output. Raises
    ``OverflowError`` if scores could overflow 64 bits. Each task holds about ``tile_side`` anchors
    and as many candidates.
    """
    (anchors, anchor_metrics), (candidates, candidate_metrics) = (
        _prepare_labelled_vectors(anchors),
        _prepare_labelled_vectors(candidates),
    )
    if (
        anchor_metrics["longest"]
        * candidate_metrics["longest"]
        * max(config.highest_percent / 100, 1)
        >= 2**63
    ):
        raise OverflowError("inner products of these vectors may not fit 64 bits")
    # Use smaller slices for small inputs to keep all cores busy.
    num_cores = candidates.sparkSession.sparkContext.defaultParallelism
    rows_per_slice = min(tile_side, candidate_metrics["total"] // (2 * num_cores) + 1)

    def compute_tile_counts(
        anchor_count: Column, candidate_count: Column
    ) -> dict[str, Column]:
        num_blocks = F.ceil(anchor_count / tile_side)
        num_slices = F.ceil(candidate_count / rows_per_slice)
        return {"blocks": num_blocks, "slices": num_slices}

    label_counts = [df.groupBy("label").count() for df in (anchors, candidates)]
    label_stats = (
        label_counts[0].toDF("label", "anchors").join(label_counts[1], "label")
    )
    label_stats = store(
        label_stats.withColumns(compute_tile_counts(F.col("anchors"), F.col("count")))
    )
    inputs_with_stats = [
        lookup_join(df, label_stats, "label") for df in (anchors, candidates)
    ]
    windows = store(_compute_score_windows(*inputs_with_stats, config))

    global_tile_counts = compute_tile_counts(
        F.lit(anchor_metrics["total"]), F.lit(candidate_metrics["total"])
    )
    window_bounds = windows.select(
        F.col("anchor_id").alias("vec_id"), "windows.lower", "windows.upper"
    )
    anchors_with_bounds = anchors.join(window_bounds, "vec_id")
    slots = _fill_slots(
        anchors_with_bounds.withColumns(global_tile_counts),
        candidates.withColumns(global_tile_counts),
        config,
    )
    return _merge_suffixes(windows, slots, config.negatives)


def _prepare_labelled_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    labelled_df = vectors.select("vec_id", "vector", "label").filter(
        F.isnotnull("label")
    )
    labelled_df, metrics = materialize_with_metrics(
        labelled_df, total=F.count("*"), longest=F.zeroifnull(F.max(l2_norm()))
    )
    # Vectors are replicated to many tiles, so downcast to the narrowest safe type before the shuffle.
    element_type = next(
        (
            dtype
            for dtype, limit in _NARROW_INT_LIMITS.items()
            if metrics["longest"] < limit
        ),
        "bigint",
    )
    return (
        labelled_df.withColumn(
            "vector", F.col("vector").cast(f"array<{element_type}>")
        ),
        metrics,
    )


def _compute_score_windows(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig
) -> DataFrame:
    """Return each anchor's ``windows``, one per positive, highest first. Tiles are per label."""

    def percent_of_score(percent: int) -> Column:
        return F.col("score").cast("decimal(20, 0)") * percent / 100

    score_window = F.struct(
        F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
        F.ceil(percent_of_score(config.lowest_percent)).cast("long").alias("lower"),
        F.floor(percent_of_score(config.highest_percent)).cast("long").alias("upper"),
    )
    unbounded_window = {
        "lower": F.lit([_SCORE_LIMITS.min]),
        "upper": F.lit([_SCORE_LIMITS.max]),
    }
    top_positives = _select_top_per_slot(
        anchors.withColumns(unbounded_window),
        candidates,
        ["label"],
        "vec_id",
        config.positives,
    )
    return top_positives.groupBy("anchor_id").agg(
        collect_ordered_list(score_window, "place").alias("windows")
    )


def _fill_slots(
    anchors: DataFrame, candidates: DataFrame, config: MiningConfig
) -> DataFrame:
    """Collect each anchor's top negatives per slot into ``kept``, ordered by descending score."""
    top_negatives = _select_top_per_slot(
        anchors, candidates, [], "label", config.negatives
    )
    ordered_negatives = collect_ordered_list(
        F.struct("slot", "vec_id", "score"), F.struct("slot", "place")
    )
    return top_negatives.groupBy("anchor_id").agg(ordered_negatives.alias("kept"))


def _merge_suffixes(windows: DataFrame, slots: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` negatives in each window, from its own slot and the lower-scoring ones."""
    negatives_in_window = F.filter(
        "kept",
        lambda row: (row["slot"] >= F.col("slot"))
        & (row["score"] >= F.col("window.lower")),
    )
    return (
        windows.join(slots, "anchor_id")
        .select("anchor_id", "kept", F.posexplode("windows").alias("slot", "window"))
        .select(
            "*", F.posexplode(F.slice(negatives_in_window, 1, k)).alias("place", "row")
        )
        .select(
            "anchor_id",
            "window.positive_id",
            (F.col("place") + 1).alias("rank"),
            F.col("row.vec_id").alias("negative_id"),
            "window.positive_score",
            F.col("row.score").alias("negative_score"),
        )
    )


def _select_top_per_slot(
    anchors: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    exclusion_col: str,
    k: int,
) -> DataFrame:
    """Return the top ``k`` candidates per anchor and slot, with a 1-based rank in ``place``.

    Candidates must match the anchor on ``join_keys`` and differ from it on ``exclusion_col``. Both
    inputs need the tile counts ``blocks`` and ``slices``. Anchors also need ``lower`` and ``upper``
    arrays of window bounds in descending order.
    """
    tile_keys = [*join_keys, "block", "slice"]

    def group_by_tile(df: DataFrame, bucket_col: str, replica_col: str):
        replicated_df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), f"{bucket_col}s")
        ).withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from one table.
        return repartition_across_cores(
            replicated_df.toDF(*replicated_df.columns), *tile_keys
        ).groupBy(*tile_keys)

    def score_tile(anchor_table, candidate_table):
        results = [np.zeros((len(_CANDIDATE_COLUMNS), 0), np.int64)]
        if anchor_table.num_rows and candidate_table.num_rows:
            candidate_table = candidate_table.sort_by("vec_id")
            anchor_ids = anchor_table["vec_id"].to_numpy()
            candidate_ids = candidate_table["vec_id"].to_numpy()
            anchor_codes, candidate_codes = _factorize_columns(
                anchor_table[exclusion_col], candidate_table[exclusion_col]
            )
            lower_bounds, upper_bounds = _compute_slot_bounds(anchor_table)
            for chunk, scores in iter_inner_products(
                anchor_table["vector"], candidate_table["vector"]
            ):
                is_eligible = anchor_codes[chunk, None] != candidate_codes
                top_k = top_k_per_slot(
                    scores, is_eligible, lower_bounds[chunk], upper_bounds[chunk], k
                )
                matched_anchor_ids = anchor_ids[chunk][top_k.anchors]
                results.append(
                    [
                        matched_anchor_ids,
                        top_k.slots,
                        candidate_ids[top_k.rows],
                        top_k.scores,
                    ]
                )
        return pa.table(list(np.hstack(results)), names=_CANDIDATE_COLUMNS)

    tiles = group_by_tile(anchors, "block", "slice").cogroup(
        group_by_tile(candidates, "slice", "block")
    )
    scored_df = tiles.applyInArrow(
        score_tile, ", ".join(f"{name} long" for name in _CANDIDATE_COLUMNS)
    )
    rank_window = Window.partitionBy("anchor_id", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    return scored_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def _compute_slot_bounds(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive lower and upper score bounds of each slot.

    A slot ends just above the next slot, or at its own window's lower bound if that is higher. No
    other window that covers the slot extends lower than its own.
    """
    upper_bounds = to_padded_matrix(anchors["upper"], fill=_SCORE_LIMITS.min)
    next_upper_bounds = np.pad(
        upper_bounds[:, 1:], [(0, 0), (0, 1)], constant_values=_SCORE_LIMITS.min
    )
    return (
        np.maximum(
            to_padded_matrix(anchors["lower"], fill=_SCORE_LIMITS.max),
            next_upper_bounds + 1,
        ),
        upper_bounds,
    )


def _factorize_columns(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> list[np.ndarray]:
    """Dictionary-encode both columns together, so that equal values get equal integer codes."""
    combined = pa.concat_arrays([*left.chunks, *right.chunks])
    return np.split(combined.dictionary_encode().indices.to_numpy(), [len(left)])
