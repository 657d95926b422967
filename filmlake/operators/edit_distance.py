"""An exact similarity join for strings within an edit distance of two.

Each right string is split into four segments. Two edits affect at most two of them, so a matching
left string contains the other segments unchanged, at nearly the same offsets. Those segments form
the blocking key. If many right strings share a key, as the episodes of a series do, they differ
only in the two masked segments, and the same step is repeated on that remainder. No key is joined
with more than ``max_block_size`` right strings unless they agree in all but two characters.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all, repartition_across_cores
from filmlake.sources.scratch import materialize, materialize_and_measure

MAX_DISTANCE = 2
_NUM_SEGMENTS = 4


def edit_distance_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], max_block_size: int = 64
) -> DataFrame:
    """Return ``*on, left, right, distance`` for ``text`` pairs within two edits with equal ``on``.

    Each side should be unique on ``on`` and ``text``. Duplicates add work but do not change the
    result.
    """
    initial_columns = [
        *on,
        "text",
        F.hash(*on).alias("key"),
        F.col("text").alias("rest"),
    ]
    left, right = (
        repartition_across_cores(side, *on, "text").select(*initial_columns)
        for side in (left, right)
    )
    candidates = []
    while True:
        left, right = _extend_blocking_keys(left, edited=True), _extend_blocking_keys(
            right, edited=False
        )
        block_sizes = (
            right.filter(F.length("rest") > MAX_DISTANCE).groupBy("key").count()
        )
        hot_keys, metrics = materialize_and_measure(
            block_sizes.filter(F.col("count") > max_block_size).select("key"),
            keys=F.count("*"),
        )
        small_blocks = (
            lookup_join(right, hot_keys, "key", "left_anti")
            if metrics["keys"]
            else right
        )
        # Force a sort-merge join: size estimates ignore exploded rows, so Spark might broadcast.
        right_candidates = small_blocks.select(
            "key", *on, F.col("text").alias("right")
        ).hint("merge")
        candidates.append(
            left.select("key", *on, F.col("text").alias("left")).join(
                right_candidates, ["key", *on]
            )
        )
        if not metrics["keys"]:
            break
        left, right = (
            materialize(lookup_join(side, hot_keys, "key", "left_semi").distinct())
            for side in (left, right)
        )
    distance = F.levenshtein("left", "right", MAX_DISTANCE).alias("distance")
    scored_pairs = union_all(candidates).select(*on, "left", "right", distance)
    return scored_pairs.filter(F.col("distance") >= 0).distinct()


def _build_mask_patterns(edited: bool) -> list[tuple[int, int, int, int]]:
    """List the segment pairs to mask, with the length change that edits may cause in each."""
    length_deltas = (-1, 0, 1) if edited else (0,)
    patterns = set()
    for (first, second), (first_delta, second_delta) in product(
        combinations(range(_NUM_SEGMENTS), 2), product(length_deltas, length_deltas)
    ):
        if second == first + 1:
            # Adjacent segments form one masked span, which also covers two edits in one segment.
            first_delta, second_delta = 0, first_delta + second_delta
        patterns.add((first, second, first_delta, second_delta))
    return sorted(patterns)


def _extend_blocking_keys(df: DataFrame, edited: bool) -> DataFrame:
    """Per mask pattern, hash the unmasked part of ``rest`` into ``key`` and keep the remainder."""
    patterns = ", ".join(f"struct{pattern}" for pattern in _build_mask_patterns(edited))
    masks = F.inline(F.expr(f"array({patterns})")).alias(
        "first", "second", "grow_1", "grow_2"
    )
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("grow_1")
    total_delta = first_delta + F.col("grow_2")
    original_length = F.length("rest") - total_delta

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    start = segment_offset(first)
    end = segment_offset(second + 1) + total_delta
    middle_start, middle_end = (
        F.when(second == first + 1, end).otherwise(
            segment_offset(segment) + first_delta
        )
        for segment in (first + 1, second)
    )
    unmasked_parts = [slice_rest(F.lit(0), start), slice_rest(middle_start, middle_end)]
    unmasked_parts.append(slice_rest(end, F.length("rest")))
    return (
        df.select("*", masks)
        .filter((original_length >= 0) & (start <= middle_start) & (middle_end <= end))
        .withColumns(
            {
                # A 32-bit hash is enough: a collision only adds a candidate that is verified later.
                "key": F.hash("key", original_length, first, second, *unmasked_parts),
                "rest": F.concat(
                    slice_rest(start, middle_start), slice_rest(middle_end, end)
                ),
            }
        )
        .select(*df.columns)
    )
