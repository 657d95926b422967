"""Point-in-interval lookups without a range join.

A range join would pair every point of a key with every interval of that key, and a hot key may
hold a third of both. Instead, the points of a key are numbered in time order, so an interval covers
an index range. As in a segment tree, that range is split into a few aligned blocks whose lengths
are powers of two. Intervals are aggregated per block, and a point looks up one block per level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import (
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)
from filmlake.sources.scratch import materialize

# At equal timestamps, interval starts and ends sort before points.
_START, _END, _POINT = range(3)


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    point_id: str,
    interval_id: Sequence[str],
) -> DataFrame:
    """Add to each point the number of its key's intervals ``covering`` it, and the ``first`` one.

    Points have a bigint ``time``. Intervals are half-open, ``[start, end)``, and a null bound means
    unbounded. ``first`` is a struct of the covering interval with the lowest id, or null. Keys must
    not be null, and ids must be unique.
    """
    ids = F.struct(*interval_id)
    bounds = F.array(
        F.coalesce("start", F.lit(-(2**63))), F.coalesce("end", F.lit(2**63 - 1))
    )
    bound_events = intervals.select(
        key, ids.alias("ids"), F.struct("*").alias("interval"), F.posexplode(bounds)
    ).toDF(key, "ids", "interval", "kind", "time")
    point_events = points.select(key, point_id, "time", F.struct("*").alias("point"))
    events = bound_events.unionByName(
        point_events.withColumn("kind", F.lit(_POINT)), allowMissingColumns=True
    )

    is_point = F.col("kind") == _POINT
    order_by = ["time", "kind", point_id, "ids"]
    # Range partitioning samples the events, so materialize them to avoid computing them twice.
    sliced = slice_by_range(materialize(events), [key], order_by)
    numbered = materialize(
        apply_sliced_windows(
            sliced, [key], order_by, number=sum_preceding(is_point.cast("bigint"))
        )
    )
    blocks = materialize(_aggregate_interval_blocks(numbered.filter(~is_point), key))

    max_levels = blocks.groupBy(key).agg(F.max("level").alias("top"))
    probes = (
        lookup_join(
            numbered.filter(is_point).select(key, "point", "number"),
            max_levels,
            key,
            "left",
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.zeroifnull("top"))))
        .withColumn("block", _block_index(F.col("number")))
    )
    return (
        lookup_join(probes, blocks, [key, "level", "block"], "left")
        .groupBy(F.col("point")[point_id])
        .agg(
            F.any_value("point").alias("point"),
            F.zeroifnull(F.sum("covering")).alias("covering"),
            F.min_by("interval", "ids").alias("first"),
        )
        .select("point.*", "covering", "first")
    )


def _block_index(point_index: Column) -> Column:
    return F.call_function("shiftright", point_index, F.col("level"))


def _aggregate_interval_blocks(bound_events: DataFrame, key: str) -> DataFrame:
    """Return the interval count and the lowest-id interval per key, ``level`` and ``block``."""
    index_ranges = (
        bound_events.groupBy(key, "ids")
        .agg(
            F.any_value("interval").alias("interval"),
            F.max(F.when(F.col("kind") == _START, F.col("number"))).alias("low"),
            F.max(F.when(F.col("kind") == _END, F.col("number"))).alias("high"),
        )
        .filter(F.col("low") < F.col("high"))
    )
    max_level = F.length(F.bin(F.col("high") - F.col("low"))) - 1
    # Of the blocks within a range, only the first and last can have a sibling outside it.
    first_block = _block_index(F.col("low") - 1) + 1
    end_block = _block_index(F.col("high"))
    unpaired_blocks = F.array(
        F.when(first_block % 2 == 1, first_block),
        F.when(end_block % 2 == 1, end_block - 1),
    )
    return (
        index_ranges.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .filter(first_block < end_block)
        .withColumn("block", F.explode(F.array_compact(unpaired_blocks)))
        .groupBy(key, "level", "block")
        .agg(
            F.count("*").alias("covering"),
            F.min("ids").alias("ids"),
            F.min_by("interval", "ids").alias("interval"),
        )
    )
