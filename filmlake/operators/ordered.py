"""Window functions for skewed keys that are too large for one task.

A plain window sends all rows of a key to one task. Here the rows are split into slices of
consecutive rows. The window runs within each slice, then again over one summary row per slice,
which carries running totals and neighboring values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.sources.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_preceding(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the key's preceding rows, giving 0 for its first row."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        summarize=lambda column, _: F.sum(column),
        merge=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def last_preceding(value: Column) -> SlicedWindowFunction:
    """Take the last non-null ``value`` among the key's preceding rows."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda column, sort_key: F.max_by(
            column, F.when(column.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def next_value(value: Column) -> SlicedWindowFunction:
    """Take ``value``, which must not be null, from the key's next row; null for its last row."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarize=F.min_by,
        merge=F.coalesce,
    )


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition rows into evenly sized slices by ``keys`` and ``order_by``, despite skew.

    The result is materialized, because recomputing it could sample different range boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def apply_sliced_windows(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_fns: SlicedWindowFunction,
) -> DataFrame:
    """Add one column per window function.

    Keys must not be null, and ``order_by`` must be unique within a key.
    """
    within_slice = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    across_slices = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_cols = {name: f"_carried_{name}" for name in window_fns}

    summaries = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        *[
            fn.summarize(fn.value, F.struct(*order_by)).alias(name)
            for name, fn in window_fns.items()
        ]
    )
    # Only keys that span a slice boundary need a carry, which leaves at most two rows per slice.
    carries = (
        summaries.select(
            *keys,
            SLICE_COLUMN,
            F.coalesce(
                F.lag(SLICE_COLUMN).over(across_slices),
                F.lead(SLICE_COLUMN).over(across_slices),
            ).alias("_neighbour"),
            *[
                fn.over(F.col(name), across_slices).alias(carry_cols[name])
                for name, fn in window_fns.items()
            ],
        )
        .filter(F.col("_neighbour").isNotNull())
        .drop("_neighbour")
    )
    return (
        sliced.withColumns(
            {name: fn.over(fn.value, within_slice) for name, fn in window_fns.items()}
        )
        .join(carries, [*keys, SLICE_COLUMN], "left")
        .withColumns(
            {
                name: fn.merge(F.col(name), F.col(carry_cols[name]))
                for name, fn in window_fns.items()
            }
        )
        .drop(*carry_cols.values())
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Per key and distinct value, count the key's rows ``below`` it, ``equal`` and in ``total``."""
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("equal"))
    sliced = slice_by_range(histogram, keys, [value_col])
    cumulative = apply_sliced_windows(
        sliced, keys, [value_col], below=sum_preceding(F.col("equal"))
    ).drop(SLICE_COLUMN)
    return lookup_join(
        cumulative, sliced.groupBy(*keys).agg(F.sum("equal").alias("total")), keys
    )
