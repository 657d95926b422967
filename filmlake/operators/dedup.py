"""Null filtering and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_complete(df: DataFrame) -> Column:
    """Return a predicate that no column of ``df`` is null or NaN. Blank strings count as values."""
    conditions = [F.isnotnull(f"`{name}`") for name in df.columns]
    conditions += [
        ~F.isnan(f"`{name}`")
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    ]
    return reduce(and_, conditions)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN. Unlike ``dropna``, null checks are pushed down to Parquet."""
    return df.filter(is_complete(df))


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Tied rows must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    # An aggregation reduces hot keys before the shuffle and also supports streaming. Aggregating
    # each column separately lets Catalyst prune unused columns.
    agg_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
