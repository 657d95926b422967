"""Helpers for unioning, unpivoting and nesting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, with each one's name in a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before heavy work that adaptive execution cannot anticipate."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0)
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, starts no Python worker."""
    records = F.array(*[F.struct(*map(F.lit, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(F.inline(records).alias(*columns))


def unpivot_metrics(df: DataFrame) -> DataFrame:
    """Unpivot a DataFrame keyed by its first column to ``item, metric, value``, keeping nulls."""
    key, *metrics = df.columns
    typed = df.select(
        F.col(key).cast("string").alias("item"),
        *[F.col(name).cast("double") for name in metrics],
    )
    return typed.unpivot("item", metrics, "metric", "value")


def collect_ordered_list(value: Column, order_by: Column | str) -> Column:
    """Collect non-null values into a list sorted by a unique ``order_by``, for any input order."""
    entry = F.when(value.isNotNull(), F.struct(order_by, value.alias("value")))
    return F.sort_array(F.collect_list(entry))["value"]


def collect_distinct_ordered(
    df: DataFrame, key: str, value_col: str, order_by: str
) -> DataFrame:
    """Collect each key's distinct values in first-seen order into a list named ``value_col``.

    Values are deduplicated first, in a shuffle on key and value. A task therefore holds no more
    data for a key than the list that it returns.
    """
    first_seen = df.groupBy(key, value_col).agg(F.min(order_by).alias(order_by))
    return first_seen.groupBy(key).agg(
        collect_ordered_list(F.col(value_col), order_by).alias(value_col)
    )
