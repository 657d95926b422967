"""Tune partition counts and query plans to the data. This affects performance, never results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.reshape import union_all
from filmlake.session import settings

ROWS_PER_TASK = 1_000_000
# Expected number of sampled rows for a key that is just large enough to fill a task.
_HOT_KEY_SAMPLE_HITS = 100
# Approximate shuffle size of a source row, used to convert the skew threshold from bytes to rows.
_ESTIMATED_ROW_BYTES = 64
# Several slices per task keep tasks roughly balanced when slices are assigned by hash.
_SLICES_PER_TASK = 16
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SKEW_THRESHOLD_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"

#: Repartitions a DataFrame by one column.
Repartitioner = Callable[[DataFrame, str], DataFrame]


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to keep the session busy, with up to about ``ROWS_PER_TASK`` each."""
    min_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)),
        spark.sparkContext.defaultParallelism,
    )
    return max(min_partitions, ceil(rows / ROWS_PER_TASK))


@contextmanager
def sized_tasks(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale the session's scan and shuffle partitions to the tables' total row count.

    Spark uses a fixed partition count and coalesces by compressed size. Narrow rows take many times
    that size in a sort or a hash table, so memory per task would otherwise grow with the input.
    """
    spark = tables[0].sparkSession
    row_count = union_all(table.select() for table in tables).count()
    num_partitions = estimate_num_partitions(spark, row_count)
    overrides = {}
    if row_count > ROWS_PER_TASK:
        overrides = {
            _SHUFFLE_PARTITIONS_CONF: str(
                max(num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))
            ),
            "spark.sql.files.minPartitionNum": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    with settings(spark, overrides):
        yield


def has_hot_key(keyed_tables: Sequence[tuple[DataFrame, Column]]) -> bool:
    """Estimate from a sample whether any table has a non-null key with too many rows for one task.

    The limit is ``ROWS_PER_TASK``, or the session's skew threshold in rows if that is lower.
    """
    return gathering(keyed_tables) is None


def gathering(keyed_tables: Sequence[tuple[DataFrame, Column]]) -> Repartitioner | None:
    """Return a repartitioner sized to co-partition the tables, or ``None`` if any has a hot key."""
    spark = keyed_tables[0][0].sparkSession
    max_rows = min(
        ROWS_PER_TASK,
        _get_conf_bytes(spark, _SKEW_THRESHOLD_CONF) // _ESTIMATED_ROW_BYTES,
    )
    fraction = _HOT_KEY_SAMPLE_HITS / max(max_rows, _HOT_KEY_SAMPLE_HITS)
    sampled_keys = union_all(
        df.sample(fraction, seed=0).select(
            F.lit(i).alias("table"), key.cast("string").alias("key")
        )
        for i, (df, key) in enumerate(keyed_tables)
    )
    key_counts = sampled_keys.groupBy("table", "key").agg(
        (F.count("key") / fraction).alias("rows")
    )
    max_key_rows, total_rows = key_counts.agg(
        F.zeroifnull(F.max("rows")), F.zeroifnull(F.sum("rows"))
    ).first()
    if max_key_rows > max_rows:
        return None
    num_partitions = estimate_num_partitions(spark, int(total_rows))
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    if num_partitions == estimate_num_partitions(spark, 0):
        return lambda rows, key: rows.repartition(key)
    # Round up to a multiple of the shuffle partitions so each task still writes to a single bucket.
    return lambda rows, key: rows.repartition(
        shuffle_partitions * ceil(num_partitions / shuffle_partitions), key
    )


def build_slicer(
    grouped_tables: Sequence[tuple[DataFrame, Column]],
) -> Callable[[Column, Column], Column]:
    """Return a function that maps a row's group and key to a slice ID to partition the tables by.

    A small group is one slice. A large group is salted by key hash, in proportion to its row count.
    """
    groups = union_all(
        df.select(F.xxhash64(group).alias("group")) for df, group in grouped_tables
    )
    required_slices = F.ceil(F.count("*") * _SLICES_PER_TASK / ROWS_PER_TASK).alias(
        "slices"
    )
    large_groups = (
        groups.groupBy("group")
        .agg(required_slices)
        .filter(F.col("slices") > 1)
        .collect()
    )
    slice_counts = F.create_map(
        *[F.lit(value) for row in large_groups for value in row]
    ).cast("map<long,long>")

    def get_slice_id(group: Column, key: Column) -> Column:
        num_slices = F.coalesce(
            F.try_element_at(slice_counts, F.xxhash64(group)), F.lit(1)
        )
        return F.hash(group, F.pmod(F.xxhash64(key), num_slices))

    return get_slice_id


def _get_conf_bytes(spark: SparkSession, setting: str) -> int:
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
