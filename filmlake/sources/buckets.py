"""Parquet directories bucketed by a key, so joins and aggregations on that key avoid a shuffle.

Spark only supports bucketing through its catalog, so a directory is registered as an external table
just long enough to write or open it. No state is left in the catalog, and dropping the table does
not delete the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from statistics import median
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A task may read this multiple of the median bucket size or ``SMALL_BYTES``, whichever is larger.
SKEW_FACTOR = 4
SMALL_BYTES = 64 << 20
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class Buckets(NamedTuple):
    """Bucketing spec that hashes rows into ``count`` buckets on the ``key`` column."""

    key: str
    count: int

    def arrange(self, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Co-locate the rows of each bucket so that tasks do not each write a file per bucket.

        Set ``dealt`` if ``df`` was last shuffled on the bucket key alone. The shuffle is then
        skipped, provided the session's shuffle partition count equals the bucket count.
        """
        conf = df.sparkSession.conf
        num_partitions = conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        if dealt and int(num_partitions) == self.count:
            return df
        # Rebalancing writes one file for most buckets but can split a skewed bucket across tasks.
        return df.hint("rebalance", self.count, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        writer = df.write.option("path", path)
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
                table_name, "parquet"
            )

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({self.key})"
                f" SORTED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            # Spark 4.1 treats a union of plain bucketed scans as bucketed, but executes it in
            # columnar mode without merging the buckets, which gives incorrect results. This
            # always-true filter forces row-based execution of any union.
            return spark.table(table_name).filter(F.hash(self.key) >= -(2**31))

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so a union with bucketed data stays bucketed."""
        return df.repartition(self.count, self.key)

    def headroom(self, file_sizes: Mapping[str, int]) -> int:
        """Return the bytes left before the largest bucket hits the skew limit; negative if over it.

        Each bucket is read by a single task, which adaptive query execution cannot split.
        """
        bucket_sizes = [0] * self.count
        for file_name, size in file_sizes.items():
            if match := re.fullmatch(r"part-.*_(\d+)\..*parquet", file_name):
                bucket_sizes[int(match[1])] += size
        return int(max(SKEW_FACTOR * median(bucket_sizes), SMALL_BYTES)) - max(
            bucket_sizes
        )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.filmlake_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
