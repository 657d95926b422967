"""Shared operator utilities: deduplication by id and materialization of corpus-sized results."""

from __future__ import annotations

from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.session import settings
from filmlake.sources.scratch import materialize_and_measure

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MATERIALIZE_CONF = {
    # Shuffle files are as large as the corpus and are never read after the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Maps each DataFrame with known-unique ids to its id column. Derived DataFrames are not tracked.
_UNIQUE_KEY_CACHE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    By default, a batch of long texts takes 64 MB in the JVM and again in Python.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write ``df`` to shared scratch storage, computing aggregate metrics during the write."""
    configure_arrow_batch_size(df.sparkSession)
    with settings(df.sparkSession, _MATERIALIZE_CONF):
        return materialize_and_measure(df, **metrics)


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, total=F.count("*"))
    return materialized_df, metrics["total"]


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it is computed only once, even if an executor is lost later."""
    return materialize_and_count(df)[0]


def ensure_unique_ids(df: DataFrame, id_col: str, *columns: str) -> DataFrame:
    """Select the integer ``id_col`` and the given columns, deduplicated by id.

    Rows with a null id are dropped, since results could not reference them. Among duplicates, the
    greatest row ordered by ``columns`` is kept. The duplicate check shuffles only the ids, and is
    skipped for a DataFrame that is already marked as unique.
    """
    is_known_unique = _UNIQUE_KEY_CACHE.get(df) == id_col
    df = df.select(F.col(id_col).cast("long").alias(id_col), *columns).filter(
        F.isnotnull(id_col)
    )
    if (
        not is_known_unique
        and df.groupBy(id_col).count().filter(F.col("count") > 1).count()
    ):
        deduplicated_df = df.groupBy(id_col).agg(F.max(F.struct(*columns)).alias("row"))
        df = store(deduplicated_df.select(id_col, "row.*"))
    return mark_ids_unique(df, id_col)


def mark_ids_unique(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Mark this DataFrame instance as unique by id, so ``ensure_unique_ids`` skips its check."""
    _UNIQUE_KEY_CACHE[df] = id_col
    return df


def or_empty(text: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, deduplicated by ``ensure_unique_ids``; null texts become empty."""
    return ensure_unique_ids(docs, "doc_id", "text").withColumn(
        "text", or_empty("text")
    )


def find_range_index(spark: SparkSession, key_col: str, bounds: np.ndarray) -> Column:
    """Count the ascending ``bounds`` that are below the integer ``key_col``, using binary search."""
    broadcast_bounds = spark.sparkContext.broadcast(bounds)

    def search_bounds(keys):
        return pa.array(
            np.searchsorted(broadcast_bounds.value, keys.to_numpy()), pa.int32()
        )

    return F.arrow_udf(search_bounds, "int")(key_col)
