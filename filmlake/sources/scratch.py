"""Materialize intermediate results in the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from filmlake.session import is_local
from filmlake.sources.buckets import Buckets
from filmlake.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="filmlake-"))
    return spark.sparkContext.getCheckpointDir()


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary(f"filmlake-{uuid4().hex}")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage that is deleted on application exit."""
    return f"{_get_app_scratch_dir(spark, get_checkpoint_dir(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing to Parquet and reading it back.

    Unlike a checkpoint, this gives the planner accurate size statistics and allows column pruning.
    """
    spark = reader_session or df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, buckets: Buckets) -> DataFrame:
    """Materialize a DataFrame already partitioned by ``buckets``, preserving its partitioning."""
    path = new_scratch_path(df.sparkSession, "buckets")
    buckets.write(df, path)
    return buckets.read(df.sparkSession, path, df.schema.toNullable().toDDL())


def materialize_and_measure(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics over all rows during the same write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get
