"""Helpers for counting shuffled rows using the metrics of executed Spark plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that collects per-shuffle row counts on each DataFrame `write` or `toArrow`."""
    df_class, counts = type(spark.range(0)), []

    def with_shuffle_counts(action):
        def wrapper(df):
            counts.extend(_rows_per_shuffle(df.select("*")))
            return action(df)

        return wrapper

    write = property(with_shuffle_counts(df_class.write.fget))
    to_arrow = with_shuffle_counts(df_class.toArrow)
    with patch.object(df_class, "write", write), patch.object(
        df_class, "toArrow", to_arrow
    ):
        yield counts


def _rows_per_shuffle(df: DataFrame) -> Iterator[int]:
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
