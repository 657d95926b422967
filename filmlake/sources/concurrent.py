"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, keys: Iterable[Key], action: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Call ``action(key)`` concurrently for each key, inheriting the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_per_table(
    tables: Mapping[str, DataFrame], action: Callable[[str, DataFrame], Result]
) -> dict[str, Result]:
    """Call ``action(name, df)`` concurrently for each table."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(spark, tables, lambda name: action(name, tables[name]))
