"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from filmlake import (
    analysis,
    documents,
    ingest,
    maintenance,
    matching,
    models,
    network,
    quality,
    steps,
    streaming,
)

JOB_MODULES = (
    ingest,
    documents,
    quality,
    maintenance,
    matching,
    analysis,
    network,
    models,
    streaming,
    steps,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
