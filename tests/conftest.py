"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import pytest

from filmlake.session import build_session, settings
from tests.awkward import write_edge_case_tables
from tests.support import sample_data_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        # Small memory pages and short explain output reduce the overhead of many tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def folder_with(spark, tmp_path_factory):
    """Return a factory that builds a data directory from literal rows."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that rows span partitions as they do at scale."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
