"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from filmlake.catalog import JOBS
from filmlake.plain_sql import has_plain_sql, load_plain_sql
from tests.support import assert_same_rows, run_sql

FIXED_ROW_COUNT_JOBS = [
    "check_columns",
    "studio_tier_ratings",
    "tier_threshold_sweep",
    "rating_gap_tests",
    "table_counts",
]
STATEFUL_JOBS = [
    "merge_movie_changes",
    "genre_combinations",
    "stream_platform_gaps",
    "movie_history",
]


def assert_matches_reference_sql(spark, job_name, data_dir):
    expected = run_sql(data_dir, load_plain_sql(job_name))
    assert_same_rows(JOBS[job_name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", [name for name in JOBS if has_plain_sql(name)])
def test_matches_reference_sql_on_edge_cases(spark, awkward, many_partitions, name):
    assert assert_matches_reference_sql(spark, name, awkward) > 0


@pytest.mark.parametrize("name", FIXED_ROW_COUNT_JOBS + STATEFUL_JOBS)
def test_matches_reference_sql_on_empty_tables(spark, folder_with, name):
    assert (assert_matches_reference_sql(spark, name, folder_with()) > 0) == (
        name in FIXED_ROW_COUNT_JOBS
    )
