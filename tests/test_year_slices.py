"""Tests that document writes reuse the partitioning from linking. All titles are synthetic."""

import pytest
from pyspark.sql import functions as F

from filmlake.catalog import JOBS
from filmlake.operators import sizing
from filmlake.plain_sql import load_plain_sql
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.traffic import shuffled_rows

# Skewed data: one year has most of the films, and ten other years have ten each.
YEARS = [2010] * 300 + [2000 + i % 10 for i in range(100)]
LINKED = list(enumerate(YEARS))[::7]


@pytest.fixture
def films(folder_with):
    return folder_with(
        raw_movies=[(i, f"Film {i}", year + 0.5, 0.5) for i, year in enumerate(YEARS)],
        raw_imdb=[
            (1.0, f"FILM {i}", 0.25, "Drama", year, "Tarn") for i, year in LINKED
        ],
        raw_rt=[(f"film {i}!", year, 1.0, "Drama", 0.75, "Tarn") for i, year in LINKED],
    )


@pytest.mark.parametrize("job", ["load_documents_lenient", "load_documents_strict"])
def test_load_shuffles_films_and_external_rows_at_most_twice(spark, films, job):
    with shuffled_rows(spark) as shuffle_counts:
        actual = JOBS[job](spark, films).toArrow()
    assert_same_rows(actual, run_sql(films, load_plain_sql(job)))
    assert sum(shuffle_counts) < 2.2 * (len(YEARS) + 2 * len(LINKED))


def test_small_years_write_one_file_and_skewed_year_is_split(
    spark, films, many_partitions, monkeypatch
):
    # This gives 20 rows per slice; a small year has at most 14 across the three platforms.
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 320)
    stored_df = JOBS["load_documents_lenient"](spark, films)
    assert_same_rows(
        stored_df, run_sql(films, load_plain_sql("load_documents_lenient"))
    )
    year_files_df = stored_df.select("release_year", F.input_file_name()).distinct()
    file_counts = dict(
        collect_sorted_rows(year_files_df.groupBy("release_year").count())
    )
    assert file_counts.pop(2010) > 2 and set(file_counts.values()) == {1}
