"""Test that updates to stored tables and documents are idempotent and can run in any order."""

import pytest

from filmlake import maintenance, streaming
from filmlake.plain_sql import load_plain_sql
from filmlake.sources.collection import Collection, build_studio_index
from filmlake.sources.store import TableStore
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    "job", ["cascade_delete", "merge_movie_changes", "merge_csv_delivery"]
)
def test_table_jobs_are_idempotent(spark, awkward, tmp_path, job):
    def run_job():
        getattr(maintenance, job)(spark, awkward, str(tmp_path))
        return TableStore(spark, str(tmp_path)).snapshot().tables()

    first_run, second_run = run_job(), run_job()
    for name, df in first_run.items():
        assert_same_rows(second_run[name], df)


@pytest.mark.parametrize(
    "job", ["compact_documents", "refresh_document_ratings", "relink_changed_films"]
)
def test_collection_jobs_are_idempotent(spark, awkward, tmp_path, job):
    collection = Collection(spark, str(tmp_path))

    def run_job():
        getattr(maintenance, job)(spark, awkward, str(tmp_path))
        return collection.documents().drop("doc_id")

    assert_same_rows(run_job(), run_job())
    assert_same_rows(
        collection.studio_lookup(), build_studio_index(collection.documents())
    )


def test_ratings_refresh_preserves_other_fields(spark, awkward, tmp_path):
    maintenance.refresh_document_ratings(spark, awkward, str(tmp_path))
    letterboxd_df = Collection(spark, str(tmp_path)).find(has_letterboxd=True)
    expected_sql = (
        f"SELECT * EXCLUDE (ratings, source_flags) FROM ({load_plain_sql('load_documents_lenient')})"
        " WHERE source_flags.has_letterboxd"
    )
    assert_same_rows(
        letterboxd_df.drop("doc_id", "ratings", "source_flags"),
        run_sql(awkward, expected_sql),
    )


TWO_FILMS = {
    "raw_movies": [(1, "A", 2000.0, 0.5), (2, "B", 2000.0, 0.5)],
    "raw_studios": [(1, "S"), (2, "S")],
    "movie_changes": [
        (5, 1, False, "New", 2001.0, 1.0, timestamp_at(9), timestamp_at(9)),
        (6, 2, False, "Too old", 1950.0, 1.0, timestamp_at(9), timestamp_at(9)),
    ],
}


def test_loading_missing_tables_skips_child_rows_of_deleted_films(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(**TWO_FILMS)
    maintenance.merge_movie_changes(spark, data_dir, str(tmp_path))
    remaining_df = maintenance.cascade_delete(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(remaining_df) == [
        ("movies", 1, "New"),
        ("studios", 1, "S"),
    ]


def test_streaming_aggregates_reflect_deletes_from_another_job(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(**TWO_FILMS)
    streaming.stream_yearly_ratings(spark, data_dir, str(tmp_path))
    deletes_dir = folder_with(
        movie_changes=[(7, 1, True, None, None, None, timestamp_at(1), timestamp_at(1))]
    )
    maintenance.cascade_delete(spark, deletes_dir, str(tmp_path))
    assert streaming.stream_yearly_ratings(spark, data_dir, str(tmp_path)).isEmpty()
