"""Test that streaming results are unaffected by arrival order or by a crash around a commit."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from filmlake import streaming
from filmlake.plain_sql import load_plain_sql
from filmlake.schemas import INPUT_SCHEMAS
from filmlake.sources.inputs import read_input
from filmlake.sources.store import Transaction, TableStore
from filmlake.streaming import runtime
from filmlake.streaming.films import keep_movies_clean, keep_tiers_current
from filmlake.streaming.ratings import keep_latest_ratings
from filmlake.streaming.runtime import backfill
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("job", "committed"),
    [
        ("stream_csv_ingest", False),
        ("stream_daily_ratings", True),
        ("stream_link_ratings", True),
        ("stream_platform_gaps", False),
        ("stream_studio_tiers", False),
        ("stream_studio_tiers", True),
        ("stream_yearly_ratings", False),
    ],
)
def test_output_is_exactly_once_after_crash_before_or_after_commit(
    spark, awkward, tmp_path, monkeypatch, job, committed
):
    original_commit = Transaction.commit
    batch_flags = []

    def crash_in_second_batch(txn):
        batch_flags.append(txn.load_id.startswith("batch"))
        if sum(batch_flags) < 2 or committed:
            original_commit(txn)
        if sum(batch_flags) == 2:
            raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", crash_in_second_batch)
        getattr(streaming, job)(spark, awkward, str(tmp_path))
    resumed_df = getattr(streaming, job)(spark, awkward, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(awkward, load_plain_sql(job)))


@pytest.mark.parametrize(
    ("source", "maintain", "table", "job"),
    [
        ("raw_movies", keep_movies_clean, "movies", "stream_clean_movies"),
        ("raw_studios", keep_tiers_current, "studio_tiers", "stream_studio_tiers"),
        ("rating_feed", keep_latest_ratings, "latest_ratings", "stream_latest_ratings"),
    ],
)
def test_handles_rows_arriving_in_reverse_order(
    spark, awkward, source, maintain, table, job
):
    source_df = read_input(spark, awkward, source)
    store = TableStore(spark)
    backfill(source_df, -F.col(source_df.columns[0]), store, maintain, batches=2)
    expected = run_sql(awkward, load_plain_sql(job))
    assert_same_rows(store.table(table).select(*expected.column_names), expected)


def test_late_future_dated_and_undated_updates_are_quarantined_once(
    spark, folder_with, tmp_path
):
    event_times = [timestamp_at(2), timestamp_at(1.999), timestamp_at(50.001), None]
    feed = [
        (i, "rt", "A", 2000, 0.5, event_time, timestamp_at(50))
        for i, event_time in enumerate(event_times)
    ]
    daily_df = streaming.stream_daily_ratings(
        spark, folder_with(rating_feed=feed * 2), str(tmp_path)
    )
    assert collect_sorted_rows(daily_df) == [("rt", timestamp_at(0).date(), 1, 1, 0.5)]
    quarantined_df = (
        TableStore(spark, str(tmp_path))
        .table("set_aside")
        .select("update_id", "reason")
    )
    assert collect_sorted_rows(quarantined_df) == [
        (1, "late"),
        (2, "future_dated"),
        (3, "undated"),
    ]


def test_later_imdb_rating_with_closer_event_time_replaces_match(spark, folder_with):
    feed = [
        (1, "imdb", "A", 2000, 0.25, timestamp_at(0), timestamp_at(24)),
        (2, "rt", "a!", 2000, 1.0, timestamp_at(24), timestamp_at(25)),
        (3, "imdb", "A", 2000, 0.5, timestamp_at(24), timestamp_at(72)),
    ]
    pairs_df = streaming.stream_platform_gaps(spark, folder_with(rating_feed=feed))
    assert collect_sorted_rows(pairs_df) == [(2, 3, "a_2000", timestamp_at(24), 0.5)]


def test_file_stream_processes_only_new_files(spark, tmp_path):
    def append_and_process(*rows):
        batch_df = spark.createDataFrame(rows, INPUT_SCHEMAS["raw_movies"]).coalesce(1)
        batch_df.write.parquet(str(tmp_path / "raw_movies.parquet"), mode="append")
        movies_df = streaming.stream_clean_movies(
            spark, str(tmp_path), str(tmp_path / "out"), True
        )
        return collect_sorted_rows(movies_df.select("id", "name"))

    assert append_and_process((5, 1, "A", 2000.0, 0.5), (6, 2, "B", 2000.0, 0.5)) == [
        (1, "A"),
        (2, "B"),
    ]
    assert append_and_process(
        (1, 1, "Old", 1950.0, 0.5), (2, 2, "First", 2000.0, 0.5)
    ) == [(2, "First")]


def test_updates_in_file_delayed_by_a_week_are_counted_once(spark, tmp_path):
    def append_and_process(*hours):
        rows = [
            (hour, "rt", "A", 2000, 0.5, timestamp_at(hour), timestamp_at(hour + 1))
            for hour in hours
        ]
        batch_df = spark.createDataFrame(rows, INPUT_SCHEMAS["rating_feed"]).coalesce(1)
        batch_df.write.parquet(str(tmp_path / "rating_feed.parquet"), mode="append")
        daily_df = streaming.stream_daily_ratings(
            spark, str(tmp_path), str(tmp_path / "out"), True
        )
        return collect_sorted_rows(daily_df.select(F.day("day"), "updates"))

    assert append_and_process(0, 170) == [(1, 1), (8, 1)]
    assert append_and_process(171) == [(1, 1), (8, 2)]
    assert append_and_process(0, 2, 2) == [(1, 2), (8, 2)]


def test_replay_processes_newly_appended_rows(spark, folder_with, tmp_path):
    films = [(1, "A", 2000.0, 0.5), (2, "B", 2000.0, 0.5)]
    for count in (1, 2):
        data_dir = folder_with(raw_movies=films[:count])
        assert (
            streaming.stream_clean_movies(spark, data_dir, str(tmp_path)).count()
            == count
        )


def test_stream_limits_batch_size_and_uses_rocksdb_state_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "BATCH_BYTES", 1)
    df = spark.createDataFrame(
        [(n, n, "A", 2000.0, 0.5) for n in (1, 2)], INPUT_SCHEMAS["raw_movies"]
    )
    df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        f"{tmp_path}/raw_movies.parquet"
    )
    assert (
        streaming.stream_clean_movies(
            spark, str(tmp_path), f"{tmp_path}/out", True
        ).count()
        == 2
    )
    assert (
        runtime.ROCKSDB_STATE_PROVIDER
        in (tmp_path / "out/checkpoint/offsets/1").read_text()
    )
