"""Tests for point-in-interval counts and the as-of join of ratings to film versions."""

import random

from filmlake.maintenance import ratings_as_of
from filmlake.operators.intervals import count_covering_intervals
from tests.support import timestamp_at, collect_sorted_rows


def test_covering_intervals_match_range_join(spark, many_partitions):
    rng = random.Random(1)

    def random_bound():
        return rng.choice([None, *range(40)])

    keys = ["hot"] * 20 + list("abcdefghijklmnopqrstuvwxyz")
    points = [
        (point_id, rng.choice([*keys, "bare"]), rng.randrange(40))
        for point_id in range(600)
    ]
    intervals = [
        (interval_id, rng.choice(keys), random_bound(), random_bound())
        for interval_id in range(300)
    ]
    expected = []
    for point_id, key, time in points:
        covering_ids = [
            interval_id
            for interval_id, interval_key, start, end in intervals
            if interval_key == key
            and (start or 0) <= time
            and (end is None or time < end)
        ]
        expected.append((point_id, len(covering_ids), min(covering_ids, default=None)))
    result_df = count_covering_intervals(
        spark.createDataFrame(points, "no long, name string, time long"),
        spark.createDataFrame(intervals, "id long, name string, start long, end long"),
        key="name",
        point_id="no",
        interval_id=["id"],
    )
    assert (
        collect_sorted_rows(result_df.select("no", "covering", "first.id")) == expected
    )


def test_handles_hot_key_with_billions_of_covering_pairs(spark):
    ids_df = spark.range(100_000)
    points_df = ids_df.selectExpr("id AS no", "0 AS name", "id AS time")
    intervals_df = ids_df.selectExpr(
        "id", "0 AS name", "id AS start", "id + 50000 AS end"
    )
    result_df = count_covering_intervals(points_df, intervals_df, "name", "no", ["id"])
    correct_df = result_df.filter(
        "first.id = greatest(time - 49999, 0) AND covering = time - first.id + 1"
    )
    assert correct_df.count() == 100_000


def test_ratings_join_to_film_version_valid_at_event_time(spark, folder_with):
    changes = [
        (1, 5, False, "Dune", 2000.0, 0.75, timestamp_at(10), timestamp_at(99)),
        (2, 2, False, "DUNE!", 2000.5, None, timestamp_at(20), timestamp_at(20)),
        (3, 2, False, "Other", 2000.0, 0.5, timestamp_at(30), timestamp_at(30)),
        (4, 5, True, None, None, None, timestamp_at(40), timestamp_at(40)),
    ]
    feed = [
        (hour, "rt", "dune", 2000, 1.0, timestamp_at(hour), timestamp_at(99))
        for hour in (9, 9, 10, 20, 30, 40)
    ]
    feed += [
        (50, "rt", "dune", 2000, None, timestamp_at(1), timestamp_at(1)),
        (51, "rt", "?", 2000, 1.0, timestamp_at(1), timestamp_at(1)),
    ]
    movies = [(5, "Dune", 2000.0, 0.5)]
    data_dir = folder_with(raw_movies=movies, movie_changes=changes, rating_feed=feed)
    result_df = ratings_as_of(spark, data_dir).select(
        "update_id", "candidates", "id", "version", "gap"
    )
    assert collect_sorted_rows(result_df) == [
        (9, 1, 5, 0, 0.5),
        (10, 1, 5, 1, 0.25),
        (20, 2, 2, 1, None),
        (30, 1, 5, 1, 0.25),
        (40, 0, None, None, None),
    ]
