"""Tests for the analysis jobs on four films, with hand-computed expected results."""

import math

import pytest

from filmlake import analysis, network
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def four_films(folder_with):
    years_and_ratings = [(2000.0, 0.25), (2000.0, 0.75), (2002.0, 0.75), (2003.0, 0.5)]
    return folder_with(
        raw_movies=[
            (film_id, "F", *values)
            for film_id, values in enumerate(years_and_ratings, 1)
        ],
        raw_genres=[
            (1, 0.5, "Fun"),
            (1, 0.5, " Fun"),
            (2, 1.0, "Fun"),
            (2, -0.5, "War"),
            (3, -1.0, "War"),
            (4, -1.0, " "),
        ],
        raw_studios=[
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (2, "B"),
            (3, "B"),
            (4, "B"),
            (4, "C"),
        ],
    )


def test_mood_ratings_and_rating_gap_statistics(spark, four_films):
    moods_df = analysis.genre_mood_ratings(spark, four_films)
    assert collect_sorted_rows(moods_df) == [
        ("emotionally_positive", 0.5, 2),
        ("fear_based", 0.625, 2),
    ]
    assert_same_rows(
        analysis.rating_gap_tests(spark, four_films),
        [
            ("mood", 2, 2, 0.5, 0.625, -1 / math.sqrt(5), 25 / 17),
            ("tier", 0, 4, None, 0.5625, None, None),
        ],
    )


def test_tier_threshold_is_inclusive(spark, four_films):
    sweep_df = analysis.tier_threshold_sweep(spark, four_films, (3, 4)).drop(
        "rating_variability"
    )
    assert_same_rows(
        sweep_df,
        [
            (3, "major", 2, 0.625, 4),
            (3, "small", 1, 0.5, 1),
            (4, "major", 0, None, 0),
            (4, "small", 3, 4.25 / 7, 4),
        ],
    )


def test_genre_trends_use_calendar_year_windows(spark, four_films):
    assert collect_sorted_rows(analysis.genre_rating_trends(spark, four_films)) == [
        ("Fun", 2000, 2, 1.0, 0.5, None, 0.5),
        ("War", 2000, 1, 0.5, 0.75, None, 0.75),
        ("War", 2002, 1, 1.0, 0.75, None, 0.75),
    ]


def test_genre_combinations_and_rating_cube_count_distinct_films(spark, four_films):
    assert_same_rows(
        analysis.genre_combinations(spark, four_films),
        [
            (["Fun"], 2, 2 / 3, 1.0, 0.5),
            (["War"], 2, 2 / 3, 1.0, 0.75),
            (["Fun", "War"], 1, 1 / 3, 0.75, 0.75),
        ],
    )
    cube_df = (
        analysis.rating_cube(spark, four_films).filter("year IS NULL").drop("year")
    )
    assert collect_sorted_rows(cube_df) == [
        (genre, tier, *metrics)
        for genre, *metrics in [(None, 4, 0.5625), ("Fun", 2, 0.5), ("War", 2, 0.75)]
        for tier in (None, "small")
    ]


def test_tied_studios_share_rank_and_best_film_breaks_ties_by_id(spark, four_films):
    assert_same_rows(
        analysis.studio_scorecard(spark, four_films),
        [
            ("a", 3, "small", 2000, 2002, 1.75 / 3, math.sqrt(1 / 12), 2, 1),
            ("B", 3, "small", 2000, 2003, 2 / 3, math.sqrt(1 / 48), 2, 1),
            ("C", 1, "small", 2003, 2003, 0.5, 0.0, 4, 3),
        ],
    )


def test_track_record_excludes_same_year_films(spark, four_films):
    track_record_df = analysis.studio_track_record(spark, four_films).filter(
        "studio = 'a'"
    )
    assert collect_sorted_rows(
        track_record_df.select("id", "prior_films", "prior_avg_rating")
    ) == [
        (1, 0, None),
        (2, 0, None),
        (3, 2, 0.5),
    ]


def test_partnerships_require_two_films_and_order_names_by_code_point(
    spark, four_films
):
    partnerships_df = network.studio_partnerships(spark, four_films)
    assert collect_sorted_rows(partnerships_df) == [
        ("B", "a", 2, 0.5, 0.75, 2000, 2002)
    ]
