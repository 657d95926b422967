"""Test that fuzzy linking shuffles few rows besides the blocking keys. All titles are fictional."""

from hashlib import md5

import pytest

from filmlake.catalog import JOBS
from filmlake.plain_sql import load_plain_sql
from filmlake.session import settings
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tests.traffic import shuffled_rows

NUM_FILMS = 500


def imdb_row(title, year=2000):
    return 1.0, title, 0.5, "War", year, "C"


def test_films_without_fuzzy_title_match_are_not_grouped_by_id(spark, folder_with):
    titles = [md5(str(film_id).encode()).hexdigest() for film_id in range(NUM_FILMS)]
    data_dir = folder_with(
        raw_movies=[
            (film_id, title, 2000.0, 0.5) for film_id, title in enumerate(titles)
        ],
        raw_imdb=[imdb_row(f"{titles[7]}x")],
    )
    no_broadcast = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, shuffled_rows(spark) as shuffle_counts:
        actual = collect_sorted_rows(JOBS["link_fuzzy_titles"](spark, data_dir))
    assert actual == [("imdb", f"{titles[7]}x_2000", 7, f"{titles[7]}_2000", 1, 1)]
    # Each film's six blocking keys are shuffled twice (count, then join) and its title four times.
    assert sum(shuffle_counts) / NUM_FILMS < 17


@pytest.mark.parametrize("job", ["link_fuzzy_titles", "link_near_years"])
def test_handles_nulls_duplicates_and_films_with_multiple_match_keys(
    spark, folder_with, job
):
    films = [
        *[(1, "Salt Road", 2000.0)] * 2,
        (1, "Salt Roads", 2000.0),
        (2, "Salt Road", 2000.0),
        (2, "Far Away", 2000.0),
        (None, "Salt Toad", 2000.0),
        (None, "Nameless", 2000.0),
        (3, None, 2000.0),
        (4, "Salt Road", None),
    ]
    imdb_titles = ["Salt Roa", "Salt Roa", "Salt Toad", "Nameles", None]
    data_dir = folder_with(
        raw_movies=[(*film, 0.5) for film in films],
        raw_imdb=[
            *map(imdb_row, imdb_titles),
            imdb_row("Salt Road", 2001),
            imdb_row("Salt Roa", None),
        ],
        raw_rt=[
            ("Salt Roa", 2000, 1.0, "War", 0.5, "S"),
            ("Nameless", 2001, 1.0, "War", 0.5, "S"),
        ],
    )
    expected = run_sql(data_dir, load_plain_sql(job))
    assert expected.num_rows
    assert_same_rows(JOBS[job](spark, data_dir), expected)
