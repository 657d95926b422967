"""Tests for ties, nulls and boundary values on small inputs with hand-computed expected results."""

import math

from filmlake import analysis, maintenance, matching, quality
from tests.support import assert_same_rows, document, collect_sorted_rows


def test_check_documents_reports_each_violation(spark, folder_with):
    def make_genres(*scores):
        return {"letterboxd": [{"name": "G", "genre_score": score} for score in scores]}

    documents = [
        document(1, genres=make_genres(1, None, -1), studios=["A", "a", "A "]),
        document(2, letterboxd_id=None, title="???", match_key=None),
        document(3, letterboxd_id=None, release_year=2001),
        document(4, ratings=None),
        document(5, source_flags=None, genre_summary=None),
        document(6, genres=make_genres(1, None), studios=["A", "A"]),
        document(7, letterboxd_id=1, studios=[None]),
        document(8, studios=None),
    ]
    assert collect_sorted_rows(
        quality.check_documents(spark, folder_with(film_docs=documents))
    ) == [
        (3, "stale_key"),
        (4, "flag_mismatch"),
        (5, "flag_mismatch"),
        (5, "stale_category"),
        (6, "bad_studios"),
        (6, "stale_category"),
        (7, "bad_studios"),
        (7, "repeated_id"),
        (8, "bad_studios"),
    ]


def test_null_keys_are_not_duplicates_and_string_keys_compare_exactly(
    spark, folder_with
):
    data_dir = folder_with(
        raw_movies=[(1, None, None, None), (None, "A", 1.0, 0.5), (1, "B", 2.0, 0.5)]
        * 2,
        raw_studios=[(1, "A"), (1, "a"), (1, "A "), (1, ""), (1, ""), (1, None)],
    )
    assert collect_sorted_rows(quality.check_primary_keys(spark, data_dir)) == [
        ("movies", 2, "null_key", 2, 1),
        ("movies", 3, "repeated_key", 1, 4),
        ("movies", 4, "repeated_key", 1, 4),
        ("movies", 5, "null_key", 5, 1),
        ("movies", 6, "repeated_key", 1, 4),
        ("studios", 5, "repeated_key", 4, 2),
        ("studios", 6, "null_key", 6, 1),
    ]


def test_linking_prefers_nearest_year_then_earlier_year_then_lowest_id(
    spark, folder_with
):
    ids_and_years = [
        (1, 1998),
        (2, 2001),
        (4, 1999),
        (3, 1999),
        (3, 2002),
        (None, 1999),
        (5, 2003),
    ]
    data_dir = folder_with(
        raw_movies=[
            (film_id, "Tide", float(year), None) for film_id, year in ids_and_years
        ],
        raw_imdb=[
            (None, "TIDE!", None, None, year, None) for year in (2000, 2001, 2005, 2006)
        ],
    )
    assert collect_sorted_rows(matching.link_near_years(spark, data_dir)) == [
        ("imdb", "tide_2000", 3, 1, 4),
        ("imdb", "tide_2005", 5, 2, 1),
    ]


def test_tied_ratings_share_percent_rank_and_gap_of_half_is_divisive(
    spark, folder_with
):
    ratings = {"A": (0.1, 0.5, 0.1), "B": (0.2, 0.5, 0.2), "C": (0.3, 0.5, 0.3)}
    ratings["D"] = (0.4, 9.0, 0.3)
    data_dir = folder_with(
        raw_movies=[
            (n, t, 2000.0, ratings.get(t, [0.0])[0]) for n, t in enumerate("ABCDE")
        ],
        raw_imdb=[
            (0.0, title, scores[1], "G", 2000, "S") for title, scores in ratings.items()
        ],
        raw_rt=[
            (title, 2000, 0.0, "G", scores[2], "S") for title, scores in ratings.items()
        ],
    )
    assert collect_sorted_rows(analysis.film_rating_standings(spark, data_dir)) == [
        (0, 0.0, 0.0, 0.0, False),
        (1, 0.25, 0.0, 0.25, False),
        (2, 0.5, 0.0, 0.5, True),
        (3, 0.75, 0.75, 0.5, False),
    ]


def test_quartiles_are_interpolated_with_duplicate_ratings(spark, folder_with):
    films = [
        (n, "F", 1998.9, rating)
        for n, rating in enumerate([0.0, 0.4, 0.4, 8.0, math.nan])
    ]
    data_dir = folder_with(
        raw_movies=[*films, (0, "Repeat", 1998.0, 1.0)],
        raw_rt=[("F", year, 0.0, "G", 0.7, "S") for year in (2013, 2014)],
    )
    assert_same_rows(
        analysis.rating_distribution(spark, data_dir),
        [("movies", 1998, 4, 0.0, 0.3, 0.4, 2.3, 8.0), ("rt", 2013, 1, *[0.7] * 5)],
    )


def test_similar_films_come_from_small_studios_and_break_ties_by_id(spark, folder_with):
    data_dir = folder_with(
        raw_movies=[(film_id, "F", 2000.0, 0.5) for film_id in range(20)],
        raw_genres=[(0, 0.0, "Small"), (6, 0.0, "Small"), (1, 0.0, "War")],
        raw_studios=[(n, "Major") for n in range(20)]
        + [(n, "Small") for n in range(7)],
    )
    actual = collect_sorted_rows(analysis.similar_films(spark, data_dir))
    assert {film_id for film_id, *_ in actual} == set(range(7))
    assert actual[:5] == [
        (0, 1, 6, 1.0),
        *((0, rank, rank, 2 / 3) for rank in range(2, 6)),
    ]


def test_studio_crosswalk_maps_by_overlap_and_breaks_ties_by_code_point(
    spark, folder_with
):
    def make_studio_document(doc_id, film_id, studios, imdb=None, rt=None):
        metadata = {"imdb_movies_company": imdb, "rotten_tomatoes_studio_name": rt}
        return document(
            doc_id, letterboxd_id=film_id, studios=studios, source_metadata=metadata
        )

    documents = [
        make_studio_document(1, 1, ["Big", "a", "Z", None], imdb="X"),
        make_studio_document(2, 1, ["Big", "a", "a"], imdb="X"),
        make_studio_document(3, 2, ["Big"], imdb="X", rt="X"),
        *(make_studio_document(film_id + 1, film_id, ["Big"]) for film_id in (3, 4, 5)),
        make_studio_document(7, None, ["a"], imdb="X"),
        make_studio_document(8, 8, [], rt="Alone"),
    ]
    assert collect_sorted_rows(
        matching.studio_name_crosswalk(spark, folder_with(film_docs=documents))
    ) == [
        ("imdb", "X", "Z", 2, 1, 0.5),
        ("rt", "X", "Big", 1, 1, 0.2),
    ]


def test_compaction_keeps_latest_document_without_merging_fields(spark, folder_with):
    documents = [
        document(1, ratings={"letterboxd": {"scaled_rating": 0.5}}, match_key="k"),
        document(2, letterboxd_id=1, title=None, match_key="k"),
        *(document(n, letterboxd_id=None, title="T", match_key="k") for n in (3, 4)),
        *(document(n, letterboxd_id=None, title="T", match_key=None) for n in (5, 6)),
    ]
    assert collect_sorted_rows(
        maintenance.compact_documents(spark, folder_with(film_docs=documents))
    ) == [
        (2, 1, "k", None, None, 2),
        (4, None, "k", "T", None, 2),
        (5, None, None, "T", None, 1),
        (6, None, None, "T", None, 1),
    ]
