"""Tests for jobs on the document collection, with hand-computed expected results."""

import math

from filmlake import analysis, documents
from tests.support import assert_same_rows, document, collect_sorted_rows


def make_rated_document(doc_id, base, imdb=None, **overrides):
    ratings = {
        "letterboxd": {"scaled_rating": base},
        "imdb_movies": {"scaled_score": imdb},
    }
    return document(doc_id, ratings=ratings, **overrides)


def test_array_positions_count_null_elements(spark, folder_with):
    war = {"name": "War", "genre_score": -1}
    genres = {
        "letterboxd": [war, None, war],
        "imdb_movies": {"name": None, "genre_score": None},
    }
    first_doc = make_rated_document(
        1, math.nan, title=" NA\\", studios=[None, "B", "A ", "B"], genres=genres
    )
    data_dir = folder_with(film_docs=[first_doc, document(2, title="")])
    lookup_df = documents.studio_film_lookup(spark, data_dir).select(
        "studio", "doc_id", "position"
    )
    assert collect_sorted_rows(lookup_df) == [("A ", 1, 3), ("B", 1, 2)]
    assert collect_sorted_rows(documents.unnest_document_genres(spark, data_dir)) == [
        (1, "imdb_movies", 1, None, None),
        (1, "letterboxd", 1, "War", -1),
        (1, "letterboxd", 3, "War", -1),
    ]
    assert collect_sorted_rows(documents.export_films_csv(spark, data_dir)) == [
        (1, 1, " NA\\", 2000, None, None, None, "B|A |B"),
        (2, 2, None, 2000, None, None, None, None),
    ]


def test_lookups_return_duplicate_loads_and_never_match_null(spark, folder_with):
    external_flags = {
        "has_letterboxd": False,
        "has_imdb_movies": True,
        "has_rotten_tomatoes": True,
    }
    docs = [
        document(1, letterboxd_id=9, release_year=2005),
        document(
            2, letterboxd_id=9, match_key="Z", genre_summary={"category": "fear_based"}
        ),
        document(
            3,
            letterboxd_id=None,
            match_key=None,
            release_year=None,
            source_flags=external_flags,
        ),
        document(4, source_flags=external_flags | {"has_letterboxd": None}),
    ]
    data_dir = folder_with(film_docs=docs, raw_movies=[(1, "A", 2000.0, 0.5)])
    assert collect_sorted_rows(
        documents.document_layout(spark, data_dir).select("lookup", "doc_id")
    ) == [
        ("by_category", 2),
        ("by_flags", 3),
        ("by_id", 1),
        ("by_id", 2),
        ("by_key", 2),
        ("by_year", 1),
    ]
    assert collect_sorted_rows(documents.document_append(spark, data_dir)) == [
        ("append", 5, 3, 2, 2),
        ("append_empty", 5, 3, 2, 2),
        ("initial", 4, 2, 2, 2),
        ("replace", 1, 1, 0, 0),
    ]


def test_duplicate_loads_count_toward_ratings_but_not_studio_tier(spark, folder_with):
    docs = [
        make_rated_document(n, None, studios=["Twenty", "Nineteen"][: 1 + (n > 0)])
        for n in range(20)
    ]
    docs.append(
        make_rated_document(
            20, 0.5, letterboxd_id=1, studios=["Twenty", "Nineteen", "Nineteen"]
        )
    )
    assert collect_sorted_rows(
        analysis.doc_studio_tier_ratings(spark, folder_with(film_docs=docs))
    ) == [
        ("major", 0.5, None, 20),
        ("small", 0.5, 0.0, 19),
    ]


def test_platform_correlation_is_null_for_zero_variance(spark, folder_with):
    docs = [
        make_rated_document(1, 0.25, 1.0),
        make_rated_document(2, 0.75, 0.5),
        make_rated_document(3, math.nan, 0.5),
    ]
    docs += [make_rated_document(n, 0.1, n / 10, release_year=2001) for n in (4, 5, 6)]
    assert_same_rows(
        analysis.platform_agreement(spark, folder_with(film_docs=docs)),
        [
            ("letterboxd", "imdb_movies", 2000, 2, 0.5, 0.75, 0.5, -1.0),
            ("letterboxd", "imdb_movies", 2001, 3, 0.1, 0.5, 0.4, None),
        ],
    )


def test_report_and_parity_check_preserve_null_metrics(spark, folder_with):
    data_dir = folder_with(
        raw_movies=[(1, "A", 2000.0, 0.5)],
        raw_genres=[(1, -1.0, "War")],
        raw_studios=[(1, "S")],
    )
    assert collect_sorted_rows(analysis.document_report(spark, data_dir)) == [
        ("b", "fear_based", "avg_rating", 0.5),
        ("b", "fear_based", "total_films_scaled", 0.0001),
        ("c", "small", "avg_rating", 0.5),
        ("c", "small", "rating_variability", None),
    ]
    assert collect_sorted_rows(
        analysis.analysis_parity(spark, data_dir).filter("NOT agrees")
    ) == [
        ("c", "major", "total_films", 0.0, None, False),
        ("c", "small", "rating_variability", 0.0, None, False),
    ]
