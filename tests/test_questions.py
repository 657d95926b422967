"""Test the three analysis queries on handwritten rows, mainly where table and document results differ."""

import csv

import pytest

from filmlake import analysis
from filmlake.analysis.reports import run_document_queries, run_table_queries
from filmlake.plans.cleaning import clean_sources, read_clean_tables
from filmlake.plans.linking import link_documents
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize
from tests.support import collect_sorted_rows

ONE_FILM = {
    "raw_movies": [(1, "Salt & Pepper", 2000.0, 0.5)],
    "raw_genres": [(1, 0.5, "Comedy")],
    "raw_studios": [(1, "A")],
    "raw_imdb": [(1.0, "Salt and Pepper", 0.25, "Comedy", 2000, "A")],
    "raw_rt": [("Salt and Pepper", 2000, 1.0, "Comedy", 0.75, "A")],
}


def test_table_and_document_queries_differ_on_spelling_boundary_scores_and_sparse_tiers(
    spark, folder_with
):
    data_dir = folder_with(**ONE_FILM)
    table_results = run_table_queries(read_clean_tables(spark, data_dir))
    assert collect_sorted_rows(table_results["a"]) == []
    assert collect_sorted_rows(table_results["b"]) == [("emotionally_positive", 0.5, 1)]
    assert collect_sorted_rows(table_results["c"]) == [
        ("major", None, None, 0),
        ("small", 0.5, 0.0, 1),
    ]

    doc_results = run_document_queries(
        materialize(link_documents(clean_sources(read_sources(spark, data_dir))))
    )
    assert collect_sorted_rows(doc_results["a"]) == [(2000, 0.25, 0.5, 0.75)]
    assert collect_sorted_rows(doc_results["b"]) == []
    assert collect_sorted_rows(doc_results["c"]) == [("small", 0.5, None, 1)]


def test_major_tier_requires_twenty_films_and_ratings_are_weighted_by_credit(
    spark, folder_with
):
    data_dir = folder_with(
        raw_movies=[
            (film_id, "F", 2000.0, float(film_id == 0)) for film_id in range(20)
        ],
        raw_studios=[
            (film_id, f"Has {num_films}")
            for num_films in (1, 19, 20)
            for film_id in range(num_films)
        ],
    )
    major, small = analysis.studio_tier_ratings(spark, data_dir).collect()
    assert (major.studio_group, major.total_films, small.total_films) == (
        "major",
        20,
        19,
    )
    assert (major.avg_rating, small.avg_rating) == pytest.approx((1 / 20, 2 / 20))


def test_yearly_ratings_are_sorted_by_year(spark, tiny):
    for job in (analysis.yearly_ratings, analysis.doc_yearly_ratings):
        years = [row.year_interval for row in job(spark, tiny).collect()]
        assert len(years) > 5 and years == sorted(years)


def test_report_runs_on_stored_tables_and_overwrites_exports(
    spark, folder_with, tmp_path
):
    first_run = collect_sorted_rows(
        analysis.run_analysis(spark, folder_with(**ONE_FILM), str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            analysis.run_analysis(spark, "not read", str(tmp_path), load=False)
        )
        == first_run
    )
    (export_path,) = tmp_path.glob("exports/query_b_results/*.csv")
    assert list(csv.reader(export_path.read_text().splitlines())) == [
        ["genre_category", "avg_audience_rating", "total_films"],
        ["emotionally_positive", "0.5", "1"],
    ]
