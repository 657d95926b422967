"""Test the cleaning, loading and record linkage rules on small datasets."""

import math

import pytest

from filmlake import documents, steps
from filmlake.plans.cleaning import clean_sources
from filmlake.plans.linking import link_documents
from filmlake.sources.inputs import read_sources
from tests.support import assert_same_rows


def test_cleaning_is_idempotent(spark, awkward):
    cleaned_sources = clean_sources(read_sources(spark, awkward))
    for name, df in clean_sources(cleaned_sources).items():
        assert_same_rows(
            df.select(*cleaned_sources[name].columns), cleaned_sources[name]
        )


def test_row_precedence_when_linking_sources(spark, folder_with):
    data_dir = folder_with(
        raw_movies=[(1, " Blue Hour ", 1999.0, None), (2, "???", 1999.0, 0.5)],
        raw_genres=[
            (1, 1.0, "Drama"),
            (1, -1.0, "Drama"),
            (1, 1.0, " "),
            (1, 1.5, " Drama"),
        ],
        raw_studios=[(1, "B"), (1, " A "), (1, "A"), (1, "B")],
        raw_imdb=[
            (1.0, "Blue Hour", 0.25, "War", 1999, "First"),
            (1.0, "BLUE HOUR!", 0.75, " ", 1999, None),
            (1.0, "???", 0.5, "War", 1999, "No key"),
            (0.5, "Only Outside", 0.5, "War", 2020, "C"),
        ],
        raw_rt=[
            ("blue hour", 1999, 1.0, " ", None, "R"),
            ("Blue Hour", 1999, -1.0, "Fear", 0.5, "Later"),
            ("ONLY OUTSIDE", 2020, 0.0, None, 1.0, "D"),
        ],
    )
    linked_df = link_documents(read_sources(spark, data_dir))
    external_doc, matched_doc, null_key_doc = linked_df.orderBy(
        "letterboxd_id"
    ).collect()
    assert matched_doc.title == "Blue Hour" and matched_doc.studios == ["B", "A"]
    assert matched_doc.ratings == ((None,), (0.75,), (None,))
    assert matched_doc.genres == (
        [("Drama", 1), ("Drama", -1)],
        None,
        [(None, 1), ("Fear", -1)],
    )
    assert (matched_doc.genre_summary, matched_doc.source_metadata) == (
        (0.0, "neutral"),
        (None, "R"),
    )
    assert (null_key_doc.match_key, null_key_doc.source_flags) == (
        None,
        (True, False, False),
    )
    assert (external_doc.title, external_doc.source_flags) == (
        "Only Outside",
        (False, True, True),
    )
    assert (external_doc.genres, external_doc.studios) == (([], ("War", 0), []), [])


def test_document_load_overwrites_unless_append_is_set(
    spark, folder_with, tmp_path, caplog
):
    data_dir = folder_with(raw_movies=[(1, "A", 2000.0, 0.5)])
    output_dir = str(tmp_path)
    caplog.set_level("INFO", "filmlake")
    assert documents.load_documents_strict(spark, data_dir, output_dir).count() == 1
    assert (
        documents.load_documents_lenient(
            spark, data_dir, output_dir, append=True
        ).count()
        == 2
    )
    assert "'documents': 2, 'with_letterboxd': 2, 'with_imdb': 0" in caplog.text
    assert documents.load_documents_lenient(spark, folder_with(), output_dir).isEmpty()


@pytest.mark.parametrize("job", [steps.table_replace, steps.table_reload])
@pytest.mark.parametrize("table", ["movies", "genres", "unknown"])
def test_single_table_replace_rejects_non_external_tables(spark, job, table):
    with pytest.raises(ValueError, match="imdb"):
        job(spark, "not read", table=table)
