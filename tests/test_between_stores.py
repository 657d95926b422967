"""Tests for migrating and reconciling the document and table stores, with hand-computed results."""

import math

from filmlake.maintenance import documents_to_tables
from filmlake.quality import reconcile_stores
from filmlake.sources.store import TableStore
from tests.support import document, collect_sorted_rows


def test_reconciliation_reports_only_mismatches(spark, folder_with, tmp_path):
    data_dir = folder_with(
        raw_movies=[(1, "Same", 2000.0, 0.5), (2, "Padded ", 2001.0, 0.25)],
        raw_genres=[(1, -1.0, "War"), (2, 0.5, "Drama")],
        raw_studios=[(1, "x" * 300), (2, "A"), (2, " A")],
        raw_imdb=[
            (1.0, "Same", 0.75, "War", 2000, "C"),
            (1.0, "PADDED", 1.0, "War", 2001, "C"),
        ],
        raw_rt=[("Elsewhere", 2000, 1.0, "War", 0.5, "S")],
    )
    store_dirs = str(tmp_path / "tables"), str(tmp_path / "documents")
    expected_mismatches = [
        (2, "film", "Padded", 2001.0, "documents"),
        (2, "film", "Padded ", 2001.0, "tables"),
        (2, "genre", "Drama", 0.0, "documents"),
        (2, "genre", "Drama", 0.5, "tables"),
        (2, "mood", "emotionally_positive", None, "tables"),
        (2, "mood", "neutral", None, "documents"),
        (2, "rating", "imdb", 1.0, "documents"),
        (2, "studio", " A", None, "tables"),
    ]
    assert (
        collect_sorted_rows(reconcile_stores(spark, data_dir, *store_dirs))
        == expected_mismatches
    )

    store = TableStore(spark, store_dirs[0])
    store.replace({"studios": store.table("studios").filter("id = 2")})
    drifted_df = reconcile_stores(spark, data_dir, *store_dirs, load=False)
    assert collect_sorted_rows(drifted_df) == [
        (1, "studio", "x" * 300, None, "documents"),
        *expected_mismatches,
    ]
