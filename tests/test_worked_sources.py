"""Ingestion, validation and linking tests with hand-computed results. Malformed CSV is synthetic."""

import math

from filmlake import documents, ingest, maintenance, matching, quality
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows

HEADER = ' Name ,"ID",date,Notes,id'
RECORDS = [
    ("movies", "a", HEADER, '" A, ""B""\n",2e3,1999.9,x,7'),
    ("movies", "a", HEADER, '"NA",3d'),
    ("movies", "a", HEADER, 'A"B,1'),
    ("movies", "a", HEADER, "A,1,2,3,4,5"),
    ("unknown", "b", "id", "1"),
]


def test_csv_fields_map_by_header_name_and_invalid_numbers_are_counted(
    spark, folder_with
):
    data_dir = folder_with(csv_records=RECORDS)
    scanned_df = ingest.csv_scan(spark, data_dir).select(
        "row_no", "malformed", "id", "title", "year"
    )
    assert collect_sorted_rows(scanned_df) == [
        (1, False, "2e3", ' A, "B"\n', "1999.9"),
        (2, False, "3d", None, None),
        *((row_no, True, None, None, None) for row_no in (3, 4, 5)),
    ]
    typed_df = ingest.csv_coerce_values(spark, data_dir)
    assert collect_sorted_rows(
        typed_df.select("row_no", "id", "title", "year", "bad_numbers")
    ) == [
        (1, 2000, 'A, "B"', 1999, 0),
        (2, None, None, None, 1),
    ]
    assert collect_sorted_rows(ingest.csv_header_audit(spark, data_dir)) == [
        ("movies", "a", HEADER, ["scaled_rating"], ["notes"], 4, 2),
        ("unknown", "b", "id", [], ["id"], 1, 1),
    ]
    linked_df = documents.csv_to_documents(spark, data_dir)
    assert collect_sorted_rows(
        linked_df.select("letterboxd_id", "match_key", "category", "has_letterboxd")
    ) == [
        (None, None, "neutral", True),
        (2000, "a b_1999", "neutral", True),
    ]


def test_length_limits_count_bytes_and_any_movie_row_satisfies_foreign_key(
    spark, folder_with
):
    data_dir = folder_with(
        raw_movies=[(1, "é" * 100, math.nan, None), (None, "é" * 101, 1900.0, 0.5)],
        raw_studios=[(1, ""), (None, "S"), (2, "S"), (2, "S")],
        raw_imdb=[(0.0, "A", 0.5, genre, 2000, None) for genre in (None, "x" * 101)],
    )
    column_stats = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.check_columns(spark, data_dir))
    }
    assert len(column_stats) == 21
    assert column_stats["movies", "name"] == (2, 0, 1, 202, 1)
    assert column_stats["movies", "date"] == (2, 1, 0, None, 1)
    assert column_stats["imdb", "genre"] == (2, 1, 1, 101, 1)
    assert column_stats["imdb", "company"] == (2, 2, 0, None, 2)
    assert collect_sorted_rows(quality.check_foreign_keys(spark, data_dir)) == [
        ("studios", 2, 2, 3)
    ]


def test_match_key_normalization_and_collisions(spark, folder_with):
    films = [(1, " R&B\x1f Café ", 1999.9, 0.5), (2, "r&b caf", 1999.0, math.nan)]
    data_dir = folder_with(
        raw_movies=[*films, (3, None, 1.0, 0.5), (4, "Dusk-Ferry", 3e9, 0.5)]
    )
    assert collect_sorted_rows(matching.match_keys(spark, data_dir).drop("source")) == [
        (1, "R&B\x1f Café", "randb caf", 1999, "randb caf_1999"),
        (2, "r&b caf", "randb caf", 1999, "randb caf_1999"),
        (3, None, "", 1, None),
        (4, "Dusk-Ferry", "duskferry", None, None),
    ]
    collisions_df = matching.match_key_collisions(spark, data_dir)
    assert collect_sorted_rows(collisions_df) == [
        ("movies", "randb caf_1999", 2, 2, 2, 0.5, 0.5)
    ]


def test_deduplication_keeps_last_imdb_row_and_first_rt_row_including_nulls(
    spark, folder_with
):
    data_dir = folder_with(
        raw_movies=[(1, "A", 2000.0, 0.5), (1, "A", 2000.0, 0.5), (2, "B", None, 0.5)],
        raw_imdb=[
            (1.0, "A", 0.5, "War", 2000, "C"),
            (1.0, " a! ", math.nan, " ", 2000, None),
        ],
        raw_rt=[("A", 2000, 1.9, " ", None, "S"), ("a", 2000, 1.0, "", math.nan, "T")],
    )
    assert collect_sorted_rows(matching.imdb_by_key(spark, data_dir)) == [
        ("a_2000", "a!", 2000, *[None] * 4)
    ]
    rt_df = matching.rt_by_key(spark, data_dir)
    assert collect_sorted_rows(rt_df) == [("a_2000", "A", 2000, None, "S", [(None, 1)])]
    assert collect_sorted_rows(matching.source_coverage(spark, data_dir)) == [
        ("lenient", None, True, False, False, 1),
        ("lenient", 2000, True, True, True, 2),
        ("strict", 2000, True, True, False, 1),
    ]


def test_nested_arrays_keep_first_seen_order_after_coercion(spark, folder_with):
    data_dir = folder_with(
        raw_genres=[
            (1, 1.5, "B"),
            (1, 1.0, " B"),
            (1, 0.0, "B"),
            (1, -0.7, "A"),
            (2, 0.5, "A"),
        ],
        raw_studios=[(1, "B"), (1, " A "), (2, " "), (1, "A"), (1, "b"), (None, "C")],
    )
    assert collect_sorted_rows(documents.nest_genres(spark, data_dir)) == [
        (1, [("B", 1), ("B", 0), ("A", 0)], 0.3333, "emotionally_positive"),
        (2, [("A", 0)], 0.0, "neutral"),
    ]
    assert collect_sorted_rows(documents.nest_studios(spark, data_dir)) == [
        (1, ["B", "A", "b"])
    ]


def test_fuzzy_match_counts_transposition_as_two_edits_and_rejects_three(
    spark, folder_with
):
    titles = [
        (1, "Tdie"),
        (3, "Ride"),
        (2, "Tides"),
        (2, "Tid"),
        (4, "T"),
        (None, "Tile"),
    ]
    data_dir = folder_with(
        raw_movies=[(film_id, title, 2000.0, None) for film_id, title in titles],
        raw_rt=[("Tide", year, None, None, None, None) for year in (2000, 2001)],
    )
    links_df = matching.link_fuzzy_titles(spark, data_dir)
    assert collect_sorted_rows(links_df) == [("rt", "tide_2000", 2, "tid_2000", 1, 3)]


def test_upsert_replaces_child_rows_of_delivered_films(spark, folder_with):
    movie_records = [
        ("movies", "m", "id,name,date,scaled_rating", f"{n},F,2000.5,.5")
        for n in (2, 3, 4)
    ]
    data_dir = folder_with(
        raw_movies=[(film_id, "F", 2000.0, 0.5) for film_id in (1, 2, 3)],
        raw_studios=[(film_id, "S") for film_id in (1, 2, 3)],
        csv_records=[*movie_records, ("studios", "s", "id,studio", "2,S")],
    )
    merged_df = maintenance.merge_csv_delivery(spark, data_dir).select(
        "id", "studio_rows", "action"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 1, "untouched"),
        (2, 1, "unchanged"),
        (3, 0, "updated"),
        (4, 0, "inserted"),
    ]


def test_history_skips_noop_updates_and_leaves_gap_after_delete(spark, folder_with):
    names_and_hours = [("Overruled", 1), ("A", 1), ("A", 2), (None, 3), ("A", 4)]
    changes = [
        (
            seq,
            7,
            name is None,
            name,
            None,
            None,
            timestamp_at(hour),
            timestamp_at(9 - hour),
        )
        for seq, (name, hour) in enumerate(names_and_hours)
    ]
    assert collect_sorted_rows(
        maintenance.movie_history(spark, folder_with(movie_changes=changes * 2))
    ) == [
        (7, 1, "A", None, None, timestamp_at(1), timestamp_at(3)),
        (7, 2, "A", None, None, timestamp_at(4), None),
    ]


def test_retitled_film_is_relinked_to_matching_external_record(spark, folder_with):
    data_dir = folder_with(
        raw_movies=[(1, "Old", 2000.0, 0.5)],
        raw_studios=[(1, "S"), (2, "Orphan")],
        raw_imdb=[
            (0.0, "Old", 0.25, "G", 2000, "C"),
            (0.0, "New", 0.75, "G", 2000, "C"),
        ],
        movie_changes=[
            (n, n, False, "New", 2000.0, 1.0, timestamp_at(0), timestamp_at(0))
            for n in (1, 2)
        ],
    )
    assert_same_rows(
        maintenance.relink_changed_films(spark, data_dir),
        [
            (1, "New", 2000, "new_2000", ["S"], "neutral", 1.0, 0.75, None),
            (2, "New", 2000, "new_2000", [], "neutral", 1.0, 0.75, None),
            (None, "Old", 2000, "old_2000", [], "neutral", None, 0.25, None),
        ],
    )
