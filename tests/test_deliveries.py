"""Tests for strict loads of CSV deliveries. All inline CSV data, valid or not, is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from filmlake.errors import LoadRejectedError
from filmlake.functions.csv_text import NULL_TOKENS
from filmlake.ingest import csv_files_to_tables
from filmlake.ingest.deliveries import (
    get_delivery_store,
    load_delivery,
    load_or_refuse_delivery,
)
from filmlake.schemas import ROLE_TYPES, SOURCES, TABLES
from filmlake.sources.store import TableStore
from tests import plain_csv
from tests.support import assert_same_rows, collect_sorted_rows

VALID_CSV_CONTENTS = {
    "movies": '﻿ID, Name ,date,scaled_rating\r\n\r\n1,Twelve 12" Single,2000.5,.5\r',
    "genres": 'genre,id,genre_score\r"Two\n\nLines",1,0.5\rShort,1\r \t\rOrphan,2,oops',
    "studios": 'id,studio\n1,"A ""B"""c"\n1.0,Back\\\n1,NA\n',
    "imdb": "genre_score,name,scaled_score,genre,year,company\n",
    "rt": "movie_title,year,genre_score,genre_split,scaled_audience_rating,studio_name\n"
    "A,2e3,1,War,0.25,S\nA,2000,1,War,oops,S\nOld,1990,1,War,oops," + "x" * 201,
}
ERROR_COLUMNS = ["bad_files", "malformed", "bad_numbers", "too_long"]


def parse_numeric_field(field, text):
    value = plain_csv.parse_number(text)
    if value is None or field.type != "bigint":
        return value
    return value if value.is_integer() and -(2**63) <= value < 2**63 else None


def first_valid_row_per_key(contents, spec, counts):
    """Return the first valid record per key as a role-to-value dict, updating ``counts``."""
    rows_by_key = {}
    for content in contents:
        counts["files"] += 1
        rows = plain_csv.parse(content)
        header = [name.strip().lower() for name in rows[0]] if rows else []
        if not set(spec.columns) <= set(header):
            counts["bad_files"] += 1
            continue
        for row in rows[1:]:
            counts["records"] += 1
            counts["malformed"] += len(row) > len(header)
            if len(row) != len(header) or set(row) & set(NULL_TOKENS):
                continue
            raw_values = {field: row[header.index(field.name)] for field in spec.fields}
            values = {
                f.role: text if f.is_text else parse_numeric_field(f, text)
                for f, text in raw_values.items()
            }
            if None in (values.get("id", 0), values.get("year", 0)):
                counts["bad_numbers"] += 1
            else:
                rows_by_key.setdefault(
                    tuple(values[f.role] for f in raw_values if f.name in spec.key),
                    values,
                )
    return rows_by_key.values()


def reference_load_report(files):
    report = []
    for delivery in {file["delivery"] for file in files}:
        counts, film_ids = {source: Counter() for source in SOURCES}, set()
        for source, spec in SOURCES.items():
            contents = [
                f["content"]
                for f in files
                if (f["delivery"], f["source"]) == (delivery, source)
            ]
            for row in first_valid_row_per_key(contents, spec, counts[source]):
                if (
                    row["id"] in film_ids
                    if spec.is_child
                    else 1998 <= row["year"] <= 2013
                ):
                    film_ids.add(row.get("id"))
                    text_fields = [field for field in spec.fields if field.is_text]
                    is_too_long = any(
                        len(row[f.role].encode()) > f.max_bytes for f in text_fields
                    )
                    counts[source].update(
                        kept=1, bad_numbers=None in row.values(), too_long=is_too_long
                    )
        is_rejected = any(
            not c["files"] or any(c[column] for column in ERROR_COLUMNS)
            for c in counts.values()
        )
        for source, c in counts.items():
            metrics = [
                c["files"],
                c["bad_files"],
                c["records"],
                *[c[column] for column in ERROR_COLUMNS[1:]],
            ]
            status, stored_count = (
                ("refused", 0) if is_rejected else ("loaded", c["kept"])
            )
            report.append((delivery, source, status, *metrics, stored_count))
    return sorted(report)


def write_delivery(delivery_dir, **extra_files):
    for source, content in VALID_CSV_CONTENTS.items():
        (delivery_dir / source).mkdir(parents=True)
        for part_no, text in enumerate([content, *extra_files.get(source, [])]):
            (delivery_dir / source / f"part {part_no}.csv").write_bytes(text.encode())
    return str(delivery_dir)


def reference_merge_files(files):
    stored_rows, film_ids = [], set()
    for source, spec in SOURCES.items():
        contents = [file["content"] for file in files if file["source"] == source]
        for row in first_valid_row_per_key(contents, spec, Counter()):
            within_limits = all(
                len(row[f.role].encode()) <= f.max_bytes
                for f in spec.fields
                if f.is_text
            )
            in_scope = (
                row["id"] in film_ids if spec.is_child else 1998 <= row["year"] <= 2013
            )
            if in_scope and within_limits and None not in row.values():
                film_ids.add(row.get("id"))
                row |= {role: int(row[role]) for role in ("id", "year") if role in row}
                stored_rows.append((source, *map(row.get, ROLE_TYPES)))
    return stored_rows


def test_merging_all_deliveries_matches_reference(spark, sample):
    files = pq.read_table(f"{sample}/csv_files.parquet").sort_by("file_no").to_pylist()
    assert_same_rows(csv_files_to_tables(spark, sample), reference_merge_files(files))


def test_sample_load_report_matches_reference(spark, sample):
    files = pq.read_table(f"{sample}/csv_files.parquet").sort_by("file_no").to_pylist()
    expected = reference_load_report(files)
    assert {row[2] for row in expected} == {"loaded", "refused"}
    assert collect_sorted_rows(load_or_refuse_delivery(spark, sample)) == expected


def test_rejected_delivery_reports_violations_and_leaves_store_unchanged(
    spark, tmp_path
):
    store = TableStore(spark)
    load_delivery(store, write_delivery(tmp_path / "sound"))
    invalid_dir = write_delivery(
        tmp_path / "faulty",
        movies=[
            "id,name,date,scaled_rating\n2,B,2000,oops\n1.5,C,1990,0\n3,D,2000,0,surplus"
        ],
        studios=[
            "",
            "id,studi\n1,A",
            'id,studio\n1,"open',
            "id,studio\n1," + "é" * 101,
        ],
    )
    with pytest.raises(LoadRejectedError) as exc_info:
        load_delivery(store, invalid_dir)
    assert exc_info.value.violations == {
        ("movies", "bad_numbers"): 2,
        ("movies", "malformed"): 1,
        ("genres", "bad_numbers"): 1,
        ("studios", "bad_files"): 3,
        ("studios", "too_long"): 1,
    }
    assert {name: collect_sorted_rows(store.table(name)) for name in TABLES} == {
        "movies": [(1, 'Twelve 12" Single', 2000, 0.5)],
        "genres": [(1, 0.5, "Two\n\nLines")],
        "studios": [(1, 'A "B"c"'), (1, "Back\\")],
        "imdb": [],
        "rt": [("A", 2000, 1.0, "War", 0.25, "S")],
    }


def test_deliveries_are_isolated_and_reruns_are_idempotent(
    spark, folder_with, tmp_path
):
    files = [
        ("../a", source, "f.csv", content)
        for source, content in VALID_CSV_CONTENTS.items()
    ]
    files += [
        ("", "other", "f.csv", '"'),
        ("../A", "genres", "f.csv", VALID_CSV_CONTENTS["genres"]),
    ]
    data_dir = folder_with(
        csv_files=[(file_no, *file) for file_no, file in enumerate(files)]
    )
    report = collect_sorted_rows(
        load_or_refuse_delivery(spark, data_dir, str(tmp_path))
    )
    assert report == reference_load_report(
        pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    )
    assert ("../A", "genres", "refused", 1, 0, 3, 0, 0, 0, 0) in report

    rerun_report = collect_sorted_rows(
        load_or_refuse_delivery(spark, data_dir, str(tmp_path), delivery="../a")
    )
    assert rerun_report == [row for row in report if row[0] == "../a"]
    assert (
        get_delivery_store(spark, str(tmp_path), "../a").table("studios").count() == 2
    )


def test_empty_input_returns_empty_report(spark, folder_with):
    assert collect_sorted_rows(load_or_refuse_delivery(spark, folder_with())) == []
