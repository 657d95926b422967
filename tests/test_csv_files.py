"""Tests for reading CSV sources and writing exports. The malformed CSV data is synthetic."""

import csv
import io
import json
import math
import random

import pyarrow.parquet as pq
import pytest

from filmlake.documents import (
    document_json_roundtrip,
    load_documents_lenient,
    load_documents_strict,
)
from filmlake.errors import LoadRejectedError
from filmlake.plain_sql import load_plain_sql
from filmlake.plans.cleaning import read_clean_tables
from filmlake.schemas import SOURCES
from filmlake.session import settings
from filmlake.sources.csv_files import read_csv_records
from filmlake.sources.exports import export_csv
from filmlake.sources.inputs import read_source
from filmlake.steps import table_replace, typed_projection
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def read_ordered_records(spark, path):
    records_df = read_csv_records(spark, {"studios": str(path)}).orderBy("row_no")
    return [(row.header, row.record) for row in records_df.collect()]


def to_csv_record(fields):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_preserves_record_order_and_line_breaks_across_file_splits(spark, tmp_path):
    rng = random.Random(1)

    def random_field():
        return "".join(rng.choices('ab,"\n\n\r', k=rng.randrange(6)))

    files = [("a.csv", "id,studio", "\n"), ("b.csv", '"STU\nDIO",id', "\r\n")]
    expected = []
    for name, header, line_ending in files:
        records = [to_csv_record([random_field(), random_field()]) for _ in range(300)]
        (tmp_path / name).write_bytes(
            line_ending.join([header, *records, ""]).encode("utf-8-sig")
        )
        expected += [(header, record) for record in records]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert read_ordered_records(spark, tmp_path) == expected


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path):
    records = [
        '1,"open',
        "2,plain",
        '3,"two\nlines"',
        '4,str"ay',
        "5,plain",
        '6,"open',
        "7,last",
    ]
    (tmp_path / "a.csv").write_text("\n".join(["", "id,studio", "", *records]))
    assert [record for _, record in read_ordered_records(spark, tmp_path)] == records


def test_csv_and_parquet_sources_produce_same_documents(spark, tiny, tmp_path):
    for name, spec in SOURCES.items():
        rows = pq.read_table(f"{tiny}/raw_{name}.parquet").sort_by("row_no").to_pylist()
        columns = spec.columns[::-1]
        with open(
            tmp_path / f"raw_{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerow([f" {column.upper()} " for column in columns])
            csv.writer(file).writerows(
                [row[column] for column in columns] for row in rows
            )
    expected = run_sql(tiny, load_plain_sql("load_documents_lenient"))
    assert_same_rows(load_documents_lenient(spark, str(tmp_path)), expected)


def test_null_in_undeclared_column_drops_row(spark, tmp_path):
    lines = [
        "id,minutes,name,date,scaled_rating",
        "1,,A,2000,0.5",
        "1,90,B,2001.0,0.5",
        "2,9,NA,2000,1",
    ]
    (tmp_path / "raw_movies.csv").write_text("\n".join(lines))
    assert collect_sorted_rows(
        read_clean_tables(spark, str(tmp_path), "movies")["movies"]
    ) == [(1, "B", 2001, 0.5)]


def write_csv_sources(data_dir, **records):
    """Write one CSV file with a header row per source and return the data directory."""
    for name, spec in SOURCES.items():
        content = ",".join(spec.columns) + "\n" + records.get(name, "")
        (data_dir / f"raw_{name}.csv").write_bytes(content.encode())
    return str(data_dir)


def test_load_rejects_malformed_files_when_strict_or_no_readable_file_exists(
    spark, tmp_path
):
    source_dir = tmp_path / "raw_imdb.csv"
    source_dir.mkdir()
    with pytest.raises(LoadRejectedError, match="imdb: no_files"):
        read_source(spark, str(tmp_path), "imdb")
    (source_dir / "a.csv").write_text('name,year\n"Open,2000')
    with pytest.raises(LoadRejectedError, match="imdb: unclosed_quote"):
        read_source(spark, str(tmp_path), "imdb")
    (source_dir / "b.csv").write_text("name,year\nA,2000")
    assert collect_sorted_rows(
        read_source(spark, str(tmp_path), "imdb").select("name")
    ) == [("A",)]
    with pytest.raises(
        LoadRejectedError, match="imdb: missing_column.*imdb: unclosed_quote"
    ):
        table_replace(spark, str(tmp_path))


def test_typed_projection_accepts_any_source_and_rejects_invalid_values(
    spark, folder_with, tmp_path
):
    data_dir = folder_with(
        raw_movies=[(1, "A", 2000.0, 0.5)], raw_studios=[(1, "S"), (2, "T")]
    )
    assert collect_sorted_rows(typed_projection(spark, data_dir, "studios")) == [
        (1, "S")
    ]
    schema = "row_no int, id int, name string, date int, scaled_rating string"
    raw_df = spark.createDataFrame(
        [(1, 1, "A", 2000, "oops"), (2, 2, "B", 2000, None)], schema
    )
    raw_df.write.parquet(str(tmp_path / "raw_movies.parquet"))
    with pytest.raises(LoadRejectedError, match="movies: bad_number in 1 rows"):
        typed_projection(spark, str(tmp_path))


def test_typed_projection_ignores_invalid_values_in_dropped_rows(spark, tmp_path):
    schema = "row_no int, id string, name string, date int, scaled_rating string"
    rows = [
        (1, "1", "Old", 1950, "oops"),
        (2, "1", "Hidden", 2000, "1"),
        (3, "x", None, 2000, "1"),
    ]
    rows += [
        (4, "2", "Gap", 2000, "NaN"),
        (5, "2", "B", 2000, ".5"),
        (6, "2", "C", 2000, "oops"),
    ]
    spark.createDataFrame(rows, schema).write.parquet(
        str(tmp_path / "raw_movies.parquet")
    )
    assert collect_sorted_rows(typed_projection(spark, str(tmp_path))) == [
        (2, "B", 2000, 0.5)
    ]


def test_table_columns_are_normalized_and_validated(spark, tmp_path):
    raw_df = spark.createDataFrame(
        [(1, 7, "A")], "row_no int, ` ID ` int, Studio string"
    )
    for name in ("studios", "genres"):
        raw_df.write.parquet(str(tmp_path / f"raw_{name}.parquet"))
    dtypes = read_source(spark, str(tmp_path), "studios").dtypes
    assert dtypes == [("row_no", "bigint"), ("id", "bigint"), ("studio", "string")]
    with pytest.raises(ValueError, match="genre_score"):
        read_source(spark, str(tmp_path), "genres")
    with pytest.raises(FileNotFoundError):
        read_source(spark, str(tmp_path), "rt")


def test_csv_export_round_trips_in_spark_and_python(spark, tmp_path):
    rng = random.Random(2)
    alphabet = 'a ,"\r\n\\#\0\t\N{ZERO WIDTH NO-BREAK SPACE}é'
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(1, 5))) for _ in range(2000)]
    rows = [
        (i, text, text[::-1], 1 / (i + 3))
        for i, text in enumerate([*texts, "NA", "null"])
    ]
    df = spark.createDataFrame(rows, "no int, a string, b string, number double")
    (tmp_path / "notes.txt").write_text("kept")
    export_csv(df, str(tmp_path), "texts")
    assert collect_sorted_rows(export_csv(df, str(tmp_path), "texts")) == rows

    parsed_rows = []
    for path in tmp_path.glob("texts/*.csv"):
        with open(path, newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                parsed_rows.append(
                    (int(row["no"]), row["a"], row["b"], float(row["number"]))
                )
    assert sorted(parsed_rows) == rows
    assert (tmp_path / "notes.txt").exists()


def without_nan(value):
    if isinstance(value, dict):
        return {key: without_nan(item) for key, item in value.items()}
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_json_lines_export_preserves_nulls(spark, awkward, tmp_path):
    documents = list(
        map(without_nan, pq.read_table(f"{awkward}/film_docs.parquet").to_pylist())
    )
    document_json_roundtrip(spark, awkward, str(tmp_path))
    actual = (
        document_json_roundtrip(spark, awkward, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
    )
    assert [json.loads(line) for line in actual["line"].to_pylist()] == documents
    for column in ("title", "ratings", "studios"):
        assert actual[column].to_pylist() == [
            document[column] for document in documents
        ]
