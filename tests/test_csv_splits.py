"""Tests for the split-based CSV reader. All inline CSV data, valid or malformed, is synthetic."""

import csv
import gzip
import io
import random
import tracemalloc

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from filmlake.functions import loose_csv
from filmlake.ingest import read_csv_files
from filmlake.sources.csv_lines import LineChunk, read_records
from filmlake.sources.csv_splits import read_blocks
from filmlake.sources.delivered_files import (
    list_source_files,
    open_deliveries,
    read_source_records,
)
from filmlake.sources.task_files import open_file
from tests.plain_csv import parse, parse_source_records
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    '"',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é",
    " ",
    "\t",
    "\\",
    "\x85",
    "\ufeff",
]


def random_texts(count, max_fragments, fragments=CSV_FRAGMENTS):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def write_and_list_files(spark, source_dir, contents):
    for file_no, content in enumerate(contents):
        (source_dir / f"{file_no:05d}.csv").write_bytes(content.encode())
    return list_source_files(spark, {"studios": str(source_dir)})


def test_reference_parser_matches_stdlib_csv_and_pandas():
    for text in random_texts(
        4000,
        14,
        [fragment for fragment in CSV_FRAGMENTS if fragment not in " \t\ufeff"],
    ):
        *rows, last_row = csv.reader(io.StringIO(text + "\nend", newline=""))
        assert parse(text) == (
            [row for row in rows if row] if last_row == ["end"] else None
        )
    for text in random_texts(
        1500, 14, [fragment for fragment in CSV_FRAGMENTS if fragment not in "\r\ufeff"]
    ):
        if rows := parse(text):
            pandas_df = pd.read_csv(
                io.StringIO(text), names=range(15), dtype=str, na_filter=False
            )
            assert pandas_df.values.tolist() == [
                row + [""] * (15 - len(row)) for row in rows
            ]


@settings(max_examples=500, deadline=None, database=None)
@given(
    strategies.lists(strategies.sampled_from(CSV_FRAGMENTS), max_size=30),
    strategies.integers(1, 12),
)
def test_every_record_starts_in_exactly_one_split(fragments, split_bytes):
    text = "".join(fragments)
    file = pa.BufferReader(text.encode())
    in_quotes = False
    splits = []
    for start in range(0, file.size(), split_bytes):
        splits.append((start, start + split_bytes, in_quotes))
        in_quotes = (
            LineChunk(file, start, start + split_bytes).records(in_quotes).ends_inside
        )
    assert in_quotes == (parse(text) is None)
    if not in_quotes:
        records = [
            record
            for split in splits
            for record in read_records(file, *split).to_pylist()
        ]
        assert [parse(f"\n{record}") for record in records] == [
            [row] for row in parse(text)
        ]


@pytest.mark.parametrize(("split_bytes", "files"), [(1, 200), (7, 600), (None, 2000)])
def test_random_files_parse_identically_at_any_split_size(
    spark, tmp_path, split_bytes, files
):
    texts = random_texts(files, 30) + random_texts(6, 1500)
    blocks_df = read_blocks(
        write_and_list_files(spark, tmp_path, texts), ["source"], split_bytes
    )
    field_cols = [
        loose_csv.fields(F.col("header")),
        F.transform("records", loose_csv.fields),
    ]
    records_by_file = [[] for _ in texts]
    errors_by_file = {}
    for file_no, record_no, error, header, records in sorted(
        blocks_df.select("file_no", "record_no", "file_fault", *field_cols).collect()
    ):
        assert record_no == len(records_by_file[file_no])
        records_by_file[file_no] += records
        errors_by_file[file_no] = error
        assert header == records_by_file[file_no][0]
    for file_no, rows in enumerate(map(parse, texts)):
        error = "unclosed_quote" if rows is None else None if rows else "no_header"
        assert (records_by_file[file_no], errors_by_file[file_no]) == (
            rows or [[""]],
            error,
        )


def test_long_records_and_fields_span_multiple_splits(spark, tmp_path):
    long_field = 'a,""b""\r\n\n' * 20_000
    text = (
        f'id,studio\r1,"{long_field}"x\r' + "2,B\r" * 5000 + '"",' * 200_000 + "\r3,C"
    )
    records_df = read_source_records(
        write_and_list_files(spark, tmp_path, [text]), split_bytes=10_000
    )
    assert collect_sorted_rows(records_df.select("record_no", "status", "studio")) == [
        (0, "header", None),
        (1, "complete", long_field.replace('""', '"') + "x"),
        *[(record_no, "complete", "B") for record_no in range(2, 5002)],
        (5002, "malformed", None),
        (5003, "complete", "C"),
    ]


def test_single_file_is_balanced_across_tasks_without_shuffling_content(
    spark, tmp_path
):
    files_df = write_and_list_files(
        spark, tmp_path, ["id,studio\r" + '1,"A\rB"\r' * 50_000]
    )
    records_df = read_source_records(files_df, split_bytes=1000)
    partition_sizes = [
        row["count"]
        for row in records_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism
    assert sum(partition_sizes) == 50_001 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )
    assert (
        "Exchange"
        not in get_executed_plan(records_df.where("id = '2'")).split("MapInArrow")[0]
    )


def test_memory_usage_is_bounded_by_split_size_not_file_size(tmp_path):
    (tmp_path / "large.csv").write_bytes(b'1,"A\rB"\r' * 5_000_000)
    tracemalloc.start()
    with open_file((tmp_path / "large.csv").as_uri()) as file:
        records = read_records(file, 20_000_003, 20_008_003, inside=True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert records.to_pylist() == ['1,"A\rB"'] * 1000 and peak_bytes < 2_000_000


def test_row_numbering_handles_special_file_names_compression_and_unreadable_files(
    spark, tmp_path
):
    source_dir = tmp_path / "50% é #1"
    (source_dir / "inner").mkdir(parents=True)
    contents = {
        "a b%20?.csv": b"id,studio\n1,A\n2,B",
        "b.csv": b"",
        "c.csv.gz": gzip.compress(b"studio,id\rC,3"),
        "d.csv": "id,studio\n9,é".encode("latin-1"),
        "é.csv": b"id,studio\n4,D",
        "_SUCCESS": b"",
        ".hidden": b"id,studio\n9,X",
    }
    for name, content in contents.items():
        (source_dir / name).write_bytes(content)
    records_df = read_source_records(
        list_source_files(spark, {"studios": str(source_dir)}), 4
    )
    result_df = records_df.where("status != 'header'").select(
        "file_no", "row_no", "file_fault", "id"
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, None, "1"),
        (0, 2, None, "2"),
        (1, None, "no_header", None),
        (2, 3, None, "3"),
        (3, None, "not_utf8", None),
        (4, 4, None, "4"),
    ]


@pytest.mark.parametrize("split_bytes", [None, 300])
def test_sample_files_match_reference_parser(spark, sample, split_bytes):
    files = pq.read_table(f"{sample}/csv_files.parquet").to_pylist()
    expected = [
        (file["file_no"], *record)
        for file in files
        for record in parse_source_records(file["source"], file["content"])
    ]
    assert {row[2] for row in expected} == {
        "complete",
        "incomplete",
        "malformed",
        "unreadable",
    }
    assert_same_rows(read_csv_files(spark, sample, split_bytes), expected)


def test_csv_files_table_is_materialized_byte_for_byte(spark, folder_with):
    content = '\ufeff\ufeffx,ID, id ,"Studio"\r\r\n1,2,3,\x00😀\n,"NA"\r'
    files = [(-1, "d", "studios", "../f", content), (2, "d", "rt", "f", "")]
    data_dir = folder_with(csv_files=[*files, (3, "d", "other", "f", '"')])
    for file_no, path in (
        open_deliveries(spark, data_dir).files.select("file_no", "path").collect()
    ):
        with open_file(path) as file:
            assert file.read() == (content.encode() if file_no == -1 else b"")
    result_df = read_csv_files(spark, data_dir).select(
        "file_no", "record_no", "status", "id", "studio"
    )
    assert collect_sorted_rows(result_df) == [
        (-1, 1, "complete", "2", "\x00😀"),
        (-1, 2, "incomplete", None, None),
        (2, 0, "unreadable", None, None),
    ]
    assert read_csv_files(spark, folder_with()).isEmpty()
