"""Tests for WARC round trips, deterministic output and atomic commits, using synthetic pages."""

import gzip
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from filmlake.llm.jobs import archive_pages
from filmlake.llm.shards import ShardFolder
from filmlake.llm.warc import UNKNOWN_DATE, read_warc, write_warc
from filmlake.llm.warc_records import members, build_page_record, parse_page
from filmlake.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_text,
    run_reference_sql,
    add_dirty_data,
)
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"
URLS = [
    "http://a.example/x?y=1%20",
    None,
    "",
    "http://b.example/é \r\nWARC-Type: revisit",
]
BODIES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    *["é" * 500, "e" * 999] * 3,
    random_text(0, 9000),
]
BODIES += [random_text(n, 150) for n in range(60)]
PAGES = [(3 * n - 9, URLS[n % 4], html) for n, html in enumerate(BODIES)]


def test_files_are_sorted_rolled_by_size_and_independent_of_partitioning(
    spark, tmp_path
):
    pages_df = create_df(spark, PAGES, SCHEMA)
    options = {"file_bytes": 6000, "min_shards": 3}
    manifest = collect_sorted_rows(write_warc(pages_df, str(tmp_path / "a"), **options))
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        repartitioned_df = add_dirty_data(
            create_df(spark, PAGES[::-1], SCHEMA), "shard", "payload"
        ).repartition(5)
        assert (
            collect_sorted_rows(
                write_warc(repartitioned_df, str(tmp_path / "b"), **options)
            )
            == manifest
        )

    assert len(manifest) > 10
    for name, record_count, _, _, size, checksum in manifest:
        content = (tmp_path / "b" / name).read_bytes()
        assert (len(content), sha256(content).hexdigest()) == (size, checksum)
        assert size <= 6000 or record_count == 1
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )

    records = read_warc(spark, str(tmp_path / "a")).collect()
    records.sort(key=lambda record: (record.file, record.offset))
    assert [record.url for record in records[:3]] == [
        URLS[0],
        "urn:page:-6",
        "urn:page:-3",
    ]
    assert records[3].url == "http://b.example/%C3%A9%20%0D%0AWARC-Type:%20revisit"
    payloads = {record.record_id: record.payload for record in records}
    for record, (page_id, _, html) in zip(records, PAGES, strict=True):
        payload = payloads[record.refers_to_record or record.record_id]
        assert (record.page_id, payload) == (page_id, (html or "").encode())
        assert record.payload_digest == sha1(payload).hexdigest()


def test_interrupted_write_is_not_committed_and_empty_input_writes_no_files(
    spark, tmp_path
):
    with pytest.raises(OSError), ShardFolder(spark, str(tmp_path)).create(
        "a.warc.gz"
    ) as stream:
        stream.write(b"half")
        raise OSError("the executor is lost")
    assert not (tmp_path / "a.warc.gz").exists()
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    assert write_warc(create_df(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()


def test_detects_corrupt_and_truncated_records():
    page = {"page_id": 1, "url": None, "payload": b"hello", "refers_to": None}
    record = build_page_record(page, UNKNOWN_DATE)
    # Deliberately corrupt the record.
    with pytest.raises(ValueError, match="digests"):
        parse_page(gzip.decompress(record).replace(b"hello", b"jello"))
    with pytest.raises(ValueError, match="cut off"):
        list(members(pa.BufferReader(record + record[:-3])))


def test_archive_pages_matches_reference_sql_and_pairwise_comparison(spark, tmp_path):
    create_df(spark, PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_reference_sql(str(tmp_path), "archive_pages")
    assert expected["record_type"].to_pylist().count("revisit") == 2
    archived_df = archive_pages(spark, str(tmp_path))
    assert_same_rows(archived_df, expected)
    for (page_id, _, html), (*_, record_type, refers_to) in zip(
        PAGES, collect_sorted_rows(archived_df), strict=True
    ):
        canonical_id = max(
            other_id for other_id, _, other_html in PAGES if other_html == html
        )
        is_revisit = len((html or "").encode()) >= 1000 and canonical_id != page_id
        assert (record_type, refers_to) == (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
