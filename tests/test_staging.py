"""Test staging of CSV files from storage that only Spark can read. All CSV data is synthetic."""

import gzip
import random
from uuid import uuid4

import pytest

from filmlake.documents import load_documents_lenient
from filmlake.session import settings
from filmlake.sources.delivered_files import list_source_files, read_source_records
from filmlake.sources.files import Folder
from filmlake.sources.staging import stage_files
from filmlake.sources.task_files import is_accessible, open_file
from tests.support import collect_sorted_rows

UTF8_BOM = "\ufeff".encode()


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a Hadoop ViewFS URI for ``tmp_path``, which Arrow cannot resolve."""
    mount_table = f"t{uuid4().hex}"
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/data"


def test_stages_only_files_inaccessible_to_arrow(spark, tmp_path, mounted):
    (tmp_path / "a.csv").write_text("id,studio")
    assert is_accessible(tmp_path.as_uri()) and not is_accessible(mounted)
    assert (
        str(tmp_path)
        in list_source_files(spark, {"studios": str(tmp_path)}).first().path
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 10_000])
def test_staged_files_are_byte_identical_at_any_split_size(
    spark, tmp_path, mounted, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = [b",", b",", b'"', b"\n", b"\r\n", b"\r", b"a", b"\xff", b"\x00", UTF8_BOM]
    contents = [
        b"",
        b",",
        b",,",
        b"a",
        b"a,",
        UTF8_BOM,
        UTF8_BOM + b",",
        UTF8_BOM + UTF8_BOM + b"a,",
    ]
    contents += [b"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(20)]
    for i, content in enumerate(contents):
        (tmp_path / f"{i:02d}.csv").write_bytes(content)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, split_conf):
        staged_files = collect_sorted_rows(stage_files(spark, mounted))
    for content, (_, path, size) in zip(contents, staged_files, strict=True):
        with open_file(path) as file:
            assert size == file.size() == len(content)
            assert (file.read_at(size, 0), file.read_at(5, 2)) == (
                content,
                content[2:7],
            )


def test_staging_splits_file_across_tasks_even_without_line_feeds(
    spark, tmp_path, mounted
):
    (tmp_path / "a.csv").write_bytes(b"id,studio\r" + b'1,"A\rB"\r' * 50_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        files_df = list_source_files(spark, {"studios": f"{mounted}/a.csv"})
    assert max(Folder(spark, files_df.first().path).files().values()) < 50_020
    studio_counts_df = (
        read_source_records(files_df, split_bytes=30_000).groupBy("studio").count()
    )
    assert collect_sorted_rows(studio_counts_df) == [(None, 1), ("A\rB", 50_000)]


def test_staged_read_matches_direct_read_for_special_names_gzip_and_malformed_files(
    spark, tmp_path, mounted
):
    (tmp_path / "50% é [1]" / "day=1").mkdir(parents=True)
    contents = {
        "a b%20?.csv": b"id,studio\n1,A\n2,B,",
        "a+{b}*.csv": UTF8_BOM + b'id,studio\r\n5,"E,\r\nF"',
        "b.csv": b"",
        "c d.csv.gz": gzip.compress(b"studio,id\rC,3\rD,"),
        "d.csv": "id,studio\n9,é".encode("latin-1"),
        "day=1/b.csv": b"id,studio\n9,X",
        "é.csv": b"id,studio\n4,D",
        "_SUCCESS": b"",
    }
    for name, content in contents.items():
        (tmp_path / "50% é [1]" / name).write_bytes(content)
    direct_rows, staged_rows = (
        collect_sorted_rows(
            read_source_records(
                list_source_files(spark, {"studios": f"{root}/50% é [1]"}), 4
            )
        )
        for root in (tmp_path, mounted)
    )
    assert staged_rows == direct_rows and len(staged_rows) == 12


def test_staging_empty_directory_returns_no_files(spark, mounted):
    assert stage_files(spark, mounted).isEmpty()


def test_staging_raises_if_file_changes_after_listing(
    spark, tmp_path, mounted, monkeypatch
):
    (tmp_path / "a.csv").write_text("id,studio")
    stale_listing = Folder(spark, mounted).files()
    (tmp_path / "a.csv").write_text("id,studio\n1,A")
    monkeypatch.setattr(Folder, "files", lambda _: stale_listing)
    with pytest.raises(Exception, match="a.csv has changed"):
        stage_files(spark, mounted)
