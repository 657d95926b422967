"""Write web pages to WARC files deterministically and in parallel, and read them back.

Pages are range-partitioned by id into shards of equal byte size. Shard boundaries come from exact
running totals rather than sampling, and all record ids, dates and digests derive from the input.
The same pages therefore produce byte-identical files regardless of input partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.arrays import split_batches
from filmlake.llm.corpus import (
    ensure_unique_ids,
    or_empty,
    find_range_index,
    materialize_with_metrics,
)
from filmlake.llm.shards import ShardFolder
from filmlake.llm.warc_records import (
    build_warcinfo_record,
    members,
    build_page_record,
    parse_page,
)
from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import (
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)

UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_MANIFEST_SCHEMA = "name string, records long, first_page_id long, last_page_id long, bytes long, sha256 string"
_RECORD_SCHEMA = """page_id long, url string, record_type string, record_id string,
    refers_to_record string, payload_bytes long, payload_digest string, payload binary,
    file string, offset long"""
# Upper bound on the size of a warcinfo record, and the approximate header size of other records.
_HEADER_BYTES = 512
_BATCH_BYTES = 4 << 20


def write_warc(
    pages_df: DataFrame,
    path: str,
    file_bytes: int = 1_000_000_000,
    min_shards: int = 32,
    min_revisit_bytes: int = 1000,
    date: str = UNKNOWN_DATE,
) -> DataFrame:
    """Write one WARC record per ``page_id, url, html`` row and return the file manifest.

    Files roll over before their compressed size exceeds ``file_bytes``; an oversized record gets
    its own file. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the largest id is written as the response and the others as revisit records.

    Null html becomes an empty payload, and a null or empty url becomes ``urn:page:<id>``. Rows are
    deduplicated by ``page_id``, null ids are dropped, and other columns are ignored. Empty input
    produces an empty manifest. An interrupted write can be retried with the same arguments.
    """
    spark = pages_df.sparkSession
    folder = ShardFolder(spark, path)
    folder.require_uncommitted(spark)
    payload = or_empty("html").cast("binary").alias("payload")
    pages_df = ensure_unique_ids(pages_df, "page_id", "html", "url").select(
        "page_id", "url", payload
    )
    summary_cols = {
        "size": F.length("payload").cast("long"),
        "content": F.sha2("payload", 256),
    }
    summary_df, metrics = materialize_with_metrics(
        pages_df.withColumns(summary_cols).drop("payload"),
        bytes=F.zeroifnull(F.sum(F.col("size") + _HEADER_BYTES)),
    )
    # Size the shards so that each compresses to a few files.
    num_shards = max(min_shards, metrics["bytes"] // (8 * file_bytes))
    boundaries = _compute_shard_boundaries(
        summary_df, metrics["bytes"] // num_shards + 1
    )

    # Union and aggregate the revisits instead of joining, so each payload is shuffled only once.
    combined_df = pages_df.unionByName(
        _find_revisits(summary_df, min_revisit_bytes), allowMissingColumns=True
    )
    records_df = (
        combined_df.withColumn("shard", find_range_index(spark, "page_id", boundaries))
        .repartitionById(max(1, len(boundaries)), "shard")
        .groupBy("shard", "page_id")
        .agg(*[F.max(name).alias(name) for name in combined_df.drop("page_id").columns])
        .sortWithinPartitions("shard", "page_id")
    )

    def write_partition(batches):
        pages = (
            page
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        for file_name, records in groupby(
            _assign_records_to_files(pages, file_bytes, date), itemgetter(0)
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(folder, file_name, records, date)]
            )

    return folder.commit(records_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses and revisits committed by ``write_warc``, with ``file`` and ``offset``.

    A revisit has a null ``payload`` and references its response in ``refers_to_record``. The read
    fails on a truncated record or a digest mismatch.
    """
    folder = ShardFolder(spark, path)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for file_name in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            with folder.open(file_name) as stream:
                for offset, record in members(stream):
                    if page := parse_page(record):
                        rows.append(page | {"file": file_name, "offset": offset})
                        buffered_bytes += len(record)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return folder.reading_tasks(spark).mapInArrow(read_partition, _RECORD_SCHEMA)


def _compute_shard_boundaries(summary_df: DataFrame, shard_bytes: int) -> np.ndarray:
    """Return the largest page id in each shard, collecting one value per shard to the driver."""
    sliced_df = slice_by_range(summary_df.select("page_id", "size"), [], ["page_id"])
    offsets_df = apply_sliced_windows(
        sliced_df, [], ["page_id"], before=sum_preceding(F.col("size") + _HEADER_BYTES)
    )
    by_shard = offsets_df.groupBy(F.floor(F.col("before") / shard_bytes))
    return np.sort(
        by_shard.agg(F.max("page_id").alias("last")).toArrow()["last"].to_numpy()
    )


def _find_revisits(summary_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    eligible_df = summary_df.where(F.col("size") >= min_revisit_bytes)
    responses_df = eligible_df.groupBy("content").agg(
        F.max("page_id").alias("refers_to"),
        F.max_by("url", "page_id").alias("refers_to_url"),
        (F.count("*") > 1).alias("repeated"),
    )
    return (
        lookup_join(eligible_df, responses_df.where("repeated"), "content")
        .where(F.col("page_id") != F.col("refers_to"))
        .select("page_id", "refers_to", "refers_to_url")
    )


def _assign_records_to_files(
    pages: Iterable[dict], file_bytes: int, date: str
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the file name, page id and compressed record for each page."""
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        file_index = file_size = 0
        for page in shard_pages:
            record = build_page_record(page, date)
            if file_size and _HEADER_BYTES + file_size + len(record) > file_bytes:
                file_index, file_size = file_index + 1, 0
            file_size += len(record)
            yield f"pages-{shard:06d}-{file_index:04d}.warc.gz", page["page_id"], record


def _write_file(
    folder: ShardFolder, file_name: str, records: Iterable[tuple], date: str
) -> dict:
    warcinfo = build_warcinfo_record(file_name, date)
    page_ids = []
    checksum = sha256(warcinfo)
    with folder.create(file_name) as stream:
        stream.write(warcinfo)
        for _, page_id, record in records:
            stream.write(record)
            checksum.update(record)
            page_ids.append(page_id)
        file_size = stream.tell()
    return {
        "name": file_name,
        "records": len(page_ids),
        "first_page_id": page_ids[0],
        "last_page_id": page_ids[-1],
        "bytes": file_size,
        "sha256": checksum.hexdigest(),
    }
