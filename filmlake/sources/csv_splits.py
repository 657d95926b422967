"""Read CSV files of any size in splits, with support for line breaks inside quoted fields.

A split alone does not show whether it starts inside a quoted field, so files are read twice:

1. Each split is summarized for both possible start states: how many records start in it, and
   whether it ends inside a quoted field.
2. A prefix scan over the summaries resolves each split's actual start state and first record
   number, and detects files with an unclosed quote.
3. Each split is read again to extract its records.

Only the summaries are shuffled, one small row per split. A task holds one split in memory at a
time, plus the remainder of its last record. The result is independent of the split size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.sources.csv_lines import LineChunk, read_records
from filmlake.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)
from filmlake.sources.task_files import (
    decompress_files,
    extend_schema,
    is_compressed,
    open_file,
    extend_batch,
)

SPLIT_BYTES = 16 << 20
_TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 1 << 18
_RECORDS_PER_BLOCK = 1024
# Both arrays are indexed by start state: 0 for outside a quoted field, 1 for inside.
_SPLIT_SUMMARY_SCHEMA = (
    "counts array<long>, ends_inside array<boolean>, first_at long, is_utf8 boolean"
)


def read_blocks(
    files_df: DataFrame, group_cols: Sequence[str], split_bytes: int | None = None
) -> DataFrame:
    """Read the files listed as ``file_no, path, size`` into blocks of consecutive ``records``.

    Each block has its file's columns, the file's ``header`` and the ``record_no`` of its first
    record, where the header is record 0. ``earlier_records`` is the number of non-header records in
    preceding files with the same ``group_cols`` values.

    An unreadable file yields a single empty record with ``file_fault`` set to ``not_utf8``,
    ``unclosed_quote`` or ``no_header``.
    """
    split_bytes = split_bytes or SPLIT_BYTES
    files_df, num_files, total_bytes = _decompress_files(files_df)
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        parallelism, (total_bytes + num_files * _OPEN_COST_BYTES) // _TASK_BYTES
    )
    num_tasks = max(1, min(num_tasks, num_files + total_bytes // split_bytes))

    split_starts = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits_df = files_df.withColumn("start", F.explode(split_starts)).withColumn(
        "stop", F.col("start") + split_bytes
    )
    read_plan_df = materialize(
        _plan_split_reads(
            _summarize_splits(splits_df.repartition(num_tasks)), group_cols
        )
    )
    return _read(read_plan_df.repartition(num_tasks)).select(
        *files_df.columns,
        "file_fault",
        "earlier_records",
        "header",
        "record_no",
        "records",
    )


def _decompress_files(files_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Decompress files as needed and return the materialized listing, file count and total bytes."""
    files_df, metrics = materialize_and_measure(
        files_df,
        files=F.count("*"),
        size=F.zeroifnull(F.sum("size")),
        compressed=F.count_if(is_compressed()),
    )
    if metrics["compressed"]:
        scratch_dir = new_scratch_path(files_df.sparkSession, "plain")
        return _decompress_files(
            decompress_files(files_df.repartition(metrics["compressed"]), scratch_dir)
        )
    return files_df, metrics["files"], metrics["size"]


def _summarize_splits(splits_df: DataFrame) -> DataFrame:
    def summarize_batches(batches):
        for batch in batches:
            summary = {"counts": [], "ends_inside": [], "first_at": [], "is_utf8": []}
            for split in batch.select(["path", "start", "stop"]).to_pylist():
                with open_file(split["path"]) as file:
                    chunk = LineChunk(file, split["start"], split["stop"])
                offsets_by_state = [chunk.records(inside) for inside in (False, True)]
                summary["counts"].append(
                    [len(offsets.starts) for offsets in offsets_by_state]
                )
                summary["ends_inside"].append(
                    [offsets.ends_inside for offsets in offsets_by_state]
                )
                summary["first_at"].append(
                    chunk.offset + int(offsets_by_state[0].starts[:1].sum())
                )
                summary["is_utf8"].append(chunk.is_utf8())
            yield extend_batch(batch, **summary)

    return splits_df.mapInArrow(
        summarize_batches, extend_schema(splits_df, _SPLIT_SUMMARY_SCHEMA)
    )


def _plan_split_reads(summaries_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the splits to read: those with records, plus the first split of each unreadable file."""
    file_window = Window.partitionBy(*group_cols, "file_no")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    opens = F.col("ends_inside")[0]
    stays_open = F.col("ends_inside")[1]
    # A split preserves the quote state, toggles it, or resets it to a fixed value. Its start state
    # is therefore the parity of the preceding opening splits, counted from the last reset inclusive.
    openers_at_reset = F.last(
        F.when(opens == stays_open, F.col("openers")), ignorenulls=True
    )
    start_state = (
        F.col("openers") - F.zeroifnull(openers_at_reset.over(preceding_window))
    ) % 2

    record_count = F.col("count")
    is_first_split = F.col("start") == 0
    file_fault = (
        F.when(~F.bool_and("is_utf8").over(file_window), "not_utf8")
        .when(
            F.max_by(F.get("ends_inside", "inside"), "start").over(file_window),
            "unclosed_quote",
        )
        .when(F.sum(record_count).over(file_window) == 0, "no_header")
    )
    file_record_count = F.when(F.isnull("file_fault"), F.col("total") - 1).otherwise(0)
    running_total = F.sum(F.when(is_first_split, file_record_count)).over(
        Window.partitionBy(*group_cols).orderBy("file_no")
    )
    return (
        summaries_df.withColumn("openers", F.count_if(opens).over(preceding_window))
        .withColumn("inside", start_state.cast("int"))
        .withColumn("count", F.get("counts", "inside"))
        .withColumns(
            {
                "record_no": F.zeroifnull(F.sum(record_count).over(preceding_window)),
                "header_at": F.min(F.when(record_count > 0, F.col("first_at"))).over(
                    file_window
                ),
                "total": F.sum(record_count).over(file_window),
                "file_fault": file_fault,
            }
        )
        .withColumn("earlier_records", running_total - file_record_count)
        .filter(
            F.when(F.isnull("file_fault"), record_count > 0).otherwise(is_first_split)
        )
        .drop(
            "counts", "ends_inside", "first_at", "is_utf8", "openers", "count", "total"
        )
    )


def _read(read_plan_df: DataFrame) -> DataFrame:
    def read_batches(batches):
        for batch in batches:
            for row_index, split in enumerate(batch.to_pylist()):
                header = records = pa.array([""])
                if split["file_fault"] is None:
                    with open_file(split["path"]) as file:
                        header_offset, inside = split["header_at"], bool(
                            split["inside"]
                        )
                        # A header right after a BOM is on the first line, so read from offset 0.
                        header = read_records(
                            file,
                            header_offset if header_offset > 3 else 0,
                            header_offset + 1,
                            inside=False,
                        )
                        records = read_records(
                            file, split["start"], split["stop"], inside
                        )
                block_starts = np.arange(0, len(records), _RECORDS_PER_BLOCK)
                yield extend_batch(
                    batch.take([row_index] * len(block_starts)),
                    header=header.take([0] * len(block_starts)),
                    record_no=split["record_no"] + block_starts,
                    records=pa.ListArray.from_arrays(
                        [*block_starts, len(records)], records
                    ),
                )

    block_schema = "header string, record_no long, records array<string>"
    return read_plan_df.mapInArrow(
        read_batches, extend_schema(read_plan_df, block_schema)
    )
