"""Stage CSV files from storage that only Spark can read to a location tasks can open directly.

Spark has no byte-range reader, but its text reader can split a file on any delimiter. Splitting on
commas keeps values short regardless of line endings. Each task writes the values of its split back
as one chunk, so no text is shuffled and no task holds a whole file. The text reader drops only a
byte order mark (BOM) and a trailing comma, and both can be inferred from the file size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.files import Folder
from filmlake.sources.scratch import materialize, new_scratch_path
from filmlake.sources.task_files import (
    COMPRESSED_SUFFIX_PATTERN,
    HIDDEN_PREFIXES,
    write_files,
    writing,
)

_MARK, _MARK_BYTES = "\ufeff", 3


def stage_files(spark: SparkSession, path: str) -> DataFrame:
    """Copy the files that ``list_files`` would list to scratch space, byte for byte.

    Returns ``file_no, path, size`` for each copy. Compressed files are not splittable, so each must
    fit in a single task.
    """
    sizes = Folder(spark, path).files()
    names = {uri: uri.rsplit("/", 1)[1] for uri in sorted(sizes, key=unquote)}
    visible_uris = [
        uri for uri, name in names.items() if not name.startswith(HIDDEN_PREFIXES)
    ]
    compressed_uris = {
        uri
        for uri in visible_uris
        if sizes[uri] and re.search(COMPRESSED_SUFFIX_PATTERN, uri)
    }
    files_df = spark.createDataFrame(
        [
            (file_no, names[uri], sizes[uri], uri in compressed_uris)
            for file_no, uri in enumerate(visible_uris)
        ],
        "file_no long, name string, size long, packed boolean",
    )
    staging_dir = new_scratch_path(spark, "staged")
    staged_df = _copy_in_chunks(
        files_df.filter("NOT packed"), set(visible_uris) - compressed_uris, staging_dir
    )
    if compressed_uris:
        binary_df = spark.read.load(_escape_globs(compressed_uris), "binaryFile")
        contents_df = binary_df.select(
            F.col("_metadata.file_name").alias("name"), "content"
        )
        written_df = write_files(contents_df, staging_dir, F.col("name")).join(
            files_df.drop("size"), "name"
        )
        staged_df = staged_df.union(written_df.select(staged_df.columns))
    return materialize(staged_df)


def _escape_globs(uris: Iterable[str]) -> list[str]:
    """Decode URIs and escape glob characters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]


def _copy_in_chunks(
    files_df: DataFrame, uris: Iterable[str], staging_dir: str
) -> DataFrame:
    """Copy each file to a directory with one chunk per split.

    An extra chunk at each end restores any BOM or trailing comma that the text reader dropped.
    """
    spark = files_df.sparkSession
    values_df = spark.read.text(_escape_globs(uris), lineSep=",").select(
        F.xxhash64("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary"),
    )
    chunks_df = _write_splits(values_df, Folder(spark, staging_dir).uri())
    copied_bytes_df = chunks_df.groupBy("file").agg(F.sum("copied").alias("copied"))

    missing_bytes = F.col("size") - F.zeroifnull("copied")
    file_changed_error = F.raise_error(
        F.concat("name", F.lit(" has changed while it was being read"))
    )
    bom = F.when(missing_bytes.isin(0, 1), "").when(
        (missing_bytes - _MARK_BYTES).isin(0, 1), _MARK
    )
    end_chunks = {
        "0": bom.otherwise(file_changed_error),
        "2": F.when(missing_bytes % _MARK_BYTES == 1, ",").otherwise(""),
    }
    files_df = files_df.withColumn("file", F.xxhash64("name")).join(
        copied_bytes_df, "file", "left"
    )
    for chunk_name, content in end_chunks.items():
        contents_df = files_df.withColumns({"content": content, "whole": F.col("size")})
        written_df = write_files(
            contents_df, staging_dir, F.format_string(f"%d/{chunk_name}", "file")
        )
        files_df = written_df.withColumn("size", F.col("whole"))
    return files_df.select(
        "file_no", F.regexp_replace("path", "[^/]+$", "").alias("path"), "size"
    )


def _write_splits(values_df: DataFrame, root_uri: str) -> DataFrame:
    """Write one chunk per split, and return its ``file`` hash and the number of bytes ``copied``."""

    def write_chunks(batches):
        for (file_hash, start), segments in groupby(_runs(batches), itemgetter(0)):
            with writing(f"{root_uri}/{file_hash}/1-{start:020d}") as stream:
                for index, (_, segment) in enumerate(segments):
                    stream.write(b"," if start or index else b"")
                    stream.write(segment.as_buffer())
                bytes_copied = stream.tell()
            yield pa.record_batch({"file": [file_hash], "copied": [bytes_copied]})

    return values_df.mapInArrow(write_chunks, "file long, copied long")


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], pa.Scalar]]:
    """Yield the ``[file, start]`` key and the comma-joined values of each split in each batch."""
    for batch in batches:
        split_keys = np.column_stack([batch["file"], batch["start"]])
        offsets = np.flatnonzero(
            np.append(True, (split_keys[1:] != split_keys[:-1]).any(axis=1))
        )
        values = pa.ListArray.from_arrays(
            [*offsets, len(split_keys)], batch["value"].cast(pa.binary())
        )
        yield from zip(split_keys[offsets].tolist(), pc.binary_join(values, b","))
