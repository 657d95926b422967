"""List, write and open files inside Spark tasks, on storage accessible to Arrow.

Spark's built-in readers skip empty files and cannot read byte ranges. This module represents a
file as a row with its ``path`` (a fully qualified URI) and its ``size``. A path with a trailing
slash denotes a directory of chunks, which form one file when concatenated in name order.
"""

from __future__ import annotations

import re
import shutil
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import lru_cache
from itertools import accumulate
from urllib.parse import quote, unquote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.sources.files import Folder

COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"
#: File name prefixes that mark hidden or metadata files, which contain no data.
HIDDEN_PREFIXES = ("_", ".")
# Hadoop's S3 URI schemes, which must be rewritten to plain s3 for Arrow.
_S3_SCHEME_PATTERN = r"^s3[an]:"


@lru_cache(64)
def _resolve_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(re.sub(_S3_SCHEME_PATTERN, "s3:", uri), safe="%/:@[]")
    )


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    parent, name = path.rstrip("/").rsplit("/", 1)
    fs, root = _resolve_folder(f"{parent}/")
    return fs, f"{root.rstrip('/')}/{unquote(name)}"


def _list_visible_files(fs: FileSystem, directory: str) -> list[FileInfo]:
    entries = sorted(
        fs.get_file_info(FileSelector(directory)), key=lambda entry: entry.base_name
    )
    return [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith(HIDDEN_PREFIXES)
    ]


def is_accessible(path: str) -> bool:
    """Return whether Arrow supports the file system, has access to it, and the path exists."""
    try:
        fs, fs_path = _resolve_path(path)
        return fs.get_file_info(fs_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


class ChunkedFile:
    """A directory of chunks exposed as a single random-access file."""

    def __init__(self, path: str) -> None:
        self._files, directory = _resolve_path(path)
        self._pieces = _list_visible_files(self._files, directory)
        self._starts = list(
            accumulate((chunk.size for chunk in self._pieces), initial=0)
        )

    def size(self) -> int:
        return self._starts[-1]

    def read_at(self, nbytes: int, offset: int) -> bytes:
        read_end = min(offset + nbytes, self.size())
        buffers = []
        while offset < read_end:
            chunk_index = bisect_right(self._starts, offset) - 1
            chunk_start, chunk_end = self._starts[chunk_index : chunk_index + 2]
            with self._files.open_input_file(self._pieces[chunk_index].path) as chunk:
                buffers.append(
                    chunk.read_at(
                        min(read_end, chunk_end) - offset, offset - chunk_start
                    )
                )
            offset = chunk_end
        return b"".join(buffers)


@lru_cache(16)
def _get_chunked_file(path: str) -> ChunkedFile:
    """Return a cached ``ChunkedFile``. Chunks are immutable, so each worker lists them only once."""
    return ChunkedFile(path)


def open_file(path: str) -> AbstractContextManager[pa.NativeFile | ChunkedFile]:
    """Open a file for random access."""
    if path.endswith("/"):
        return nullcontext(_get_chunked_file(path))
    fs, fs_path = _resolve_path(path)
    return fs.open_input_file(fs_path)


@contextmanager
def writing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it, so that task retries never leave a partial file."""
    fs, fs_path = _resolve_path(path)
    parent = fs_path.rsplit("/", 1)[0]
    fs.create_dir(parent)
    temp_path = f"{parent}/_{uuid4().hex}.tmp"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _copy_to(path: str, input_stream: pa.NativeFile) -> int:
    with writing(path) as output_stream:
        shutil.copyfileobj(input_stream, output_stream)
        return output_stream.tell()


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with columns appended, replacing any with the same name."""
    new_fields = StructType.fromDDL(columns_ddl)
    return StructType([*df.drop(*new_fields.names).schema, *new_fields])


def extend_batch(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the batch with columns appended or replaced, in the same order as ``extend_schema``."""
    retained_columns = {
        name: batch[name] for name in batch.column_names if name not in columns
    }
    return pa.record_batch(retained_columns | columns)


def list_files(paths_df: DataFrame) -> DataFrame:
    """Expand each file or directory ``path`` to one row per file, with ``file_no`` in name order.

    Directory listings skip subdirectories and names that start with ``_`` or ``.``.
    """

    def expand_paths(batches):
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                fs, fs_path = _resolve_path(path)
                file_infos = {path: fs.get_file_info(fs_path)}
                if not file_infos[path].is_file:
                    file_infos = {
                        f"{path.rstrip('/')}/{quote(entry.base_name)}": entry
                        for entry in _list_visible_files(fs, fs_path)
                    }
                if file_infos:
                    yield extend_batch(
                        batch.take([row_index] * len(file_infos)),
                        file_no=list(range(len(file_infos))),
                        path=list(file_infos),
                        size=[entry.size for entry in file_infos.values()],
                    )

    return paths_df.mapInArrow(
        expand_paths, extend_schema(paths_df, "file_no long, path string, size long")
    )


def write_files(
    contents_df: DataFrame, output_dir: str, file_name: Column
) -> DataFrame:
    """Write each row's ``content`` to a file, and replace that column with ``path`` and ``size``.

    Text is written as UTF-8. Each ``file_name`` must be unique and URL-encoded, and may include
    subdirectories. The write is lazy: it runs when the result is evaluated.
    """
    root_uri = Folder(contents_df.sparkSession, output_dir).uri().rstrip("/")

    def write_batches(batches):
        for batch in batches:
            files = zip(batch["path"].to_pylist(), batch["content"])
            sizes = [
                _copy_to(path, pa.BufferReader(content.as_buffer()))
                for path, content in files
            ]
            yield extend_batch(
                batch.drop_columns("content"), size=pa.array(sizes, pa.int64())
            )

    with_path_df = contents_df.withColumn(
        "path", F.concat(F.lit(f"{root_uri}/"), file_name)
    )
    return with_path_df.mapInArrow(
        write_batches, extend_schema(with_path_df.drop("content"), "size long")
    )


def is_compressed() -> Column:
    """Return whether ``path`` has a gzip, bzip2 or Zstandard extension."""
    return F.col("path").rlike(COMPRESSED_SUFFIX_PATTERN)


def decompress_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Stream-decompress each compressed file to ``output_dir``, updating its ``path`` and ``size``."""
    root_uri = Folder(files_df.sparkSession, output_dir).uri().rstrip("/")

    def decompress(batches):
        for batch in batches:
            for row_index, path in enumerate(batch["path"].to_pylist()):
                fs, fs_path = _resolve_path(path)
                output_path = f"{root_uri}/{uuid4().hex}"
                with fs.open_input_stream(fs_path) as stream:
                    size = _copy_to(output_path, stream)
                yield extend_batch(
                    batch.slice(row_index, 1), path=[output_path], size=[size]
                )

    compressed_df = files_df.filter(is_compressed())
    decompressed_df = compressed_df.mapInArrow(
        decompress, extend_schema(files_df, "path string, size long")
    )
    return files_df.filter(~is_compressed()).unionByName(decompressed_df)
