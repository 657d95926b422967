"""Directories of binary shard files that are written in parallel and committed atomically.

Each task writes to a temporary file and renames it on completion. Writes are idempotent: a retry
produces the same bytes under the same name, so executor loss is safe. The directory is committed
by renaming its manifest into place, and readers open only the files listed in the manifest.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.sources.files import Folder

MANIFEST_NAME = "_manifest"
_BYTES_PER_TASK = 128 << 20


class ShardFolder:
    """A directory accessible to both Hadoop and Arrow. Safe to serialize to executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._uri = Folder(spark, path).uri()

    def require_uncommitted(self, spark: SparkSession) -> None:
        """Raise if the directory has committed output. An interrupted write may be retried."""
        if Folder(spark, self.path).exists(MANIFEST_NAME):
            raise FileExistsError(f"{self.path} already holds committed files")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a temporary file, which is renamed to ``name`` only on success."""
        fs, root = FileSystem.from_uri(self._uri)
        fs.create_dir(root)
        temp_path = f"{root}/_{name}.{uuid4().hex}.tmp"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access."""
        fs, root = FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{root}/{name}")

    def commit(self, manifest_df: DataFrame) -> DataFrame:
        """Evaluate ``manifest_df``, which writes the files, then publish and return the manifest."""
        spark = manifest_df.sparkSession
        staging_dir = f"{MANIFEST_NAME}.{uuid4().hex}.tmp"
        manifest_df.write.parquet(f"{self.path}/{staging_dir}/files")
        Folder(spark, self.path).rename(staging_dir, MANIFEST_NAME)
        return self.manifest(spark)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return one row per committed file, with at least its ``name`` and size in ``bytes``."""
        if not Folder(spark, self.path).exists(MANIFEST_NAME):
            raise FileNotFoundError(f"{self.path} holds no committed files")
        return spark.read.parquet(f"{self.path}/{MANIFEST_NAME}/files")

    def reading_tasks(self, spark: SparkSession) -> DataFrame:
        """Return the manifest, repartitioned for parallel reads based on the total file size."""
        manifest_df = self.manifest(spark)
        num_files, total_bytes = manifest_df.agg(
            F.count("*"), F.zeroifnull(F.sum("bytes"))
        ).first()
        num_tasks = max(
            2 * spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        return manifest_df.repartitionByRange(max(1, min(num_files, num_tasks)), "name")
