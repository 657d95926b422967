"""Parquet table store with atomic multi-table commits.

A load writes new Parquet directories and then publishes one versioned manifest listing the parts
of every table. Readers use the latest manifest, so an interrupted load is never visible. Updates
are merge-on-read: they append parts with the new rows and deleted keys instead of rewriting the
table. Files are never deleted, so a reader's snapshot stays valid during concurrent writes.

Films, genres and studios are co-bucketed by film id, so they join without a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all
from filmlake.schemas import BASE_SOURCES, DERIVED_TABLES, Tables
from filmlake.sources.buckets import Buckets
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.files import Folder
from filmlake.sources.scratch import new_scratch_path

# A table is compacted into one part when it exceeds either limit, to bound the scans per read.
MAX_REMOVALS = 8
MAX_PARTS = 64


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table's files, chosen to enable data skipping.

    ``bucket_by`` applies only to full table writes. Updates are written unbucketed, since they
    would otherwise produce a small file per bucket.
    """

    bucket_by: str | None = None
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    as_folders: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def arrange(self, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Cluster and sort rows. Set ``dealt`` to skip the shuffle if they are already clustered."""
        if not self.cluster_by:
            return df
        # Unlike a repartition, rebalancing splits a skewed key across several files.
        clustered_df = df if dealt else df.hint("rebalance", *self.cluster_by)
        return clustered_df.sortWithinPartitions(*self.cluster_by, *self.sort_by)

    def write(self, df: DataFrame, path: str) -> None:
        partition_columns = list(self.cluster_by) if self.as_folders else None
        df.write.options(**self.options).parquet(path, partitionBy=partition_columns)


@dataclass(frozen=True)
class TablePart:
    """One Parquet directory of a table.

    Its rows act as equality deletes for earlier rows that match on the ``removes`` columns. If
    ``adds`` is true, its rows are also added to the table. Summed over a table's parts,
    ``headroom`` is the remaining capacity in bytes of the largest bucket, assuming the worst case
    that all later rows hash to that bucket.
    """

    path: str
    schema: str
    adds: bool
    removes: Sequence[str]
    bucket_by: str | None = None
    bucket_count: int = 0
    headroom: int = 0

    @property
    def buckets(self) -> Buckets | None:
        return Buckets(self.bucket_by, self.bucket_count) if self.bucket_by else None


FILM_LAYOUTS = dict.fromkeys(BASE_SOURCES, Layout(bucket_by="id"))


class TableStore:
    """Named tables stored under ``folder``, which defaults to the application's scratch space.

    A table inherits the bucket count of existing tables with the same bucket key. If there are
    none, as in a full reload, it uses ``buckets``, which defaults to the session's number of
    shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        layouts: Mapping[str, Layout] = FILM_LAYOUTS,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder or new_scratch_path(spark, "store"))
        self.layouts = layouts
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Parts are immutable, so their file listings can be cached.
        self.read_part = lru_cache(MAX_PARTS)(self._read_part)

    def _read_part(self, path: str, schema: str, buckets: Buckets | None) -> DataFrame:
        if buckets:
            return buckets.read(self.spark, self.folder.full_path(path), schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder.path}/{path}")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        return Snapshot(self)

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def begin(self, load_id: str | None = None) -> Transaction:
        """Begin a transaction. Pass the ``load_id`` of an interrupted load to resume it."""
        return Transaction(self, load_id)

    def replace(self, tables: Tables, dealt: bool = False) -> Snapshot:
        """Replace the given tables in a single transaction."""
        transaction = self.begin()
        transaction.reload(tables, dealt)
        transaction.commit()
        return transaction


class Snapshot:
    """A consistent view of the tables in a store."""

    def __init__(self, store: TableStore) -> None:
        self._store = store
        matches = (
            re.fullmatch(r"(\d{10})\.json", name)
            for name in store.folder.names("manifests")
        )
        self.version = max((int(match[1]) for match in matches if match), default=0)
        manifest = {"load_id": None, "tables": {}}
        if self.version:
            manifest = json.loads(store.folder.read_text(_manifest_name(self.version)))
        self.last_load_id: str | None = manifest["load_id"]
        #: Incremented by every reload that discards updates, signalling streams to start over.
        self.generation: int = manifest.get("generation", 0)
        self._parts = {
            name: [TablePart(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._parts

    def table(self, name: str, if_absent: str | StructType | None = None) -> DataFrame:
        """Read a table. A missing table reads as empty if ``if_absent`` provides its schema."""
        if name not in self:
            if if_absent is None:
                raise LookupError(f"no table {name!r} in {self._store.folder.path}")
            return empty_dataframe(self._store.spark, if_absent)
        parts = list(enumerate(self._parts[name]))
        buckets = self.buckets(name)
        data_dfs = [
            self._read(p, buckets).withColumn("_added", F.lit(n))
            for n, p in parts
            if p.adds
        ]
        base_df, *delta_dfs = data_dfs
        df = union_all(
            [base_df, buckets.align(union_all(delta_dfs))]
            if buckets and delta_dfs
            else data_dfs
        )
        # Deletes on the same key columns share one join. Drop a row if a later part deleted its key.
        for keys in dict.fromkeys(
            tuple(part.removes) for _, part in parts[1:] if part.removes
        ):
            deletes_df = union_all(
                self._read(part).select(*keys, F.lit(part_index).alias("_removed"))
                for part_index, part in parts[1:]
                if tuple(part.removes) == keys
            )
            latest_deletes_df = deletes_df.groupBy(*keys).agg(
                F.max("_removed").alias("_removed")
            )
            if buckets and keys == (buckets.key,):
                joined_df = df.join(latest_deletes_df, buckets.key, "left")
            else:
                joined_df = lookup_join(df, latest_deletes_df, keys, "left")
            df = joined_df.filter(F.col("_added") >= F.zeroifnull("_removed")).drop(
                "_removed"
            )
        return df.select(*data_dfs[0].columns[:-1])

    def buckets(self, *names: str) -> Buckets | None:
        """Return the bucket spec shared by the named tables, which lets them join without a shuffle.

        Returns ``None`` if they share none, if a key is too skewed for one task, or if the updates
        might contain such a key. Skewed tables are read unbucketed and should be joined with
        ``lookup_join``.
        """
        bucket_specs = {
            parts[0].buckets if sum(part.headroom for part in parts) >= 0 else None
            for parts in (self._parts[name] for name in names)
        }
        return bucket_specs.pop() if len(bucket_specs) == 1 else None

    def tables(self, *names: str) -> Tables:
        return {name: self.table(name) for name in names or self._parts}

    def sql(self, text: str) -> DataFrame:
        """Register each table as a temporary view under its name and run a SQL query."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self._store.spark.sql(text)

    def folders(self) -> set[str]:
        """Return the part directories in use. Others can be deleted once no reader or load needs them."""
        root = self._store.folder.path
        return {
            f"{root}/{part.path}" for parts in self._parts.values() for part in parts
        }

    def _read(self, part: TablePart, buckets: Buckets | None = None) -> DataFrame:
        return self._store.read_part(part.path, part.schema, buckets and part.buckets)


class Transaction(Snapshot):
    """Staged changes, visible only to this object until ``commit`` so they can be validated first."""

    def __init__(self, store: TableStore, load_id: str | None) -> None:
        super().__init__(store)
        self.load_id = load_id or uuid4().hex
        self.layouts = dict(store.layouts)
        self._writes: dict[str, int] = {}

    @property
    def is_committed(self) -> bool:
        """Whether this load wrote the latest manifest, e.g. if it crashed right after ``commit``."""
        return self.last_load_id == self.load_id

    def create(self, name: str, schema: str | StructType) -> None:
        """Create an empty table, dropping any existing table with the same name."""
        self.drop(name)
        self.append(name, empty_dataframe(self._store.spark, schema))

    def drop(self, *names: str) -> None:
        """Drop the named tables if they exist."""
        for name in names:
            self._parts.pop(name, None)

    def reload(self, tables: Tables, dealt: bool = False) -> None:
        """Fully reload the given tables, and drop the tables derived from their old data."""
        stale_tables = [
            derived for name in tables for derived in DERIVED_TABLES.get(name, ())
        ]
        if any(name in self for name in stale_tables):
            self.drop(*stale_tables)
            self.generation += 1
        self.drop(*tables)
        run_per_table(tables, partial(self.replace, dealt=dealt))

    def replace(self, name: str, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows.

        Set ``dealt`` if ``df`` was last shuffled by the bucket key, to avoid a redundant shuffle.
        """
        self.drop(name)
        bucket_key = self.layouts.get(name, Layout()).bucket_by
        if bucket_key is None:
            return self.append(name, df)
        base_parts = [
            part for parts in list(self._parts.values()) for part in parts[:1]
        ]
        matching_specs = [
            part.buckets for part in base_parts if part.bucket_by == bucket_key
        ]
        buckets = min(matching_specs or [Buckets(bucket_key, self._store.buckets)])
        return self._add_part(name, buckets.arrange(df, dealt), buckets=buckets)

    def append(self, name: str, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the written rows.

        Set ``arranged`` if the table's layout has already been applied to ``df``.
        """
        layout = self.layouts.get(name, Layout())
        return self._add_part(
            name, df if arranged else layout.arrange(df), layout=layout
        )

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert the rows of ``df``, replacing all existing rows with the same ``keys``."""
        return self._add_part(name, df, removes=keys)

    def delete(self, names: Sequence[str], keys: DataFrame) -> None:
        """Delete from each named table the rows that match a row of ``keys`` on all its columns."""
        if existing_tables := [name for name in names if name in self]:
            first_table, *other_tables = existing_tables
            self._add_part(first_table, keys, adds=False, removes=keys.columns)
            for name in other_tables:
                self._parts[name].append(self._parts[first_table][-1])

    def commit(self) -> None:
        """Publish all changes atomically. Fails if another load has committed since this one began."""
        if self.is_committed:
            return
        for name, parts in list(self._parts.items()):
            delete_part_count = sum(1 for part in parts if part.removes)
            if delete_part_count > MAX_REMOVALS or len(parts) > MAX_PARTS:
                self.replace(name, self.table(name))
        temp_path = f"_drafts/{uuid4().hex}.json"
        folder = self._store.folder
        manifest = {
            "load_id": self.load_id,
            "generation": self.generation,
            "tables": self._parts,
        }
        folder.write_text(temp_path, json.dumps(manifest, default=asdict, indent=1))
        folder.rename(temp_path, _manifest_name(self.version + 1))
        self.version, self.last_load_id = self.version + 1, self.load_id

    def _add_part(
        self,
        name: str,
        df: DataFrame,
        adds: bool = True,
        removes: Sequence[str] = (),
        layout: Layout = Layout(),
        buckets: Buckets | None = None,
    ) -> DataFrame:
        path = self._write_once(name, df, buckets or layout)
        folder = self._store.folder
        part = TablePart(path, df.schema.toDDL(), adds, removes, *(buckets or ()))
        if buckets:
            part = replace(part, headroom=buckets.headroom(folder.sizes(path)))
        elif adds and name in self and self.buckets(name):
            part = replace(part, headroom=-sum(folder.sizes(path).values()))
        self._parts.setdefault(name, []).append(part)
        return self._read(part, self.buckets(name))

    def _write_once(self, name: str, df: DataFrame, layout: Layout | Buckets) -> str:
        """Write a part idempotently, reusing it if an earlier attempt of this load completed it."""
        folder = self._store.folder
        sequence_no = self._writes[name] = self._writes.get(name, 0) + 1
        # The version ties a part to the snapshot it was computed from.
        prefix = f"{name}/v{self.version + 1}-{self.load_id}-{sequence_no}"
        attempt = 1
        if isinstance(layout, Buckets):
            prefix += f"-in{layout.count}"
        while folder.exists(path := f"{prefix}-{attempt}"):
            if folder.exists(f"{path}/_SUCCESS"):
                return path
            attempt += 1
        layout.write(df, folder.full_path(path))
        return path


def empty_dataframe(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_struct = F.lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return (
        spark.range(0)
        .filter(F.lit(False))
        .select(null_struct.alias("row"))
        .select("row.*")
    )


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
