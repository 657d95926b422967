"""Storage for the collection of nested film documents.

Lookups rely on the file layout instead of indexes. Documents are clustered by year and sorted by
category, source flags and id to enable data skipping with Parquet statistics; ids and match keys
also have Bloom filters. Filters on array elements cannot be pushed down, so studios are indexed in
a separate table that is updated in the same transaction as the documents.

Checking statistics still requires opening every file, so a collection can optionally be partitioned
by year, with a ``locator`` table that maps keys to partitions. Lookups join against the partitions
returned by the locator, and dynamic partition pruning skips the rest. Writes also minimize scans:
an update reads only the partitions it deletes from, and an append reads none, because the highest
id is stored in its own table.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import has_source
from filmlake.operators.joins import lookup_join
from filmlake.schemas import DOCUMENT_TYPES
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.locator import (
    INDEXED_FIELDS,
    YEAR_FOLDER,
    find_partitions_with_all,
    find_partitions_with_any,
    build_locator_entries,
    year_folder,
)
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Layout, Transaction, Snapshot, TableStore

log = logging.getLogger(__name__)

FILMS = "films"
STUDIO_FILMS = "studio_films"
LOCATOR = "locator"
LAST_ID = "last_doc_id"

_LOOKUP_FIELDS = {
    "doc_id": "doc_id",
    "letterboxd_id": "letterboxd_id",
    "match_key": "match_key",
    "release_year": "release_year",
    "category": "genre_summary.category",
    "has_letterboxd": "source_flags.has_letterboxd",
    "has_imdb_movies": "source_flags.has_imdb_movies",
    "has_rotten_tomatoes": "source_flags.has_rotten_tomatoes",
}
# Most of the data is titles, keys and names, which Snappy compresses poorly.
_COMPRESSION_OPTIONS = {"compression": "zstd"}
_FILMS_LAYOUT = Layout(
    cluster_by=["release_year"],
    sort_by=["genre_summary.category", "source_flags", "letterboxd_id"],
    options={
        **_COMPRESSION_OPTIONS,
        "parquet.bloom.filter.enabled#letterboxd_id": "true",
        "parquet.bloom.filter.enabled#match_key": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)
_YEAR_PARTITIONED_LAYOUT = replace(
    _FILMS_LAYOUT, cluster_by=[YEAR_FOLDER], as_folders=True
)
_LOOKUP_LAYOUTS = {
    STUDIO_FILMS: Layout(
        cluster_by=["studio"], sort_by=["doc_id"], options=_COMPRESSION_OPTIONS
    ),
    LOCATOR: Layout(bucket_by="digest"),
}


def build_studio_index(documents_df: DataFrame) -> DataFrame:
    """Return one row per document and distinct studio, with the studio's first array position."""
    film_cols = ["letterboxd_id", "title", "release_year"]
    studio_entries = F.transform(
        "studios",
        lambda name, index: F.struct(
            name.alias("studio"), (index + 1).alias("position")
        ),
    )
    # Sorting by name makes duplicates adjacent, so they can be removed without a shuffle.
    distinct_entries = F.filter(
        "entries",
        lambda entry, index: ~entry["studio"].eqNullSafe(
            F.get("entries", index - 1)["studio"]
        ),
    )
    return (
        documents_df.withColumn("entries", F.sort_array(studio_entries))
        .select("doc_id", *film_cols, F.inline(distinct_entries))
        .select("studio", "doc_id", "position", *film_cols)
    )


def count_documents(documents_df: DataFrame) -> DataFrame:
    """Return a single row with the total document count and the count per source flag."""
    return documents_df.agg(
        F.count("*").alias("documents"),
        F.count_if(has_source("letterboxd")).alias("with_letterboxd"),
        F.count_if(has_source("imdb_movies")).alias("with_imdb"),
        F.count_if(has_source("rotten_tomatoes")).alias("with_rotten_tomatoes"),
    )


class Collection:
    """A collection of film documents stored under ``path``.

    With ``year_folders``, documents are partitioned by year, and a lookup by year, id, key or studio
    scans only the partitions containing a match. The trade-off is maintaining the locator table and
    at least one file per year per write. The setting takes effect when the collection is replaced,
    and defaults to the existing layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        year_folders: bool | None = None,
    ) -> None:
        self._store = TableStore(spark, path, _LOOKUP_LAYOUTS)
        self._year_folders = year_folders

    def exists(self) -> bool:
        return FILMS in self._store.snapshot()

    def documents(self) -> DataFrame:
        return self._store.table(FILMS).drop(YEAR_FOLDER)

    def studio_lookup(self) -> DataFrame:
        return self._store.table(STUDIO_FILMS)

    def counts(self) -> DataFrame:
        return count_documents(self.documents())

    def find(self, studio: str | None = None, **filters: object) -> DataFrame:
        """Return the documents that list ``studio``, if given, and match all equality ``filters``.

        Supported filters are ``doc_id``, ``letterboxd_id``, ``match_key``, ``release_year``,
        ``category`` and the three source flags. A null filter value matches nothing.
        """
        snapshot = self._store.snapshot()
        df = snapshot.table(FILMS)
        for name, value in filters.items():
            df = df.filter(F.col(_LOOKUP_FIELDS[name]) == F.lit(value))
        indexed_filters = {
            name: filters[name] for name in INDEXED_FIELDS if name in filters
        }
        if studio is not None:
            df, indexed_filters["studio"] = (
                df.filter(F.array_contains("studios", studio)),
                studio,
            )
        if LOCATOR in snapshot and "release_year" in filters:
            df = df.filter(
                F.col(YEAR_FOLDER) == year_folder(F.lit(filters["release_year"]))
            )
        if LOCATOR in snapshot and indexed_filters:
            df = _prune_year_partitions(
                df, find_partitions_with_all(snapshot.table(LOCATOR), indexed_filters)
            )
        return df.drop(YEAR_FOLDER)

    def find_all(self, keys_df: DataFrame, field: str) -> DataFrame:
        """Return the documents that match any row of ``keys_df`` on ``field``.

        ``field`` must be ``doc_id``, ``letterboxd_id``, ``match_key`` or ``studio``. ``keys_df`` can
        be any size. Each document is returned at most once, and null keys match nothing.
        """
        return _find_matching_documents(self._store.snapshot(), keys_df, field).drop(
            YEAR_FOLDER
        )

    def candidates(self, keys_df: DataFrame, field: str) -> DataFrame:
        """Return all documents in the partitions ``find_all`` would scan, for use in custom joins."""
        return _read_candidate_documents(self._store.snapshot(), keys_df, field).drop(
            YEAR_FOLDER
        )

    def replace(self, documents_df: DataFrame, dealt: bool = False) -> None:
        """Overwrite the collection with the given documents.

        Set ``dealt`` if they were last shuffled by release year, to avoid a redundant shuffle.
        """
        txn = self._store.begin()
        in_folders = (
            LOCATOR in txn if self._year_folders is None else self._year_folders
        )
        txn.drop(FILMS, STUDIO_FILMS, LOCATOR)
        written_df = _add_documents(
            txn, documents_df, after=0, in_folders=in_folders, dealt=dealt
        )
        _commit(txn, written_df, after=0)

    def append(self, documents_df: DataFrame, dealt: bool = False) -> None:
        """Append documents with new ids, without merging. An empty load is skipped.

        Ids of deleted documents are not reused until the collection is replaced.
        """
        if not self.exists():
            self.replace(documents_df, dealt)
            return
        txn = self._store.begin()
        max_doc_id = _get_max_doc_id(txn)
        written_df = _add_documents(
            txn, documents_df.drop("doc_id"), max_doc_id, LOCATOR in txn, dealt
        )
        if written_df.isEmpty():
            log.info("no documents to insert")
            return
        _commit(txn, written_df, max_doc_id)

    def update(self, removed: DataFrame, added: DataFrame) -> None:
        """Delete and insert documents in one transaction, without rewriting unaffected files.

        An added document keeps its ``doc_id`` if it has one; that id must also be in ``removed``.
        """
        txn = self._store.begin()
        removed_ids_df = removed.select("doc_id")
        deleted_df = None
        if LOCATOR in txn:
            removed_ids_df = materialize(removed_ids_df)
            deleted_df = _find_matching_documents(txn, removed_ids_df, "doc_id")
        max_doc_id = _get_max_doc_id(txn)
        txn.delete([FILMS, STUDIO_FILMS], removed_ids_df)
        _commit(
            txn,
            _add_documents(txn, added, max_doc_id, LOCATOR in txn),
            max_doc_id,
            deleted_df,
        )


def _prune_year_partitions(
    documents_df: DataFrame, partitions_df: DataFrame
) -> DataFrame:
    # Safe to broadcast: there are at most a few hundred partitions, regardless of collection size.
    return documents_df.join(F.broadcast(partitions_df), YEAR_FOLDER, "left_semi")


def _read_candidate_documents(
    snapshot: Snapshot, keys_df: DataFrame, field: str
) -> DataFrame:
    if field not in INDEXED_FIELDS:
        raise ValueError(
            f"documents are located by one of {INDEXED_FIELDS}, not by {field!r}"
        )
    df = snapshot.table(FILMS)
    if LOCATOR in snapshot:
        df = _prune_year_partitions(
            df, find_partitions_with_any(snapshot.table(LOCATOR), keys_df, field)
        )
    return df


def _find_matching_documents(
    snapshot: Snapshot, keys_df: DataFrame, field: str
) -> DataFrame:
    candidates_df = _read_candidate_documents(snapshot, keys_df, field)
    keys_df = keys_df.select(field).distinct()
    if field == "studio":
        studio_matches_df = lookup_join(
            snapshot.table(STUDIO_FILMS), keys_df, field, "left_semi"
        )
        keys_df = studio_matches_df.select("doc_id").distinct()
    return lookup_join(candidates_df, keys_df, keys_df.columns, "left_semi").select(
        candidates_df.columns
    )


def _get_max_doc_id(txn: Transaction) -> int:
    """Return the highest id assigned so far, scanning the documents if it has not been recorded."""
    return (
        txn.table(LAST_ID if LAST_ID in txn else FILMS).agg(F.max("doc_id")).first()[0]
        or 0
    )


def _add_documents(
    txn: Transaction,
    documents_df: DataFrame,
    after: int,
    in_folders: bool,
    dealt: bool = False,
) -> DataFrame:
    """Write documents, assigning any missing ``doc_id`` above ``after``, and return the written rows.

    New ids are generated in the task that writes them, so retries cannot produce duplicates.
    """
    doc_id = F.monotonically_increasing_id() + (after + 1)
    if "doc_id" in documents_df.columns:
        doc_id = F.coalesce("doc_id", doc_id)
    layout = txn.layouts[FILMS] = (
        _YEAR_PARTITIONED_LAYOUT if in_folders else _FILMS_LAYOUT
    )
    partition_cols = (
        {YEAR_FOLDER: year_folder(F.col("release_year"))} if in_folders else {}
    )
    clustered_df = layout.arrange(documents_df.withColumns(partition_cols), dealt)
    with_ids_df = clustered_df.select(
        doc_id.alias("doc_id"), *DOCUMENT_TYPES, *partition_cols
    )
    return txn.append(FILMS, with_ids_df, arranged=True)


def _commit(
    txn: Transaction,
    written_df: DataFrame,
    after: int,
    deleted_df: DataFrame | None = None,
) -> None:
    """Update the auxiliary tables and commit all changes atomically."""
    last_id = F.greatest(F.max("doc_id"), F.lit(after)).alias("doc_id")
    changes = {
        STUDIO_FILMS: build_studio_index(written_df),
        LAST_ID: written_df.agg(last_id),
    }
    if YEAR_FOLDER in written_df.columns:
        changes[LOCATOR] = build_locator_entries(written_df, deleted_df)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return txn.append(name, df) if name in txn else txn.replace(name, df)

    txn.drop(LAST_ID)
    run_per_table(changes, write_table)
    txn.commit()
