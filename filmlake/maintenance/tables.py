"""Incremental updates to the stored tables. Each job writes only the data that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.ingest.tables import commit_if_valid
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.operators.sizing import sized_tasks
from filmlake.plans.cleaning import (
    to_table_schema,
    clean_keeping_orphans,
    drop_orphans,
    union_tables_by_role,
)
from filmlake.plans.delivery import build_loaded_tables, classify_records
from filmlake.plans.feeds import (
    change_order,
    build_changed_film_rows,
    is_valid_change,
    get_latest_changes,
)
from filmlake.schemas import (
    APPLIED_CHANGES,
    BASE_SOURCES,
    CHILD_SOURCES,
    INPUT_SCHEMAS,
    REJECTED_CHANGES,
    ROLE_TYPES,
    TABLES,
    YEARLY_FIGURES,
    Tables,
)
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.inputs import read_delivery, read_input, read_sources
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction, Snapshot, TableStore


def open_table_store(
    spark: SparkSession, data_dir: str, folder: str | None, *names: str
) -> TableStore:
    """Open the store in ``folder``, ensuring that the named tables (default: all five) exist.

    Missing tables are first loaded from the sources, excluding orphaned child rows.
    Their bucket count scales with the source size, since each bucket is read by a single task.
    """
    store = TableStore(spark, folder)
    snapshot = store.snapshot()
    if missing := [name for name in names or TABLES if name not in snapshot]:
        sources = read_sources(spark, data_dir, *missing)
        tables = {
            name: to_table_schema(df, name)
            for name, df in clean_keeping_orphans(sources).items()
        }
        films = tables["movies"] if "movies" in tables else snapshot.table("movies")
        child_tables = {
            n: drop_orphans(tables[n], films) for n in CHILD_SOURCES if n in tables
        }
        with sized_tasks(*sources.values()):
            store = TableStore(spark, store.folder.path)
            store.replace(tables | child_tables)
    return store


def begin_update(store: TableStore) -> Transaction:
    """Begin a film update, dropping the yearly streaming aggregates so that they are rebuilt."""
    txn = store.begin()
    txn.drop(YEARLY_FIGURES)
    return txn


def delete_films(store: TableStore, ids: DataFrame) -> Snapshot:
    """Delete films with their genres and studios, checking for orphans before committing."""
    txn = begin_update(store)
    ids = ids.select("id").dropna().distinct()
    txn.delete(BASE_SOURCES, ids)
    if APPLIED_CHANGES in txn:
        superseded_changes = read_applied_changes(txn).join(ids, "id", "left_semi")
        txn.upsert(
            APPLIED_CHANGES,
            superseded_changes.withColumn("deleted", F.lit(True)),
            ["id"],
        )
    commit_if_valid(txn, *BASE_SOURCES, rules=["orphan"])
    return txn


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete every film with any delete event in the change feed, and return the remaining rows."""
    store = open_table_store(spark, data_dir, output_dir, *BASE_SOURCES)
    deletes = read_input(spark, data_dir, "movie_changes").filter("deleted")
    remaining = union_tables_by_role(delete_films(store, deletes).tables(*BASE_SOURCES))
    value = F.coalesce("title", "genre", "studio")
    return remaining.select("table_name", "id", value.alias("value"))


def read_applied_changes(snapshot: Snapshot) -> DataFrame:
    """Return the latest change applied to each film since the films were loaded."""
    return snapshot.table(APPLIED_CHANGES, if_absent=INPUT_SCHEMAS["movie_changes"])


def apply_changes(txn: Transaction, latest_changes: DataFrame) -> DataFrame:
    """Merge one change per film into ``movies``, unless an equal or newer one was already applied.

    The merge is idempotent and handles out-of-order feeds. Deletes cascade to child rows.
    Returns the changes that took effect.
    """
    applied = read_applied_changes(txn)
    new_changes = (
        latest_changes.join(
            applied.select("id", change_order().alias("applied")), "id", "left"
        )
        .filter(F.col("applied").isNull() | (change_order() > F.col("applied")))
        .drop("applied")
    )
    new_changes = txn.upsert(APPLIED_CHANGES, new_changes, ["id"])
    films = build_changed_film_rows(new_changes).drop("change_id")
    txn.delete(["movies"], new_changes.select("id"))
    txn.delete(CHILD_SOURCES, new_changes.select("id").join(films, "id", "left_anti"))
    txn.append("movies", films)
    return new_changes


def read_films_with_change_id(snapshot: Snapshot) -> DataFrame:
    """Return the stored films with the id of their last applied change, or null if there is none."""
    applied = read_applied_changes(snapshot).select("id", "change_id")
    return snapshot.table("movies").join(applied, "id", "left")


def merge_movie_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed of inserts, updates and deletes to the stored films, and return them.

    The latest change per film wins; one that moves a film out of the study years deletes it.
    Changes missing an id, a timestamp or their values go to the ``rejected_changes`` table.
    """
    changes = read_input(spark, data_dir, "movie_changes")
    txn = begin_update(open_table_store(spark, data_dir, output_dir, "movies"))
    txn.upsert(
        REJECTED_CHANGES, changes.filter(~is_valid_change()).distinct(), ["change_id"]
    )
    apply_changes(txn, get_latest_changes(changes))
    txn.commit()
    return read_films_with_change_id(txn)


def diff_delivery(stored: Tables, delivered: Tables) -> DataFrame:
    """Return ``id, action`` per delivered film: ``inserted``, ``updated`` or ``unchanged``.

    Old and new rows are compared individually, which avoids collecting a film's child rows.
    """
    ids = delivered["movies"].select("id")
    sides = {
        "old": lookup_join(union_tables_by_role(stored), ids, "id", "left_semi"),
        "new": union_tables_by_role(delivered),
    }
    row_diff = (
        union_with_label(sides, "side")
        .groupBy("table_name", *ROLE_TYPES)
        .agg(
            F.count("*").alias("sides"),
            F.bool_or(F.col("side") == "old").alias("was_stored"),
        )
    )
    action = (
        F.when(~F.bool_or("was_stored"), "inserted")
        .when(F.min("sides") == 1, "updated")
        .otherwise("unchanged")
    )
    return row_diff.groupBy("id").agg(action.alias("action"))


def upsert_films(store: TableStore, delivered: Tables) -> DataFrame:
    """Upsert new and changed films with their child rows, and return each delivered film's action."""
    txn = begin_update(store)
    actions = materialize(diff_delivery(txn.tables(*BASE_SOURCES), delivered))
    changed_ids = actions.filter(F.col("action") != "unchanged").select("id")
    txn.delete(BASE_SOURCES, changed_ids)
    new_rows = {
        name: lookup_join(df, changed_ids, "id", "left_semi")
        for name, df in delivered.items()
    }
    run_per_table(new_rows, txn.append)
    commit_if_valid(txn, *BASE_SOURCES, rules=["repeated_key", "orphan"])
    return actions


def summarize_upserted_films(snapshot: Snapshot, actions: DataFrame) -> DataFrame:
    """Return the stored films with their child row counts and ``action``.

    Uses a union and one aggregation, since joins would make each task sort its partition of
    every table.
    """
    films = snapshot.table("movies")
    combined = films.unionByName(actions, allowMissingColumns=True)
    for name, column in (("genres", "genre"), ("studios", "studio")):
        child_rows = snapshot.table(name).select(
            "id", F.isnotnull(column).alias(f"is_{column}")
        )
        combined = combined.unionByName(child_rows, allowMissingColumns=True)
    return combined.groupBy("id").agg(
        *[F.max(name).alias(name) for name in films.columns if name != "id"],
        F.count_if("is_genre").alias("genre_rows"),
        F.count_if("is_studio").alias("studio_rows"),
        F.coalesce(F.max("action"), F.lit("untouched")).alias("action"),
    )


def merge_csv_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV delivery into the stored films, and report the action taken for every film.

    A delivered film's genres and studios are fully replaced by the delivered ones.
    """
    store = open_table_store(spark, data_dir, output_dir, *BASE_SOURCES)
    records = read_delivery(spark, data_dir).filter(F.col("source").isin(*BASE_SOURCES))
    with sized_tasks(records, *store.snapshot().tables(*BASE_SOURCES).values()):
        delivered = build_loaded_tables(
            materialize(classify_records(records)), BASE_SOURCES
        )
        actions = upsert_films(store, delivered)
        return materialize(summarize_upserted_films(store.snapshot(), actions))
