"""Streaming jobs that maintain the film table, its yearly statistics and the studio tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.functions.films import classify_studio_tier
from filmlake.maintenance.tables import (
    read_applied_changes,
    apply_changes,
    open_table_store,
)
from filmlake.plans.cleaning import (
    to_table_schema,
    keep_first_complete_rows,
    is_in_year_range,
)
from filmlake.plans.feeds import build_changed_film_rows, get_latest_changes
from filmlake.plans.linking import filter_named_credits
from filmlake.schemas import MAJOR_STUDIO_MIN_FILMS, ROW_NO, TABLES, YEARLY_FIGURES
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction, Snapshot, TableStore
from filmlake.streaming.runtime import run_stream, build_store_writer, with_batch_time

_TIERS_SCHEMA = (
    "studio string, films bigint, studio_group string, promoted_row_no bigint,"
    " first_rows array<struct<row_no: bigint, id: bigint>>"
)


def keep_movies_clean(rows: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``movies`` from streamed raw base rows. State holds each id's first complete row."""

    def apply_batch(txn: Transaction, first_rows_df: DataFrame) -> None:
        txn.delete(["movies"], first_rows_df.select("id"))
        txn.append(
            "movies",
            to_table_schema(
                first_rows_df.filter(is_in_year_range("movies")), "movies", ROW_NO
            ),
        )

    return build_store_writer(
        keep_first_complete_rows(rows, "movies"), store, apply_batch
    )


def stream_clean_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the cleaned film table from raw base rows arriving in any order.

    The lowest ``row_no`` takes precedence, so a late row can replace or remove a stored film.
    """
    store = TableStore(spark, output_dir)
    snapshot = run_stream(data_dir, "raw_movies", store, keep_movies_clean, follow)
    return snapshot.table(
        "movies", if_absent=f"{TABLES['movies'].ddl}, {ROW_NO} bigint"
    )


def compute_yearly_stats(snapshot: Snapshot) -> DataFrame:
    """Compute the film count, mean rating and changed film count per release year.

    Applied changes include the release year, so they are counted without a join to ``movies``.
    """
    changed_df = build_changed_film_rows(read_applied_changes(snapshot)).select(
        "release_year", "change_id"
    )
    return (
        snapshot.table("movies")
        .unionByName(changed_df, allowMissingColumns=True)
        .groupBy("release_year")
        .agg(
            F.count("id").alias("films"),
            F.avg("scaled_rating").alias("avg_rating"),
            F.count("change_id").alias("changed_films"),
        )
    )


def keep_years_current(changes: DataFrame, store: TableStore) -> DataStreamWriter:
    """Apply a stream of changes to the stored ``movies``, and maintain ``yearly_figures``."""

    def apply_batch(txn: Transaction, latest_changes_df: DataFrame) -> None:
        old_movies_df = txn.table("movies")
        applied_df = apply_changes(txn, latest_changes_df)
        stats_df = compute_yearly_stats(txn)
        if YEARLY_FIGURES in txn:
            # Recompute only the old and new study years of the changed films. Subtracting the
            # old values instead would accumulate floating-point error in the sums.
            old_years_df = old_movies_df.join(applied_df, "id", "left_semi").select(
                "release_year"
            )
            years_df = materialize(
                old_years_df.union(
                    build_changed_film_rows(applied_df)[["release_year"]]
                ).distinct()
            )
            txn.delete([YEARLY_FIGURES], years_df)
            stats_df = stats_df.filter(
                F.col("release_year").isin([year for (year,) in years_df.collect()])
            )
        txn.append(YEARLY_FIGURES, stats_df)

    return build_store_writer(get_latest_changes(changes), store, apply_batch)


def stream_yearly_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update film counts and mean ratings per year from a change stream.

    A film whose release year changes is removed from its old year. Stale changes that arrive late
    are ignored.
    """
    store = open_table_store(spark, data_dir, output_dir, "movies")
    snapshot = run_stream(data_dir, "movie_changes", store, keep_years_current, follow)
    return (
        snapshot.table(YEARLY_FIGURES)
        if YEARLY_FIGURES in snapshot
        else compute_yearly_stats(snapshot)
    )


def _compute_tier_updates(
    stored_df: DataFrame, credits: DataFrame, major_from: int
) -> DataFrame:
    """Merge new or earlier credits into tier rows, keeping the first ``major_from`` per studio."""
    credit_rank = F.row_number().over(Window.partitionBy("studio").orderBy(ROW_NO))
    earliest_credits_df = (
        credits.withColumn("place", credit_rank)
        .filter(F.col("place") <= major_from)
        .groupBy("studio")
        .agg(F.collect_list(F.struct(ROW_NO, "id")).alias("new_rows"))
    )
    new_counts_df = credits.groupBy("studio").agg(
        F.count_if("is_new").alias("new_films")
    )
    film_count = F.zeroifnull("films") + F.col("new_films")
    retained_rows = F.filter(
        "first_rows", lambda row: ~F.array_contains("new_rows.id", row["id"])
    )
    merged_rows = F.sort_array(
        F.concat(F.coalesce(retained_rows, F.array()), "new_rows")
    )
    return (
        earliest_credits_df.join(new_counts_df, "studio")
        .join(stored_df, "studio", "left")
        .select(
            "studio",
            film_count.alias("films"),
            classify_studio_tier(film_count, major_from).alias("studio_group"),
            F.get(merged_rows, major_from - 1)[ROW_NO].alias("promoted_row_no"),
            F.slice(merged_rows, 1, major_from).alias("first_rows"),
        )
    )


def keep_tiers_current(
    credits: DataFrame, store: TableStore, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataStreamWriter:
    """Maintain ``studio_tiers`` from a stream of raw studio rows.

    State is keyed by studio and film, which spreads a large studio over all partitions.
    """
    credit_state_df = (
        with_batch_time(filter_named_credits(credits))
        .groupBy("studio", "id")
        .agg(
            F.min(ROW_NO).alias(ROW_NO),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            (F.min_by("batch", ROW_NO) == F.max("batch")).alias("is_earliest"),
        )
    )

    def apply_batch(txn: Transaction, changed_df: DataFrame) -> None:
        stored_df = txn.table("studio_tiers", if_absent=_TIERS_SCHEMA)
        txn.upsert(
            "studio_tiers",
            _compute_tier_updates(stored_df, changed_df, major_from),
            ["studio"],
        )

    return build_store_writer(credit_state_df.filter("is_earliest"), store, apply_batch)


def stream_studio_tiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain each studio's film count and tier, and record the row that promoted it to major."""
    store = TableStore(spark, output_dir)
    snapshot = run_stream(data_dir, "raw_studios", store, keep_tiers_current, follow)
    return snapshot.table("studio_tiers", if_absent=_TIERS_SCHEMA).drop("first_rows")
