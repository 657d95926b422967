"""Film version history (SCD Type 2) and point-in-time lookups against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.functions.text import match_key
from filmlake.operators.dedup import keep_last
from filmlake.operators.intervals import count_covering_intervals
from filmlake.operators.ordered import (
    last_preceding,
    next_value,
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.feeds import filter_valid_ratings
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize
from filmlake.sources.store import TableStore


def build_film_versions(changes: DataFrame) -> DataFrame:
    """Return one row per film version, with its validity period.

    The feed may be heavily skewed toward one film, so timelines are processed in range slices.
    """
    key_cols, order_cols = ["id"], ["changed_at"]
    deleted = F.col("state.deleted")
    state = F.col("state")
    values = F.struct(
        "name", *[nan_as_null(n).alias(n) for n in ("date", "scaled_rating")]
    )
    states = changes.filter(F.isnotnull("id") & F.isnotnull("changed_at")).select(
        *key_cols,
        *order_cols,
        "change_id",
        F.struct("deleted", F.when(~F.col("deleted"), values).alias("values")).alias(
            "state"
        ),
    )
    timeline = slice_by_range(
        keep_last(states, key_cols + order_cols, "change_id"), key_cols, order_cols
    )
    transitions = materialize(
        apply_sliced_windows(
            timeline, key_cols, order_cols, previous=last_preceding(state)
        )
        .filter(~state.eqNullSafe(F.col("previous")))
        .drop("previous")
    )
    periods = apply_sliced_windows(
        transitions,
        key_cols,
        order_cols,
        earlier_versions=sum_preceding((~deleted).cast("int")),
        valid_to=next_value(F.col("changed_at")),
    )
    return periods.filter(~deleted).select(
        "id",
        (F.col("earlier_versions") + 1).cast("int").alias("version"),
        "state.values.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def movie_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``movie_history`` table of versions and validity periods from the change feed.

    No-op updates do not create a version, and a delete leaves a gap in the history.
    """
    versions = build_film_versions(read_input(spark, data_dir, "movie_changes"))
    return (
        TableStore(spark, output_dir)
        .replace({"movie_history": versions})
        .table("movie_history")
    )


def build_full_history(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Extend ``build_film_versions`` with a version 0 per stored film, valid until its first change."""
    first_changes = changes.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    baseline = movies.withColumnRenamed("release_year", "date").withColumn(
        "version", F.lit(0)
    )
    initial_versions = baseline.join(first_changes, "id", "left")
    return build_film_versions(changes).unionByName(
        initial_versions, allowMissingColumns=True
    )


def ratings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external rating to the base film version that was valid when the rating was seen.

    Updates without a timestamp, rating or match key are dropped, and the rest are deduplicated.
    ``candidates`` counts the films that had the update's key at that time. The one with the lowest
    ``id`` supplies ``version`` and ``base_rating``, and ``gap`` is ``rating - base_rating``. Later
    changes never alter a row, so cross-platform comparisons are free of look-ahead bias.
    """
    movies = read_clean_tables(spark, data_dir, "movies")["movies"]
    versions = build_full_history(
        movies, read_input(spark, data_dir, "movie_changes")
    ).select(
        match_key("name", "date").alias("match_key"),
        "id",
        "version",
        "scaled_rating",
        F.unix_micros("valid_from").alias("start"),
        F.unix_micros("valid_to").alias("end"),
    )
    update_cols = ["update_id", "platform", "match_key", "seen_at", "rating"]
    updates = (
        filter_valid_ratings(read_input(spark, data_dir, "rating_feed"))
        .select(*update_cols)
        .distinct()
    )
    return count_covering_intervals(
        updates.withColumn("time", F.unix_micros("seen_at")),
        versions.filter(F.isnotnull("match_key")),
        key="match_key",
        point_id="update_id",
        interval_id=["id", "version"],
    ).select(
        *update_cols,
        F.col("covering").alias("candidates"),
        "first.id",
        "first.version",
        F.col("first.scaled_rating").alias("base_rating"),
        (F.col("rating") - F.col("first.scaled_rating")).alias("gap"),
    )
