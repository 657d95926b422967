"""Streaming jobs that process the feed of ratings observed on the external platforms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.functions.numbers import nan_as_null
from filmlake.functions.text import match_key
from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import (
    last_preceding,
    apply_sliced_windows,
    slice_by_range,
)
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.feeds import (
    hours_to_micros,
    prepare_rating_feed,
    latest_ratings,
    classify_timeliness,
    filter_valid_ratings,
)
from filmlake.sources.scratch import materialize
from filmlake.sources.store import Transaction, TableStore
from filmlake.streaming.runtime import (
    run_stream,
    deduplicate_stream,
    build_store_writer,
)

# An rt rating is compared with an imdb rating that is at most this many hours older.
PAIRING_WINDOW_HOURS = 24

_LATEST_SCHEMA = (
    "platform string, match_key string, update_id bigint, rating double, seen_at timestamp,"
    " first_seen_at timestamp"
)
_LINKED_SCHEMA = (
    "update_id bigint, platform string, rating double, match_key string, candidates bigint,"
    " id bigint, base_rating double"
)
_DAILY_SCHEMA = "platform string, day date, updates bigint, rated bigint, total double"
_GAPS_SCHEMA = "rt_update_id bigint, imdb_update_id bigint, match_key string, seen_at timestamp, gap double"


def _insert_new_updates(
    txn: Transaction, table: str, updates_df: DataFrame
) -> DataFrame:
    """Deduplicate updates, append those not already in the table, and return the appended rows.

    Duplicates share the same ``logged_at``, so only stored rows in the batch's time range are
    read. A watermark would avoid the table, but would drop rows from late-arriving files.
    """
    logged_micros = F.unix_micros("logged_at")
    time_range = updates_df.agg(F.min(logged_micros), F.max(logged_micros)).first()
    stored_df = txn.table(table, if_absent=updates_df.schema).filter(
        F.col("logged_at").between(
            *[F.timestamp_micros(F.lit(bound or 0)) for bound in time_range]
        )
    )
    return txn.append(
        table, updates_df.distinct().join(stored_df, "update_id", "left_anti")
    )


def keep_latest_ratings(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``latest_ratings``, upserting only the keys present in each micro-batch."""

    def apply_batch(txn: Transaction, latest_df: DataFrame) -> None:
        txn.upsert("latest_ratings", latest_df, ["match_key", "platform"])

    return build_store_writer(latest_ratings(feed), store, apply_batch)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Maintain the latest rating for each film and platform.

    Late updates are always processed, but an older update never overwrites a newer one.
    """
    store = TableStore(spark, output_dir)
    snapshot = run_stream(data_dir, "rating_feed", store, keep_latest_ratings, follow)
    return snapshot.table("latest_ratings", if_absent=_LATEST_SCHEMA)


def keep_daily_ratings(feed: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``daily_ratings``, and append the updates that are not on time to ``set_aside``."""
    key_cols = ["day", "platform"]
    sum_cols = ["updates", "rated", "total"]
    seen_micros = F.unix_micros("seen_at")
    utc_day = F.date_from_unix_date(
        (
            (seen_micros - F.pmod(seen_micros, hours_to_micros(24)))
            / hours_to_micros(24)
        ).cast("int")
    )
    is_on_time = F.col("reason") == "on_time"
    rating = nan_as_null("rating")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = _insert_new_updates(txn, "updates", batch_df).withColumn(
            "reason", classify_timeliness()
        )
        txn.append("set_aside", updates_df.filter(~is_on_time))
        increments_df = (
            updates_df.filter(is_on_time)
            .groupBy("platform", utc_day.alias("day"))
            .agg(F.count("*"), F.count(rating), F.zeroifnull(F.sum(rating)))
            .toDF("platform", "day", *[f"new_{name}" for name in sum_cols])
        )
        stored_df = txn.table("daily_ratings", if_absent=_DAILY_SCHEMA)
        total_cols = [
            (F.zeroifnull(name) + F.col(f"new_{name}")).alias(name) for name in sum_cols
        ]
        daily_df = increments_df.join(stored_df, key_cols, "left").select(
            "platform", "day", *total_cols
        )
        txn.upsert("daily_ratings", daily_df, key_cols)

    return build_store_writer(feed, store, apply_batch)


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Aggregate the feed per platform and UTC day of observation.

    Lateness is determined by each update's ``seen_at`` and ``logged_at`` rather than a watermark,
    so results do not depend on batch boundaries or delayed files.
    """
    store = TableStore(spark, output_dir)
    snapshot = run_stream(data_dir, "rating_feed", store, keep_daily_ratings, follow)
    daily_df = snapshot.table("daily_ratings", if_absent=_DAILY_SCHEMA)
    return daily_df.withColumn("avg_rating", F.try_divide("total", "rated")).drop(
        "total"
    )


def aggregate_films_by_match_key(movies_df: DataFrame) -> DataFrame:
    """Return the film count, lowest film id and that film's rating for each match key."""
    return movies_df.groupBy(match_key("name", "release_year").alias("match_key")).agg(
        F.count("*").alias("candidates"),
        F.min("id").alias("id"),
        F.min_by("scaled_rating", "id").alias("base_rating"),
    )


def link_ratings(
    feed: DataFrame, store: TableStore, films: DataFrame
) -> DataStreamWriter:
    """Deduplicate updates, left join them to ``films``, and append them to ``linked_ratings``.

    ``films`` is the output of ``aggregate_films_by_match_key``. Duplicates can arrive at any time,
    so every update is retained in state.
    """

    def apply_batch(txn: Transaction, updates_df: DataFrame) -> None:
        linked_df = lookup_join(updates_df, films, "match_key", "left").fillna(
            {"candidates": 0}
        )
        txn.append(
            "linked_ratings", linked_df.select(*updates_df.columns, *films.columns[1:])
        )

    keyed_df = prepare_rating_feed(feed).select(
        "update_id", "platform", "rating", "match_key"
    )
    return build_store_writer(deduplicate_stream(keyed_df), store, apply_batch)


def stream_link_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Link incoming ratings to the cleaned base films.

    ``candidates`` identifies unmatched (0) and ambiguous (2 or more) updates.
    """
    films = materialize(
        aggregate_films_by_match_key(
            read_clean_tables(spark, data_dir, "movies")["movies"]
        )
    )
    store = TableStore(spark, output_dir)
    snapshot = run_stream(
        data_dir, "rating_feed", store, partial(link_ratings, films=films), follow
    )
    return snapshot.table("linked_ratings", if_absent=_LINKED_SCHEMA)


def pair_platform_updates(updates_df: DataFrame) -> DataFrame:
    """As-of join each rt update to its film's latest imdb update within ``PAIRING_WINDOW_HOURS``.

    An interval join would produce every pair of a frequently updated film's updates within a day.
    A window over both platforms' combined timeline processes each update only once.
    """
    partition_cols = ["match_key"]
    order_cols = ["seen_at", "is_rt", "update_id"]
    flagged_df = updates_df.withColumn("is_rt", F.col("platform") == "rt")
    timeline = slice_by_range(
        flagged_df.select(*partition_cols, *order_cols, "rating"),
        partition_cols,
        order_cols,
    )
    imdb_update = F.when(~F.col("is_rt"), F.struct("update_id", "seen_at", "rating"))
    age_micros = F.unix_micros("seen_at") - F.unix_micros("imdb.seen_at")
    return (
        apply_sliced_windows(
            timeline, partition_cols, order_cols, imdb=last_preceding(imdb_update)
        )
        .filter(F.col("is_rt") & (age_micros <= hours_to_micros(PAIRING_WINDOW_HOURS)))
        .select(
            F.col("update_id").alias("rt_update_id"),
            F.col("imdb.update_id").alias("imdb_update_id"),
            "match_key",
            "seen_at",
            (F.col("rating") - F.col("imdb.rating")).alias("gap"),
        )
    )


def maintain_platform_gaps(
    imdb_df: DataFrame, rt_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``platform_gaps`` from both platforms' streams.

    Pairs are written immediately and updated if a closer imdb update arrives later. Each batch
    recomputes pairs only for its own films, starting from its earliest ``seen_at``.
    """
    seen_at = F.col("seen_at")

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = _insert_new_updates(txn, "sightings", batch_df)
        min_seen_micros = updates_df.agg(F.min(F.unix_micros(seen_at))).first()[0]
        if min_seen_micros is None:
            return
        recent_df = txn.table("sightings").filter(
            seen_at
            >= F.timestamp_micros(
                min_seen_micros - hours_to_micros(PAIRING_WINDOW_HOURS)
            )
        )
        batch_keys_df = updates_df.select("match_key").distinct()
        affected_df = lookup_join(recent_df, batch_keys_df, "match_key", "left_semi")
        pairs_df = pair_platform_updates(affected_df).filter(
            seen_at >= F.timestamp_micros(F.lit(min_seen_micros))
        )
        txn.upsert("platform_gaps", pairs_df, ["rt_update_id"])

    on_time_df = filter_valid_ratings(imdb_df.unionByName(rt_df)).filter(
        classify_timeliness() == "on_time"
    )
    return build_store_writer(on_time_df.drop("title", "year"), store, apply_batch)


def stream_platform_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Track the gap between each rt rating and the latest imdb rating seen up to a day earlier."""

    def build_writer(feed: DataFrame, store: TableStore) -> DataStreamWriter:
        imdb_df, rt_df = (
            feed.filter(F.col("platform") == platform) for platform in ("imdb", "rt")
        )
        return maintain_platform_gaps(imdb_df, rt_df, store)

    snapshot = run_stream(
        data_dir, "rating_feed", TableStore(spark, output_dir), build_writer, follow
    )
    return snapshot.table("platform_gaps", if_absent=_GAPS_SCHEMA)
