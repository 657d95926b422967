"""Rules for the change feed and the rating feed, shared by the batch merges and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.functions.text import match_key
from filmlake.operators.dedup import keep_last
from filmlake.plans.cleaning import to_table_schema, is_in_year_range
from filmlake.schemas import STUDY_YEARS, YearRange

# A rating must be logged within this many hours of being seen to count as on time.
ON_TIME_HOURS = 48


def hours_to_micros(hours: int) -> Column:
    """Convert hours to microseconds, for time-zone-independent comparison with ``unix_micros``."""
    return F.lit(hours * 3_600_000_000)


def is_valid_change() -> Column:
    """Check whether a change has a film id and a timestamp, and is a delete or has all values."""
    has_values = (
        F.isnotnull("name")
        & nan_as_null("date").isNotNull()
        & nan_as_null("scaled_rating").isNotNull()
    )
    return (
        F.isnotnull("id") & F.isnotnull("changed_at") & (F.col("deleted") | has_values)
    )


def change_order() -> Column:
    """Return the sort key for changes: event time (not log time), with ties broken by change id."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each film."""
    return keep_last(
        changes.filter(is_valid_change()).drop("logged_at"), ["id"], change_order()
    )


def build_changed_film_rows(
    latest_changes: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Return ``movies`` rows, with their ``change_id``, for the upserts within the year range."""
    upserts = latest_changes.filter(
        ~F.col("deleted") & is_in_year_range("movies", years)
    )
    return to_table_schema(upserts, "movies", "change_id")


def prepare_rating_feed(feed: DataFrame) -> DataFrame:
    """Add a ``match_key`` to the rating feed and replace NaN ratings with null."""
    columns = {"match_key": match_key("title", "year"), "rating": nan_as_null("rating")}
    return feed.withColumns(columns)


def filter_valid_ratings(feed: DataFrame) -> DataFrame:
    """Return the updates that have a timestamp, a rating and a match key."""
    return prepare_rating_feed(feed).filter(
        F.isnotnull("seen_at") & F.isnotnull("rating") & F.isnotnull("match_key")
    )


def latest_ratings(feed: DataFrame) -> DataFrame:
    """Return the latest valid update per platform and match key, with the key's first-seen time."""
    latest = F.max(F.struct("seen_at", "update_id", "rating"))
    return (
        filter_valid_ratings(feed)
        .groupBy("platform", "match_key")
        .agg(
            *[latest[name].alias(name) for name in ("update_id", "rating", "seen_at")],
            F.min("seen_at").alias("first_seen_at"),
        )
    )


def classify_timeliness() -> Column:
    """Classify an update as ``on_time``, ``undated``, ``future_dated`` or ``late``."""
    seen_micros = F.unix_micros("seen_at")
    logged_micros = F.unix_micros("logged_at")
    return (
        F.when(seen_micros.isNull(), "undated")
        .when(seen_micros > logged_micros, "future_dated")
        .when(seen_micros < logged_micros - hours_to_micros(ON_TIME_HOURS), "late")
        .otherwise("on_time")
    )
