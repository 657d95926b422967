"""Intermediate rows and aggregates for the three analysis queries over the stored documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis import questions, reports
from filmlake.functions.films import (
    flatten_ratings,
    mean_genre_score,
    build_genre_summary,
    rating_on,
)
from filmlake.sources.inputs import read_input

# Split each studio's arrays into pages of 2**12 consecutive ids to bound the array size.
_PAGE_BITS = 12


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "film_docs")


def nested_flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study-year documents with all three source flags set, for ``doc_yearly_ratings``."""
    documents_df = questions.filter_on_all_platforms(_read(spark, data_dir))
    return documents_df.select("doc_id", "title", "release_year")


def in_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base documents with a non-neutral mood, for ``doc_genre_mood_ratings``."""
    documents_df = questions.filter_non_neutral_mood(_read(spark, data_dir))
    return documents_df.select("doc_id", "title", "genre_summary.category")


def field_exists_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base documents that have a rating field, even if its value is null."""
    documents_df = questions.filter_has_base_rating_field(_read(spark, data_dir))
    return documents_df.select(
        "doc_id", "title", rating_on("letterboxd").alias("letterboxd_rating")
    )


def nonempty_array_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents whose studios array is neither null nor empty."""
    return (
        _read(spark, data_dir)
        .filter(F.array_size("studios") > 0)
        .select("doc_id", "studios")
    )


def nested_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's three ratings, with null for a missing or unrated source."""
    return _read(spark, data_dir).select("doc_id", *flatten_ratings())


def computed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each document's base rating from each of its external ratings."""
    base_rating = F.col("letterboxd_rating")
    gap_cols = [
        (F.col(f"{platform}_rating") - base_rating).alias(f"{platform}_gap")
        for platform in ("imdb", "rt")
    ]
    return nested_projection(spark, data_dir).select("doc_id", *gap_cols)


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each document's mean genre score and mood from its base genres."""
    summary = build_genre_summary(mean_genre_score(F.col("genres.letterboxd"))).alias(
        "summary"
    )
    return (
        _read(spark, data_dir).select("doc_id", summary).select("doc_id", "summary.*")
    )


def array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each document's base genres and studios, preserving their order."""
    genres = F.array_distinct("genres.letterboxd")
    studios = F.array_distinct("studios")
    return _read(spark, data_dir).select(
        "doc_id", genres.alias("genres"), studios.alias("studios")
    )


def array_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's base genres and studios, returning null for a null array."""
    genre_count = F.array_size("genres.letterboxd")
    studio_count = F.array_size("studios")
    return _read(spark, data_dir).select(
        "doc_id", genre_count.alias("genres"), studio_count.alias("studios")
    )


def unnest_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the studios array into one row per credit, for ``doc_studio_tier_ratings``."""
    documents_df = questions.filter_has_base_rating_field(_read(spark, data_dir))
    return questions.explode_studio_credits(documents_df, "doc_id")


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct film count per studio, ignoring duplicate loads."""
    credits_df = unnest_array(spark, data_dir)
    return credits_df.groupBy("studio").agg(F.count_distinct("id").alias("films"))


def collect_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect distinct film ids into one sorted array per studio and page of ids."""
    return (
        unnest_array(spark, data_dir)
        .filter(F.isnotnull("id"))
        .groupBy("studio", F.shiftright("id", _PAGE_BITS).alias("page"))
        .agg(F.sort_array(F.collect_set("id")).alias("ids"))
    )


def collect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect credits, including duplicates, into one struct array per studio and document page."""
    credit_structs = F.collect_list(F.struct("doc_id", "id", "scaled_rating"))
    return (
        unnest_array(spark, data_dir)
        .groupBy("studio", F.shiftright("doc_id", _PAGE_BITS).alias("page"))
        .agg(F.sort_array(credit_structs).alias("credits"))
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per release year, sorted by year ascending with nulls first."""
    year_counts_df = (
        _read(spark, data_dir)
        .groupBy("release_year")
        .agg(F.count("*").alias("documents"))
    )
    return year_counts_df.orderBy("release_year")


def sorted_limit(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the ``top`` studios by film count, breaking ties by name."""
    return count_distinct(spark, data_dir).orderBy(F.desc("films"), "studio").limit(top)


def rating_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the yearly ratings chart, with one series per platform."""
    return reports.build_trend_chart(_read(spark, data_dir))


def genre_mood_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the mood bar chart: mean rating and film count in tens of thousands."""
    return reports.build_mood_chart(_read(spark, data_dir))


def studio_tier_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the studio tier bar chart: mean rating and rating variability."""
    return reports.build_tier_chart(_read(spark, data_dir))
