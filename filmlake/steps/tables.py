"""Intermediate rows and aggregates for the three analysis queries over the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis.questions import find_exact_matches
from filmlake.functions.films import classify_studio_tier
from filmlake.functions.numbers import stddev_or_zero
from filmlake.maintenance.tables import open_table_store
from filmlake.operators.joins import lookup_join
from filmlake.plans.cleaning import read_clean_tables, union_tables_by_role
from filmlake.plans.traits import (
    classify_film_sentiment,
    read_with_film_attributes,
    read_with_orphans,
    count_films_per_studio,
    join_film_attributes,
)
from filmlake.schemas import MAJOR_STUDIO_MIN_FILMS, TITLED_SOURCES


def join_three_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all three platforms on exact title and year, for ``yearly_ratings``."""
    matched_df = find_exact_matches(read_clean_tables(spark, data_dir, *TITLED_SOURCES))
    return matched_df.select(
        "id", "name", "year", "letterboxd", "imdb", "rotten_tomatoes"
    )


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with a non-zero mean genre score, with the mood derived from its sign."""
    return classify_film_sentiment(
        read_clean_tables(spark, data_dir, "movies", "genres")["genres"]
    )


def join_derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film's mood to its rating, for ``genre_mood_ratings``."""
    movies_df, genres_df = read_with_orphans(spark, data_dir, "genres").values()
    return (
        classify_film_sentiment(genres_df)
        .join(movies_df, "id")
        .select("id", "scaled_rating", "genre_category")
    )


def join_parent_child(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    child: str = "studios",
) -> DataFrame:
    """Join stored films to their studios (the input to ``studio_tier_ratings``) or their genres.

    Tables missing from ``output_dir`` are loaded first. Bucketed tables use a bucketed join.
    """
    snapshot = open_table_store(spark, data_dir, output_dir, "movies", child).snapshot()
    is_bucketed = bool(snapshot.buckets("movies", child))
    return join_film_attributes(
        snapshot.table(child), snapshot.table("movies"), is_bucketed
    )


def threshold_label(
    spark: SparkSession, data_dir: str, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Count films per studio and assign each studio a tier based on that count."""
    film_counts_df = count_films_per_studio(
        read_with_film_attributes(spark, data_dir, "studios")
    )
    return film_counts_df.withColumn(
        "studio_group", classify_studio_tier(F.col("films"), major_from)
    )


def semi_join_subquery(
    spark: SparkSession, data_dir: str, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Return the credits of major studios, those with at least ``major_from`` films."""
    credits_df = read_with_film_attributes(spark, data_dir, "studios")
    major_studios_df = count_films_per_studio(credits_df).filter(
        F.col("films") >= major_from
    )
    return lookup_join(credits_df, major_studios_df, "studio", "left_semi").select(
        *credits_df.columns
    )


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all credits as a baseline for both tiers' statistics. Always returns one row."""
    return read_with_film_attributes(spark, data_dir, "studios").agg(
        F.avg("scaled_rating").alias("avg_rating"),
        stddev_or_zero("scaled_rating").alias("rating_variability"),
        F.count_distinct("id").alias("total_films"),
    )


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned ratings of all three platforms, linked or not, labelled by source."""
    combined_df = union_tables_by_role(
        read_clean_tables(spark, data_dir, *TITLED_SOURCES)
    )
    return combined_df.select(
        F.col("table_name").alias("source"), "title", "year", "rating"
    )


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct title and year pairs across all platforms."""
    return union_all(spark, data_dir).select("title", "year").distinct()


def grouped_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ratings of all films per platform and year, as a baseline for matched films."""
    ratings_df = union_all(spark, data_dir)
    return ratings_df.groupBy("source", "year").agg(F.avg("rating").alias("avg_rating"))


def grouped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matched films that contribute to each year of ``yearly_ratings``."""
    return (
        join_three_sources(spark, data_dir)
        .groupBy("year")
        .agg(F.count("*").alias("films"))
    )


def sample_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of ratings per platform and year (0 for one film)."""
    ratings_df = union_all(spark, data_dir)
    return ratings_df.groupBy("source", "year").agg(
        stddev_or_zero("rating").alias("rating_variability")
    )
