"""Film attributes derived from cleaned genres and studios: mood, genre names and studio tiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import NEUTRAL, classify_mood
from filmlake.functions.text import trimmed
from filmlake.operators.joins import lookup_join
from filmlake.plans.cleaning import to_table_schema, clean_keeping_orphans
from filmlake.schemas import MAJOR_STUDIO_MIN_FILMS, Tables
from filmlake.sources.inputs import read_sources


def join_film_attributes(
    child_df: DataFrame, movies: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Add the film's ``release_year`` and ``scaled_rating`` to each child row.

    Stored tables that are ``bucketed`` the same way have no skewed id and join without a shuffle.
    """
    films = movies.select("id", "release_year", "scaled_rating")
    return (
        child_df.join(films, "id") if bucketed else lookup_join(child_df, films, "id")
    )


def read_with_orphans(spark: SparkSession, data_dir: str, *child_names: str) -> Tables:
    """Read and clean ``movies`` and the given child tables, keeping orphaned child rows.

    This avoids a redundant join for plans that join the child tables to their films anyway.
    """
    cleaned = clean_keeping_orphans(
        read_sources(spark, data_dir, "movies", *child_names)
    )
    return {name: to_table_schema(df, name) for name, df in cleaned.items()}


def read_with_film_attributes(
    spark: SparkSession, data_dir: str, child_name: str
) -> DataFrame:
    """Read cleaned genres or studios, joined with their film's year and rating."""
    movies, child_df = read_with_orphans(spark, data_dir, child_name).values()
    return join_film_attributes(child_df, movies)


def classify_film_sentiment(genres: DataFrame) -> DataFrame:
    """Return ``id, genre_category`` by the sign of the mean score, excluding neutral films."""
    classified_df = genres.groupBy("id").agg(
        classify_mood(F.avg("genre_score")).alias("genre_category")
    )
    return classified_df.filter(F.col("genre_category") != NEUTRAL)


def get_distinct_film_genres(genres: DataFrame, lower: bool = False) -> DataFrame:
    """Return one row per film and trimmed, non-blank genre, without the score."""
    genre_name = F.lower(trimmed("genre")) if lower else trimmed("genre")
    normalized_df = genres.drop("genre_score").withColumn("genre", genre_name)
    return normalized_df.filter(F.col("genre").isNotNull()).distinct()


def count_films_per_studio(credits: DataFrame) -> DataFrame:
    """Return ``studio, films`` counts. ``credits`` must be unique by film and studio."""
    return credits.groupBy("studio").agg(F.count("id").alias("films"))


def with_studio_size(credits: DataFrame) -> DataFrame:
    """Add the studio's film count to each credit as ``films``."""
    return lookup_join(credits, count_films_per_studio(credits), "studio")


def summarize_film_studios(
    credits: DataFrame,
    *extra_columns: str,
    major_min_films: int = MAJOR_STUDIO_MIN_FILMS,
) -> DataFrame:
    """Return ``id, studio_count, has_major, has_small`` for every film with a studio."""
    return (
        with_studio_size(credits)
        .groupBy("id", *extra_columns)
        .agg(
            F.count("*").alias("studio_count"),
            (F.max("films") >= major_min_films).alias("has_major"),
            (F.min("films") < major_min_films).alias("has_small"),
        )
    )
