"""Mood and tier labels, and accessors for the nested fields of a film document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.schemas import MAJOR_STUDIO_MIN_FILMS, RATING_FIELDS

POSITIVE = "emotionally_positive"
FEARFUL = "fear_based"
NEUTRAL = "neutral"
MAJOR, SMALL = "major", "small"


def classify_mood(score: Column) -> Column:
    """Classify a genre score by its sign; zero and missing scores are neutral."""
    return (
        F.when(nan_as_null(score) > 0, POSITIVE)
        .when(score < 0, FEARFUL)
        .otherwise(NEUTRAL)
    )


def mean_genre_score(genres: Column) -> Column:
    """Average the non-null scores in an array of genre structs; null if there are none."""
    scores = F.array_compact(genres["genre_score"])
    total = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, score: acc + score)
    return F.try_divide(total, F.size(scores))


def build_genre_summary(mean_score: Column) -> Column:
    """Build a document's ``genre_summary`` struct. The category is based on the unrounded mean."""
    return F.struct(
        F.bround(mean_score, 4).alias("avg_genre_score"),
        classify_mood(mean_score).alias("category"),
    )


def classify_studio_tier(
    films: Column, major_from: Column | int = MAJOR_STUDIO_MIN_FILMS
) -> Column:
    """Classify a studio as major if it has at least ``major_from`` films, otherwise as small."""
    return F.when(films >= major_from, MAJOR).otherwise(SMALL)


def rating_on(platform: str) -> Column:
    """Return a document's rating on a platform; null if the source is missing or unrated."""
    return nan_as_null(f"ratings.{platform}.{RATING_FIELDS[platform]}")


def flatten_ratings() -> list[Column]:
    """Return a document's three ratings as top-level columns."""
    return [
        rating_on("letterboxd").alias("letterboxd_rating"),
        rating_on("imdb_movies").alias("imdb_rating"),
        rating_on("rotten_tomatoes").alias("rt_rating"),
    ]


def has_source(platform: str) -> Column:
    """Return a document's stored source flag for a platform."""
    return F.col(f"source_flags.has_{platform}")


def has_all_sources() -> Column:
    """Check whether a document's source flags are set for all three platforms."""
    return (
        has_source("letterboxd")
        & has_source("imdb_movies")
        & has_source("rotten_tomatoes")
    )
