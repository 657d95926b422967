"""Ridge regression models that jointly estimate the effects of film attributes on ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.ridge import solve_ridge
from filmlake.plans.traits import (
    summarize_film_studios,
    get_distinct_film_genres,
    read_with_film_attributes,
    read_with_orphans,
    join_film_attributes,
)
from filmlake.schemas import CHILD_SOURCES
from filmlake.sources.scratch import materialize

_BASE_YEAR = 2005


def _has_valid_scaled_rating() -> Column:
    return F.col("scaled_rating").between(0, 1)


def fit_factor_coefficients(
    movies: DataFrame, genres: DataFrame, studios: DataFrame, penalty: float
) -> DataFrame:
    """Fit a ridge regression on the ratings in [0, 1] and return ``term, films, coefficient``."""
    factors = {
        "intercept": F.lit(1.0),
        "year": F.col("release_year") - _BASE_YEAR,
        "studio_count": F.zeroifnull("studio_count"),
        "has_major": F.zeroifnull(F.col("has_major").cast("int")),
    }
    exploded_factors = F.explode(
        F.map_from_arrays(F.lit(list(factors)), F.array(*factors.values()))
    )
    enriched_movies = movies.join(
        summarize_film_studios(join_film_attributes(studios, movies)), "id", "left"
    )
    genre_terms = join_film_attributes(
        get_distinct_film_genres(genres, lower=True), movies
    ).select("id", "scaled_rating", F.concat(F.lit("genre:"), "genre"), F.lit(1.0))
    entries = (
        enriched_movies.select("id", "scaled_rating", exploded_factors)
        .union(genre_terms)
        .filter(_has_valid_scaled_rating())
    )
    design_matrix = materialize(entries.toDF("example", "target", "term", "value"))
    value = F.col("value")
    term_stats = design_matrix.groupBy("term").agg(
        F.count_if(value != 0).alias("films"),
        F.sum(value * value).alias("squares"),
        F.sum(value * F.col("target")).alias("moment"),
        F.when(F.col("term") == "intercept", 0.0).otherwise(penalty).alias("penalty"),
    )
    return solve_ridge(design_matrix, term_stats).select("term", "films", "coefficient")


def rating_factor_model(
    spark: SparkSession, data_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Jointly estimate the effects of release year, genres and studios on a film's rating.

    The terms are ``intercept``, ``year`` (since 2005), ``studio_count``, ``has_major`` and one
    ``genre:<name>`` per genre. ``films`` counts the films for which a term is nonzero.
    """
    tables = read_with_orphans(spark, data_dir, *CHILD_SOURCES)
    return fit_factor_coefficients(*tables.values(), penalty)


def compute_adjusted_studio_ratings(credits: DataFrame, penalty: float) -> DataFrame:
    """Return each studio's mean rating and adjusted rating (global mean plus studio effect)."""
    valid_credits = credits.filter(_has_valid_scaled_rating()).select(
        "id", "studio", "scaled_rating"
    )
    design_matrix = materialize(
        valid_credits.toDF("example", "term", "rating")
    ).withColumn("value", F.lit(1.0))
    global_mean = (
        design_matrix.select("example", "rating")
        .distinct()
        .agg(F.avg("rating"))
        .first()[0]
        or 0.0
    )
    term_stats = design_matrix.groupBy("term").agg(
        F.count("*").alias("squares"),
        F.avg("rating").alias("avg_rating"),
        F.sum(F.col("rating") - global_mean).alias("moment"),
        F.lit(penalty).alias("penalty"),
    )
    return solve_ridge(design_matrix, term_stats).select(
        F.col("term").alias("studio"),
        F.col("squares").alias("films"),
        "avg_rating",
        (F.col("coefficient") + global_mean).alias("adjusted_rating"),
    )


def studio_rating_effects(
    spark: SparkSession, data_dir: str, penalty: float = 5.0
) -> DataFrame:
    """Estimate each studio's effect on ratings, controlling for its co-producers.

    The L2 ``penalty`` shrinks studios with few films toward the global mean.
    """
    return compute_adjusted_studio_ratings(
        read_with_film_attributes(spark, data_dir, "studios"), penalty
    )
