"""Rating prediction, rating imputation and sentiment classification."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import POSITIVE, mean_genre_score, rating_on
from filmlake.functions.numbers import clamp
from filmlake.models.crossfit import (
    NUM_FOLDS,
    chance_learner,
    cross_fit,
    assign_fold,
    rating_learner,
)
from filmlake.models.encoding import target_encode_features, features_for
from filmlake.plans.traits import (
    classify_film_sentiment,
    get_distinct_film_genres,
    read_with_orphans,
)
from filmlake.schemas import CHILD_SOURCES
from filmlake.sources.inputs import read_input

log = logging.getLogger(__name__)


def _decades_since_2005() -> Column:
    return clamp(F.zeroifnull((F.col("release_year") - 2005.0) / 10), -10.0, 3.0)


def forecast_ratings(
    movies: DataFrame, genres: DataFrame, studios: DataFrame, first_new_year: int
) -> DataFrame:
    """Predict ratings for films from ``first_new_year`` onward, training on earlier films."""
    is_new = F.col("release_year") >= first_new_year
    # Exclude unscaled ratings, which would distort the model.
    label = F.when(
        ~is_new & F.col("scaled_rating").between(0, 1), F.col("scaled_rating")
    )
    films = movies.drop("name").withColumns(
        {"label": label, "fold": is_new.cast("int") - 1}
    )
    categoricals = {
        "genre": get_distinct_film_genres(genres, lower=True),
        "studio": studios,
    }
    examples = target_encode_features(
        films, categoricals, [_decades_since_2005()], folds=1
    )
    scored = cross_fit(examples, rating_learner, folds=1, features=features_for)

    actual = F.col("scaled_rating")
    predicted = F.col("prediction")
    baseline = F.lit(scored.filter(~is_new).agg(F.avg(actual)).first()[0])
    new_releases = scored.filter(is_new)
    errors = new_releases.agg(
        *[F.avg(F.abs(actual - estimate)) for estimate in (predicted, baseline)]
    )
    log.info(
        "mean absolute error: %s, against %s for always giving the mean",
        *errors.first(),
    )
    return new_releases.select(
        "id",
        "release_year",
        actual.alias("actual_rating"),
        predicted.alias("predicted_rating"),
    )


def predict_film_ratings(
    spark: SparkSession, data_dir: str, first_new_year: int = 2011
) -> DataFrame:
    """Predict the ratings of new releases from their year, genres and studios.

    The model trains on earlier years only. Its mean absolute error is logged alongside that of a
    baseline that always predicts the mean rating of those years.
    """
    tables = read_with_orphans(spark, data_dir, *CHILD_SOURCES)
    return forecast_ratings(*tables.values(), first_new_year)


def predict_sentiment(
    movies: DataFrame, genres: DataFrame, studios: DataFrame
) -> DataFrame:
    """Return each film's known sentiment and its predicted probability of being positive.

    The features are the film's studios, release year and rating.
    """
    label = (F.col("genre_category") == POSITIVE).cast("double")
    films = movies.drop("name").join(classify_film_sentiment(genres), "id", "left")
    examples = target_encode_features(
        films.withColumns({"label": label, "fold": assign_fold("id")}),
        {"studio": studios},
        [_decades_since_2005(), clamp(F.col("scaled_rating"))],
        NUM_FOLDS,
    )
    return cross_fit(examples, chance_learner, features=features_for).select(
        "id",
        F.col("genre_category").alias("known_category"),
        F.col("prediction").alias("positive_probability"),
    )


def classify_film_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a film is positive or fear-based without using its genres as features.

    This also covers films with no genres. A film's own label never leaks into its probability.
    """
    return predict_sentiment(
        *read_with_orphans(spark, data_dir, *CHILD_SOURCES).values()
    )


def imputed_rt_ratings(documents: DataFrame) -> DataFrame:
    """Return actual and predicted Rotten Tomatoes ratings per document.

    Only documents with a valid Letterboxd or IMDb rating are included.
    """

    def valid_rating(platform: str) -> Column:
        return F.when(rating_on(platform).between(0, 1), rating_on(platform))

    letterboxd = valid_rating("letterboxd")
    imdb = valid_rating("imdb_movies")
    mean_rating = (F.coalesce(letterboxd, imdb) + F.coalesce(imdb, letterboxd)) / 2
    features = [
        mean_rating,
        mean_rating**2,
        F.zeroifnull(letterboxd - imdb),
        _decades_since_2005(),
    ]
    for rating in (letterboxd, imdb):
        is_missing = rating.isNull().cast("double")
        features += [is_missing, is_missing * mean_rating]
    features.append(
        clamp(F.zeroifnull(mean_genre_score(F.col("genres.letterboxd"))), -1.0)
    )
    film_key = F.coalesce(
        F.col("letterboxd_id").cast("string"), "match_key", F.hex("doc_id")
    )
    examples = documents.filter(mean_rating.isNotNull()).select(
        "doc_id",
        valid_rating("rotten_tomatoes").alias("label"),
        assign_fold(film_key).alias("fold"),
        F.array(*features).alias("features"),
    )
    return cross_fit(examples, rating_learner).select(
        "doc_id",
        F.col("label").alias("actual_rating"),
        F.col("prediction").alias("predicted_rating"),
        F.coalesce("label", "prediction").alias("filled_rating"),
    )


def impute_rt_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing Rotten Tomatoes ratings by regression on the other platforms' ratings.

    Known ratings are predicted out of fold, by a model trained on no document of the same film.
    """
    return imputed_rt_ratings(read_input(spark, data_dir, "film_docs"))
