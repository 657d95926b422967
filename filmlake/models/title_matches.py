"""Supervised record linkage between base films and external records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import finite_or_null
from filmlake.functions.text import folded_words, jaccard, trigrams
from filmlake.models.crossfit import chance_learner, cross_fit, assign_fold
from filmlake.operators.reshape import repartition_across_cores
from filmlake.sources.inputs import read_input

# Sequel numbers written as digits, Roman numerals or words.
_SEQUEL_NUMBER_PATTERN = r"\b(\d+|ii|iii|iv|v|vi|vii|viii|ix|two|three|four|five)\b"
# Articles, which catalogues move or drop, and "3d", which only marks an edition.
_STOP_WORD_PATTERN = r"\b(?:the|a|an|3d)\b"

_SIDES = ("left", "right")


def _normalize_title(title_col: str) -> Column:
    without_parentheticals = F.regexp_replace(title_col, r"\([^()]*\)", " ")
    return F.regexp_replace(
        folded_words(without_parentheticals), _STOP_WORD_PATTERN, ""
    )


def add_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` array that compares each pair's titles, years, studios and ratings."""

    def pair_columns(suffix: str) -> list[Column]:
        return [F.col(f"{side}_{suffix}") for side in _SIDES]

    normalized = pairs
    for side in _SIDES:
        title = F.col(f"{side}_core")
        normalized = normalized.withColumn(
            f"{side}_core", _normalize_title(f"{side}_title")
        ).withColumns(
            {
                f"{side}_letters": F.replace(title, F.lit(" ")),
                f"{side}_words": F.array_remove(F.split(title, " "), ""),
                f"{side}_parts": F.regexp_extract_all(
                    title, F.lit(_SEQUEL_NUMBER_PATTERN)
                ),
                f"{side}_company": trigrams(folded_words(f"{side}_studio")),
            }
        )
    comparisons = normalized.withColumns(
        {
            "edits": F.levenshtein(*pair_columns("letters")),
            "years": F.abs(F.col("left_year").cast("double") - F.col("right_year")),
            "ratings": finite_or_null(
                F.abs(F.col("left_rating") - F.col("right_rating"))
            ),
            "studios": jaccard(*pair_columns("company")),
        }
    )
    edit_distance, year_diff, rating_diff, studio_similarity = map(
        F.col, ("edits", "years", "ratings", "studios")
    )
    same_sequel_number = F.col("left_parts") == F.col("right_parts")
    feature_exprs = [
        F.try_divide(
            edit_distance, F.greatest(*map(F.length, pair_columns("letters")))
        ),
        edit_distance == 0,
        edit_distance <= 2,
        jaccard(*pair_columns("words")),
        same_sequel_number,
        year_diff == 0,
        year_diff <= 1,
        year_diff <= 2,
        same_sequel_number & (edit_distance <= 2) & (year_diff <= 2),
        F.when(rating_diff > 0.5, 0.5).otherwise(rating_diff),
        studio_similarity,
        *[
            metric.isNull()
            for metric in (edit_distance, year_diff, rating_diff, studio_similarity)
        ],
    ]
    features = F.array(*[F.zeroifnull(expr.cast("double")) for expr in feature_exprs])
    return comparisons.select(*pairs.columns, features.alias("features"))


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Predict each pair's match probability out of fold, with folds grouped by title pair."""
    examples = add_pair_features(repartition_across_cores(pairs, "pair_id")).select(
        "pair_id",
        "same_film",
        "features",
        F.col("same_film").cast("double").alias("label"),
        assign_fold("left_title", "right_title").alias("fold"),
    )
    return cross_fit(examples, chance_learner).select(
        "pair_id",
        "same_film",
        F.col("prediction").alias("match_probability"),
        (F.col("prediction") >= 0.5).alias("predicted_match"),
    )


def learn_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a match classifier on the labelled candidate pairs and score every pair."""
    return score_pairs(read_input(spark, data_dir, "title_pairs"))
