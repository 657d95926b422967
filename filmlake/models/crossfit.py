"""K-fold cross-fitting: out-of-fold predictions that avoid label leakage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import clamp
from filmlake.sources.concurrent import run_concurrently
from filmlake.sources.scratch import materialize_and_measure

NUM_FOLDS = 5

# Fits a model on ``features, label`` rows and returns a function that scores a feature array.
Learner = Callable[[DataFrame], Callable[[Column], Column]]


def assign_fold(*key_cols: Column | str, folds: int = NUM_FOLDS) -> Column:
    """Assign a fold by hashing the key columns, so that duplicate rows share the same fold."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(folds)).cast("int")


def mask_holdout_label(fold: int) -> Column:
    """Return the label, or null for rows in the held-out ``fold``."""
    return F.when(F.col("fold") != fold, F.col("label"))


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Column
) -> Column:
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = F.zip_with(features, weights, lambda value, weight: value * weight)
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


def rating_learner(training: DataFrame) -> Callable[[Column], Column]:
    """Fit a lightly regularized linear regression and return a scorer clamped to [0, 1]."""
    model = LinearRegression(regParam=1e-4, solver="normal").fit(training)
    return lambda features: clamp(_linear_predictor(model, features))


def chance_learner(training: DataFrame) -> Callable[[Column], Column]:
    """Fit a lightly regularized logistic regression and return a scorer for P(label = 1)."""
    model = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-5).fit(training)
    return lambda features: 1 / (1 + F.exp(-_linear_predictor(model, features)))


def cross_fit(
    examples: DataFrame,
    learner: Learner,
    folds: int = NUM_FOLDS,
    features: Callable[[int], str] = lambda fold: "features",
) -> DataFrame:
    """Add an out-of-fold ``prediction`` from a model trained on the other folds' labelled rows.

    ``examples`` must have a ``fold``, a nullable ``label`` in [0, 1], and an array of doubles in
    the column that ``features`` names for each held-out fold. Rows whose fold is outside
    ``range(folds)`` are used only for training. If the training labels are constant, the prediction
    is that value; if there are none, it is 0.5.
    """
    label_bound_aggs = {
        f"{name}_{fold}": agg_fn(mask_holdout_label(fold))
        for fold in range(folds)
        for name, agg_fn in (("low", F.min), ("high", F.max))
    }
    examples, label_bounds = materialize_and_measure(examples, **label_bound_aggs)

    def fit_fold(fold: int) -> Column:
        min_label = label_bounds[f"low_{fold}"]
        max_label = label_bounds[f"high_{fold}"]
        if min_label == max_label:
            return F.lit(0.5 if min_label is None else min_label)
        features_col = F.col(features(fold))
        training = examples.filter(mask_holdout_label(fold).isNotNull())
        return learner(
            training.select(array_to_vector(features_col).alias("features"), "label")
        )(features_col)

    scores = run_concurrently(examples.sparkSession, range(folds), fit_fold)
    fold_predictions = [
        F.when(F.col("fold") == fold, score) for fold, score in scores.items()
    ]
    return examples.withColumn("prediction", F.coalesce(*fold_predictions))
