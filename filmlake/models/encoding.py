"""Target encoding of a film's studios or genres into a fixed number of features.

A model with one weight per studio would grow with the data. Instead, each studio is encoded from
the labels of its other films, which needs only an aggregation and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.models.crossfit import mask_holdout_label
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.schemas import Tables
from filmlake.sources.scratch import materialize, materialize_and_measure

# Additive smoothing: shrink a category's effect as if it had this many extra mean-labelled films.
_SMOOTHING_WEIGHT = 3


def features_for(fold: int) -> str:
    """Return the ``target_encode_features`` column name for the model that holds out ``fold``."""
    return f"features_{fold}"


def target_encode_features(
    films: DataFrame,
    categoricals: Tables,
    numeric_features: Sequence[Column],
    folds: int,
) -> DataFrame:
    """Add one feature array per fold to films with ``id, label, fold``.

    ``categoricals`` holds one table of ``id`` and category per categorical feature. Each array
    contains the ``numeric_features`` and, per categorical feature, the sum and weighted mean of
    the film's category effects. To prevent target leakage, the encoding excludes the labels of
    the held-out fold and the film's own label.
    """
    films, label_means = materialize_and_measure(
        films,
        **{f"mean_{fold}": F.avg(mask_holdout_label(fold)) for fold in range(folds)},
    )
    film_categories = union_with_label(
        {kind: df.toDF("id", "trait") for kind, df in categoricals.items()}, "kind"
    )
    labelled = materialize(
        lookup_join(film_categories, films.select("id", "label", "fold"), "id")
    )

    category_aggs = []
    film_aggs = []
    feature_arrays = {}
    for fold in range(folds):
        residual = mask_holdout_label(fold) - (label_means[f"mean_{fold}"] or 0.0)
        category_aggs += [
            F.sum(residual).alias(f"excess_{fold}"),
            F.count(residual).alias(f"films_{fold}"),
        ]
        other_film_count = F.col(f"films_{fold}") - residual.isNotNull().cast("int")
        effect = (F.col(f"excess_{fold}") - F.zeroifnull(residual)) / (
            other_film_count + _SMOOTHING_WEIGHT
        )
        weight = other_film_count / (other_film_count + _SMOOTHING_WEIGHT)
        encodings = {}
        for kind in categoricals:
            is_kind = F.col("kind") == kind
            effect_sum = F.sum(F.when(is_kind, effect))
            encodings[f"{kind}_sum_{fold}"] = effect_sum
            encodings[f"{kind}_mean_{fold}"] = effect_sum / (
                F.sum(F.when(is_kind, weight)) + 0.5
            )
        film_aggs += [value.alias(name) for name, value in encodings.items()]
        feature_arrays[features_for(fold)] = F.array(
            *numeric_features, *map(F.zeroifnull, encodings)
        )

    category_stats = labelled.groupBy("trait", "kind").agg(*category_aggs)
    film_encodings = (
        lookup_join(labelled, category_stats, ["trait", "kind"])
        .groupBy("id")
        .agg(*film_aggs)
    )
    return (
        films.join(film_encodings, "id", "left")
        .withColumns(feature_arrays)
        .select(*films.columns, *feature_arrays)
    )
