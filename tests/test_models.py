"""Test models against exact solutions or held-out accuracy, and check for label leakage."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake import models
from filmlake.models.predictions import (
    forecast_ratings,
    imputed_rt_ratings,
    predict_sentiment,
)
from filmlake.models.segments import assign_segments, build_genre_profiles
from filmlake.models.title_matches import score_pairs
from filmlake.plans.traits import read_with_orphans
from filmlake.sources.inputs import read_input
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, reference_sql_rows


def test_factor_model_matches_exact_ridge_solution(spark, awkward):
    movies = reference_sql_rows(
        awkward, "kept_movies", "id", "release_year", "scaled_rating"
    )
    films = {
        film_id: (year, rating) for film_id, year, rating in movies if 0 <= rating <= 1
    }
    features = {
        film_id: Counter(intercept=1, year=year - 2005)
        for film_id, (year, _) in films.items()
    }
    for film_id, studio_size in reference_sql_rows(
        awkward, "rated_credits", "id", "films"
    ):
        if film_id in films:
            features[film_id]["studio_count"] += 1
            features[film_id]["has_major"] |= studio_size >= 20
    for film_id, genre in reference_sql_rows(awkward, "rated_genres", "id", "genre"):
        if film_id in films:
            features[film_id][f"genre:{genre.lower()}"] = 1
    terms = sorted(set().union(*features.values()))
    design_matrix = np.array(
        [[features[film_id][term] for term in terms] for film_id in films], float
    )
    targets = np.array([rating for _, rating in films.values()])
    coefficients = brute_force.fit_ridge(
        design_matrix, targets, [term != "intercept" for term in terms]
    )
    expected = list(
        zip(terms, (design_matrix != 0).sum(0).tolist(), coefficients.tolist())
    )
    assert_same_rows(models.rating_factor_model(spark, awkward), expected)


@pytest.mark.parametrize("data", ["awkward", "tiny"])
def test_studio_effects_match_exact_ridge_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    credits = reference_sql_rows(
        data_dir, "rated_credits", "id", "scaled_rating", "studio"
    )
    studios_by_film = brute_force.group_by_key(
        ((f, rating), s) for f, rating, s in credits if 0 <= rating <= 1
    )
    studios = sorted(set().union(*studios_by_film.values()))
    design_matrix = np.array(
        [
            [studio in film_studios for studio in studios]
            for film_studios in studios_by_film.values()
        ],
        float,
    )
    ratings = np.array([rating for _, rating in studios_by_film])
    effects = brute_force.fit_ridge(
        design_matrix, ratings - ratings.mean(), [5] * len(studios)
    )
    names, film_counts, means, adjusted_means = zip(
        *collect_sorted_rows(models.studio_rating_effects(spark, data_dir))
    )
    assert list(names) == studios and list(film_counts) == design_matrix.sum(0).tolist()
    assert means == pytest.approx(ratings @ design_matrix / design_matrix.sum(0))
    assert adjusted_means == pytest.approx(effects + ratings.mean(), abs=2e-7)


def test_forecast_beats_mean_baseline(spark, sample, caplog):
    caplog.set_level("INFO", "filmlake")
    movies = reference_sql_rows(
        sample, "kept_movies", "id", "release_year", "scaled_rating"
    )
    train_mean = np.mean([rating for _, year, rating in movies if year <= 2010])
    rows = collect_sorted_rows(models.predict_film_ratings(spark, sample))
    assert [row[:3] for row in rows] == [film for film in movies if film[1] > 2010]
    actual, predicted = np.array(rows)[:, 2:].T
    assert (
        np.abs(actual - predicted).mean() <= 0.88 * np.abs(actual - train_mean).mean()
    )
    assert "for always giving the mean" in caplog.text


def test_sentiment_classifier_auc_beats_chance(spark, sample):
    rows = collect_sorted_rows(models.classify_film_mood(spark, sample))
    labels = dict(reference_sql_rows(sample, "rated_moods", "id", "genre_category"))
    films = reference_sql_rows(sample, "kept_movies", "id")
    assert [row[:2] for row in rows] == [
        (film_id, labels.get(film_id)) for (film_id,) in films
    ]
    positive_scores, negative_scores = (
        [probability for _, label, probability in rows if label == category]
        for category in ("emotionally_positive", "fear_based")
    )
    assert brute_force.area_under_curve(positive_scores, negative_scores) >= 0.62


def test_imputed_ratings_beat_mean_baseline(spark, sample):
    rows = collect_sorted_rows(models.impute_rt_ratings(spark, sample))
    assert all(
        filled == (prediction if observed is None else observed)
        for _, observed, prediction, filled in rows
    )
    actual, predicted = np.array([row[1:3] for row in rows if row[1] is not None]).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.65 * np.abs(actual - actual.mean()).mean()
    )


def test_title_matcher_meets_f1_threshold(spark, sample):
    rows = collect_sorted_rows(models.learn_title_matches(spark, sample))
    confusion_matrix = Counter((label, predicted) for _, label, _, predicted in rows)
    errors = confusion_matrix[True, False] + confusion_matrix[False, True]
    assert (
        2 * confusion_matrix[True, True] / (2 * confusion_matrix[True, True] + errors)
        >= 0.9
    )


def scores(result_df, column):
    scores_by_id = dict(
        collect_sorted_rows(result_df.select(result_df.columns[0], column))
    )
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    return scores_by_id


def test_held_out_ratings_do_not_leak_into_forecast(spark, awkward):
    movies_df, *child_dfs = read_with_orphans(
        spark, awkward, "genres", "studios"
    ).values()
    new_rating = F.expr("if(release_year > 2010, 7, scaled_rating)")
    rerated_df = movies_df.withColumn("scaled_rating", new_rating)
    before, after = (
        scores(forecast_ratings(df, *child_dfs, 2011), "predicted_rating")
        for df in (movies_df, rerated_df)
    )
    assert before and after == pytest.approx(before, abs=1e-9)


def test_film_genres_do_not_leak_into_own_sentiment_probability(spark, awkward):
    movies_df, genres_df, studios_df = read_with_orphans(
        spark, awkward, "genres", "studios"
    ).values()
    (film_id,), *_ = reference_sql_rows(awkward, "rated_moods", "id")
    flipped_df = genres_df.withColumn(
        "genre_score", F.expr(f"if(id = {film_id}, -1, 1) * genre_score")
    )
    before, after = (
        scores(predict_sentiment(movies_df, df, studios_df), "positive_probability")
        for df in (genres_df, flipped_df)
    )
    assert after[film_id] == pytest.approx(before[film_id], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-4)


def test_document_rating_does_not_leak_into_own_prediction(spark, awkward):
    documents_df = read_input(spark, awkward, "film_docs")
    before = scores(imputed_rt_ratings(documents_df), "predicted_rating")
    target_id = min(before)
    high_rating = F.struct(F.lit(0.99).alias("scaled_audience_rating"))
    modified_ratings = F.col("ratings").withField("rotten_tomatoes", high_rating)
    ratings = F.when(F.col("doc_id") == target_id, modified_ratings).otherwise(
        F.col("ratings")
    )
    after = scores(
        imputed_rt_ratings(documents_df.withColumn("ratings", ratings)),
        "predicted_rating",
    )
    assert after[target_id] == pytest.approx(before[target_id], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-4)


def test_pair_label_does_not_leak_into_own_score(spark, awkward):
    pairs_df = read_input(spark, awkward, "title_pairs")
    flipped_label = F.expr("if(pair_id = 0, same_film IS NOT TRUE, same_film)")
    flipped_df = pairs_df.withColumn("same_film", flipped_label)
    before, after = (
        scores(score_pairs(df), "match_probability") for df in (pairs_df, flipped_df)
    )
    assert after[0] == pytest.approx(before[0], abs=1e-9)
    assert after != pytest.approx(before, abs=1e-4)


def test_single_pair_gets_neutral_probability(spark, folder_with):
    data_dir = folder_with(title_pairs=[{"pair_id": 1, "same_film": False}])
    assert collect_sorted_rows(models.learn_title_matches(spark, data_dir)) == [
        (1, False, 0.5, True)
    ]


def test_segments_have_low_within_cluster_variance(spark, sample):
    genre_rows = reference_sql_rows(sample, "rated_genres", "genre", "id")
    films_by_genre = brute_force.group_by_key(
        (genre.lower(), film_id) for genre, film_id in genre_rows
    )
    films_by_studio = brute_force.group_by_key(
        reference_sql_rows(sample, "kept_studios", "studio", "id")
    )
    rows = collect_sorted_rows(models.studio_segments(spark, sample))
    expected_sizes = [
        (studio, len(film_ids))
        for studio, film_ids in films_by_studio.items()
        if len(film_ids) >= 5
    ]
    assert [row[:2] for row in rows] == expected_sizes
    profiles = np.array(
        [
            [len(films_by_studio[s] & g) / n for g in films_by_genre.values()]
            for s, n, _ in rows
        ]
    )
    segments = np.array([segment for *_, segment in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert (assigned_distances <= distances.min(1) + 1e-12).mean() >= 0.95
    assert assigned_distances.sum() <= 0.65 * ((profiles - profiles.mean(0)) ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 6, 7])
def test_segment_count_is_min_of_k_and_distinct_profiles(spark, distinct):
    profiles = [([(0, 1 / 3**n)] if n else [],) for n in range(distinct)] * 2
    schema = "profile array<struct<place: long, share: double>>"
    result_df = assign_segments(spark.createDataFrame(profiles, schema), 6, 0)
    assignments = collect_sorted_rows(result_df.select("profile", "segment").distinct())
    assert len(assignments) == distinct and {s for _, s in assignments} == set(
        range(min(distinct, 6))
    )


def test_each_genre_has_unique_feature_index(spark):
    films_df = spark.range(2000).selectExpr(
        "id", "string(id) AS genre", "string(id) AS studio"
    )
    profiles_df = build_genre_profiles(
        films_df.drop("studio"), films_df.drop("genre"), min_films=1
    )
    assert profiles_df.select("profile").distinct().count() == 2000
