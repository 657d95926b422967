"""Test that the models and community detection recover known structure from synthetic data.

The data has six communities of three studios, each with its own genre, mood and rating level,
mixed with dirty records.
"""

import math
import random

import numpy as np
import pytest

from filmlake import models, network
from tests.brute_force import group_by_key
from tests.support import collect_sorted_rows, write_tables

NUM_COMMUNITIES = 6
FILM_IDS = range(480)
NO_STUDIO, NO_GENRE = 1000, 1001


def planted_rating(film_id):
    return 0.2 + 0.1 * (film_id % NUM_COMMUNITIES)


def document(doc_id, base, imdb, rt):
    ratings = {
        "letterboxd": {"scaled_rating": base},
        "imdb_movies": imdb and {"scaled_score": imdb},
        "rotten_tomatoes": {"scaled_audience_rating": rt},
    }
    return {"doc_id": doc_id, "ratings": ratings}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(3)
    movies = [
        (f, "F", 1998.0 + f // 30, planted_rating(f) + rng.gauss(0, 0.01))
        for f in FILM_IDS
    ]
    genres = [(f, (-1.0) ** f, f"Genre {f % NUM_COMMUNITIES}") for f in FILM_IDS]
    studios = [
        (f, f"{f % NUM_COMMUNITIES}{suffix}")
        for f in FILM_IDS
        for suffix in rng.sample("abc", 2)
    ]
    documents = [
        document(f, planted_rating(f), planted_rating(f), 1.5 * planted_rating(f) - 0.2)
        for f in FILM_IDS
    ]

    movies += [
        (NO_STUDIO, "", 2013.0, 0.5),
        (NO_GENRE, " ", 2000.0, 87.0),
        (0, "F", 2000.0, 1.0),
    ]
    movies += [(None, "F", 2000.0, 0.5), (1002, "F", math.nan, 0.5)]
    genres += [(0, None, "Genre 3"), (0, 1.0, " genre 0"), (None, 1.0, "Genre 0")]
    studios += [
        (NO_GENRE, "0a"),
        (NO_GENRE, "0a"),
        (2, None),
        (9999, "0a"),
        (9999, "1a"),
    ]
    documents += [document(1000, 0.6, None, math.nan), document(1001, 4.5, None, 0.5)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        raw_movies=movies,
        raw_genres=genres,
        raw_studios=studios,
        film_docs=[*documents, {"doc_id": 1002}],
    )


def assert_communities_recovered(assignments_df):
    actual = sorted(
        map(sorted, group_by_key(collect_sorted_rows(assignments_df)).values())
    )
    assert actual == [
        [f"{community}{suffix}" for suffix in "abc"]
        for community in range(NUM_COMMUNITIES)
    ]


def test_community_detection_recovers_planted_communities(spark, planted):
    assert_communities_recovered(
        network.studio_communities(spark, planted).select("community", "studio")
    )


def test_segmentation_recovers_planted_communities(spark, planted):
    assert_communities_recovered(
        models.studio_segments(spark, planted).select("segment", "studio")
    )


def test_predictions_match_planted_ratings(spark, planted):
    predictions = collect_sorted_rows(models.predict_film_ratings(spark, planted))
    actual = {film_id: prediction for film_id, *_, prediction in predictions}
    assert actual.pop(NO_STUDIO) == pytest.approx(
        np.mean([planted_rating(f) for f in FILM_IDS]), abs=0.02
    )
    assert actual == pytest.approx(
        {film_id: planted_rating(film_id) for film_id in FILM_IDS[390:]}, abs=0.02
    )


def test_mood_classifier_recovers_planted_labels(spark, planted):
    actual = {
        film_id: prob
        for film_id, _, prob in collect_sorted_rows(
            models.classify_film_mood(spark, planted)
        )
    }
    assert actual.pop(NO_GENRE) > 0.5 and 0 < actual.pop(NO_STUDIO) < 1
    assert actual == pytest.approx(
        {film_id: 1 - film_id % 2 for film_id in FILM_IDS}, abs=0.1
    )


def test_imputation_recovers_linear_relationship(spark, planted):
    actual = {
        doc_id: rating
        for doc_id, _, rating, _ in collect_sorted_rows(
            models.impute_rt_ratings(spark, planted)
        )
    }
    expected = {
        film_id: 1.5 * planted_rating(film_id) - 0.2 for film_id in FILM_IDS
    } | {1000: 0.7}
    assert actual == pytest.approx(expected, abs=0.01)


def test_title_match_accuracy(spark, awkward):
    scored_pairs = collect_sorted_rows(models.learn_title_matches(spark, awkward))
    assert (
        np.mean(
            [
                label == prediction
                for _, label, _, prediction in scored_pairs
                if label is not None
            ]
        )
        > 0.9
    )
