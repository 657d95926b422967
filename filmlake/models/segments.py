"""K-means segmentation of studios by genre mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import (
    SLICE_COLUMN,
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.traits import get_distinct_film_genres, with_studio_size
from filmlake.schemas import BASE_SOURCES
from filmlake.sources.concurrent import run_concurrently
from filmlake.sources.scratch import materialize, materialize_and_measure

_KMEANS_RUNS = 3


def build_genre_profiles(
    genres: DataFrame, credits: DataFrame, min_films: int
) -> DataFrame:
    """Return ``studio, films, profile`` with the share of each studio's films in each genre.

    A profile is a sorted array of ``place, share``, where ``place`` is the genre's unique index.
    """
    film_genres = materialize(get_distinct_film_genres(genres, lower=True))
    genre_names = slice_by_range(film_genres.select("genre").distinct(), [], ["genre"])
    genre_index = apply_sliced_windows(
        genre_names, [], ["genre"], place=sum_preceding(F.lit(1))
    ).drop(SLICE_COLUMN)
    indices_per_film = (
        lookup_join(film_genres, genre_index, "genre")
        .groupBy("id")
        .agg(F.collect_list("place"))
    )

    shares = F.collect_list(F.when(F.isnotnull("place"), F.struct("place", "share")))
    eligible_credits = with_studio_size(credits).filter(F.col("films") >= min_films)
    return (
        lookup_join(
            eligible_credits, indices_per_film.toDF("id", "places"), "id", "left"
        )
        .withColumn("place", F.explode_outer("places"))
        .groupBy("studio", "films", "place")
        .agg((F.count("*") / F.col("films")).alias("share"))
        .groupBy("studio", "films")
        .agg(F.sort_array(shares).alias("profile"))
    )


def _to_sparse_vector(size: int) -> Column:
    """Convert ``profile`` to a sparse ML vector via JSON, the only way that stays in the JVM."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        F.col("profile.place").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a ``segment`` column by clustering ``profile``, using the best of a few k-means runs."""
    profiles = materialize(profiles)
    points, metrics = materialize_and_measure(
        profiles.groupBy("profile").count().sortWithinPartitions("profile"),
        points=F.count("*"),
        size=F.max(F.array_max("profile.place")) + 1,
    )
    if metrics["points"] <= num_segments:
        segment = F.row_number().over(Window.orderBy("profile")) - 1
        return lookup_join(
            profiles, points.select("profile", segment.alias("segment")), "profile"
        )

    features = _to_sparse_vector(metrics["size"])
    weighted_points = materialize(points.select(features.alias("features"), "count"))

    def fit_kmeans(run_index: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            seed=seed + run_index,
        )
        # Small inputs need more initialization steps to sample enough distinct centroids.
        init_steps = 2 if metrics["points"] > 100 else 10
        return (
            kmeans.setInitSteps(init_steps)
            .setMaxIter(200)
            .setTol(1e-4)
            .fit(weighted_points)
        )

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return sum(map(bool, model.summary.clusterSizes)), -model.summary.trainingCost

    models = run_concurrently(profiles.sparkSession, range(_KMEANS_RUNS), fit_kmeans)
    return max(models.values(), key=score_model).transform(
        profiles.withColumn("features", features)
    )


def studio_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 6,
    min_films: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the studios with at least ``min_films`` films by their genre mix."""
    _, genres, credits = read_clean_tables(spark, data_dir, *BASE_SOURCES).values()
    profiles = build_genre_profiles(genres, credits, min_films)
    return assign_segments(profiles, segments, seed).select(
        "studio", "films", "segment"
    )
