"""Significance tests, confidence intervals and sensitivity analysis for the rating queries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis.questions import YEARLY_AVG_COLUMNS, find_exact_matches
from filmlake.functions.films import MAJOR, POSITIVE, SMALL, classify_studio_tier
from filmlake.functions.numbers import stddev_or_zero
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import (
    repartition_across_cores,
    create_literal_df,
    union_with_label,
)
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.traits import (
    summarize_film_studios,
    classify_film_sentiment,
    read_with_film_attributes,
    read_with_orphans,
    join_film_attributes,
)
from filmlake.schemas import CHILD_SOURCES, TITLED_SOURCES
from filmlake.sources.scratch import materialize

_RATINGS_PER_BATCH = 256


def compute_tier_stats_by_threshold(
    credits: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Compute tier statistics for several thresholds without shuffling rows once per threshold."""
    credits = materialize(credits.select("id", "studio", "scaled_rating"))
    studio_sizes = credits.groupBy("studio").agg(
        F.count("*").alias("films"), F.min("id").alias("first_id")
    )
    credits_with_size = lookup_join(credits, studio_sizes, "studio")
    group_cols = ["threshold", "studio_group"]
    exploded_thresholds = F.explode(F.lit(list(thresholds)))

    def classify_tier(films: str) -> Column:
        return classify_studio_tier(F.col(films), F.col("threshold"))

    placeholders = create_literal_df(
        credits.sparkSession, group_cols, product(thresholds, (MAJOR, SMALL))
    )
    rating_stats = (
        credits_with_size.withColumn("threshold", exploded_thresholds)
        .withColumn("studio_group", classify_tier("films"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.col("id") == F.col("first_id")).alias("studios"),
            F.avg("scaled_rating").alias("avg_rating"),
            stddev_or_zero("scaled_rating").alias("rating_variability"),
        )
    )
    # A film's smallest and largest studios determine which tiers it belongs to.
    film_counts = (
        credits_with_size.groupBy("id")
        .agg(F.min("films").alias("smallest"), F.max("films").alias("largest"))
        .withColumn("threshold", exploded_thresholds)
        .withColumn(
            "tiers",
            F.array_distinct(
                F.array(classify_tier("smallest"), classify_tier("largest"))
            ),
        )
        .select("threshold", F.explode("tiers").alias("studio_group"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("total_films"))
    )
    return rating_stats.join(film_counts, group_cols, "left").fillna({"total_films": 0})


def tier_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (2, 5, 10, 20, 50, 100, 1000),
) -> DataFrame:
    """Measure how sensitive the major vs. small studio comparison is to the tier threshold."""
    return compute_tier_stats_by_threshold(
        read_with_film_attributes(spark, data_dir, "studios"), thresholds
    )


def welch_test(films: DataFrame, in_group_a: Column) -> DataFrame:
    """Run Welch's t-test on ``scaled_rating`` for group a vs. the other films; return one row."""
    rating = F.col("scaled_rating")
    a = F.when(in_group_a, rating)
    b = F.when(~in_group_a, rating)
    se_sq_a, se_sq_b = (
        F.try_divide(F.var_samp(group), F.count(group)) for group in (a, b)
    )
    has_variance = (F.min(a) < F.max(a)) | (F.min(b) < F.max(b))
    se_sq_diff = F.when(has_variance, se_sq_a + se_sq_b)
    dof_denominator = F.try_divide(se_sq_a**2, F.count(a) - 1) + F.try_divide(
        se_sq_b**2, F.count(b) - 1
    )
    return films.agg(
        F.count(a).alias("films_a"),
        F.count(b).alias("films_b"),
        F.avg(a).alias("mean_a"),
        F.avg(b).alias("mean_b"),
        F.try_divide(F.avg(a) - F.avg(b), F.sqrt(se_sq_diff)).alias("t_statistic"),
        F.try_divide(se_sq_diff**2, dof_denominator).alias("degrees_of_freedom"),
    )


def rating_gap_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test two differences in mean rating for significance using Welch's t-test.

    ``mood`` compares positive with fear-based films. ``tier`` compares films that have a major
    studio with films that have only small ones.
    """
    movies, genres, studios = read_with_orphans(
        spark, data_dir, *CHILD_SOURCES
    ).values()
    film_moods = classify_film_sentiment(genres).join(movies, "id")
    film_tiers = summarize_film_studios(
        join_film_attributes(studios, movies), "scaled_rating"
    )
    tests = {
        "mood": welch_test(film_moods, F.col("genre_category") == POSITIVE),
        "tier": welch_test(film_tiers, F.col("has_major")),
    }
    return union_with_label(tests, "comparison")


def _resample(
    histogram: DataFrame, group_cols: list[str], replicates: int, seed: int
) -> DataFrame:
    """Draw a Poisson count (``copies``) for each histogram row and ``replicate``.

    Equal ratings need only one draw, because a sum of independent Poisson counts is also Poisson.
    """

    def draw_poisson_counts(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _RATINGS_PER_BATCH):
                chunk = batch.slice(start, _RATINGS_PER_BATCH)
                seeds, means = (
                    chunk["seed"].to_numpy().view(np.uint64),
                    chunk["copies"].to_numpy(),
                )
                counts = [
                    np.random.default_rng(row_seed).poisson(mean, replicates)
                    for row_seed, mean in zip(seeds, means)
                ]
                yield chunk.append_column("counts", pa.array(counts))

    seeded = histogram.withColumn(
        "seed", F.xxhash64(F.lit(seed), *group_cols, "rating")
    )
    resampled = seeded.mapInArrow(
        draw_poisson_counts, f"{seeded.schema.toDDL()}, counts array<bigint>"
    )
    return resampled.select(
        *group_cols, "rating", F.posexplode("counts").alias("replicate", "copies")
    )


def bootstrap_means(
    ratings: DataFrame, group_cols: list[str], replicates: int, seed: int
) -> DataFrame:
    """Compute ``films``, ``avg_rating`` and its 95% confidence interval (``low``, ``high``) per group.

    The Poisson bootstrap samples each row independently, so no task needs an entire group. Seeds
    are derived from the data, so the draws are deterministic across partitionings and retries.
    """
    rating, copies = F.col("rating"), F.col("copies")
    histogram = materialize(
        ratings.groupBy(*group_cols, "rating").agg(F.count("*").alias("copies"))
    )
    resampled = _resample(
        repartition_across_cores(histogram, *group_cols, "rating"),
        group_cols,
        replicates,
        seed,
    )
    weighted_mean = F.try_divide(F.sum(rating * copies), F.sum(copies))
    intervals = (
        resampled.groupBy(*group_cols, "replicate")
        .agg(F.round(weighted_mean, 12).alias("mean"))
        .groupBy(*group_cols)
        .agg(F.percentile("mean", [0.025, 0.975]).alias("ends"))
    )
    observed_stats = histogram.groupBy(*group_cols).agg(
        F.sum(copies).alias("films"),
        weighted_mean.alias("avg_rating"),
        F.min(rating).alias("least"),
        F.max(rating).alias("most"),
    )
    low, high = (F.least(F.greatest(F.col("ends")[i], "least"), "most") for i in (0, 1))
    return observed_stats.join(intervals, group_cols).select(
        *group_cols, "films", "avg_rating", low.alias("low"), high.alias("high")
    )


def bootstrap_yearly_intervals(
    spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each platform's mean in ``yearly_ratings``."""
    films = find_exact_matches(read_clean_tables(spark, data_dir, *TITLED_SOURCES))
    ratings = films.unpivot("year", list(YEARLY_AVG_COLUMNS), "platform", "rating")
    return bootstrap_means(ratings, ["year", "platform"], replicates, seed)
