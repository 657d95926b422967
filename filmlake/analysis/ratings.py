"""Rating distributions, rankings and cross-platform agreement."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.films import flatten_ratings, rating_on
from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import compute_cumulative_counts
from filmlake.plans.cleaning import (
    clean_sources,
    read_clean_tables,
    union_tables_by_role,
)
from filmlake.plans.linking import link_full_matches
from filmlake.schemas import RATING_FIELDS, TITLED_SOURCES
from filmlake.sources.inputs import read_input, read_sources
from filmlake.sources.scratch import materialize_and_measure


def _read_fully_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_full_matches(
        clean_sources(read_sources(spark, data_dir, *TITLED_SOURCES))
    )


def get_top_films_by_year(documents: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` documents per year by mean rating, breaking ties by lowest id."""
    mean_rating = F.round(sum(map(rating_on, RATING_FIELDS)) / len(RATING_FIELDS), 6)
    rank_window = Window.partitionBy("release_year").orderBy(
        F.desc("consensus"), "letterboxd_id"
    )
    # Spark also applies the rank filter before the shuffle, so no task receives an entire year.
    return (
        documents.withColumn("consensus", mean_rating)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("release_year", "place", "letterboxd_id", "title", "consensus")
    )


def top_films_per_year(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Find each year's highest-rated films among the cleaned films rated on all platforms."""
    return get_top_films_by_year(_read_fully_linked(spark, data_dir), top_n)


def compute_agreement_by_year(documents: DataFrame) -> DataFrame:
    """Compute means, mean absolute difference and correlation per year and platform pair.

    Only films rated on both platforms are included.
    """
    pairs = [
        F.struct(F.lit(a), F.lit(b), rating_on(a), rating_on(b))
        for a, b in combinations(RATING_FIELDS, 2)
    ]
    both_have_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    # ``corr`` would fail the job on a constant column.
    correlation = F.try_divide(
        F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")
    )
    return (
        documents.select(
            F.inline(F.array(*pairs)).alias("platform_a", "platform_b", "a", "b"),
            "release_year",
        )
        .dropna()
        .groupBy("platform_a", "platform_b", "release_year")
        .agg(
            F.count("*").alias("films"),
            F.avg("a").alias("avg_a"),
            F.avg("b").alias("avg_b"),
            F.avg(F.abs(F.col("a") - F.col("b"))).alias("mean_abs_gap"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )


def platform_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure yearly rating agreement between each pair of platforms in the stored documents."""
    return compute_agreement_by_year(read_input(spark, data_dir, "film_docs"))


def compute_percentile_ranks(documents: DataFrame) -> DataFrame:
    """Compute, per fully rated film and platform, the fraction of those films rated lower."""
    platforms = ["letterboxd", "imdb", "rt"]
    films, metrics = materialize_and_measure(
        documents.select("letterboxd_id", *flatten_ratings()).toDF(
            "letterboxd_id", *platforms
        ),
        films=F.count("*"),
    )
    ratings = films.unpivot("letterboxd_id", platforms, "platform", "rating")
    cumulative_counts = compute_cumulative_counts(
        ratings, ["platform"], "rating"
    ).select("rating", "platform", "below")
    rank_cols = [
        (
            F.max(F.when(F.col("platform") == name, F.col("below"))) / metrics["films"]
        ).alias(f"{name}_standing")
        for name in platforms
    ]
    is_divisive = 2 * (F.max("below") - F.min("below")) >= metrics["films"]
    ranked = lookup_join(ratings, cumulative_counts, ["rating", "platform"])
    return ranked.groupBy("letterboxd_id").agg(
        *rank_cols, is_divisive.alias("divisive")
    )


def film_rating_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each film's three ratings to percentile ranks and flag divisive films.

    A film is divisive if any two of its percentile ranks differ by at least 0.5.
    """
    return compute_percentile_ranks(_read_fully_linked(spark, data_dir))


def _quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over ``compute_cumulative_counts`` rows."""
    position = probability * (F.col("total") - 1)
    low, high = (
        F.max(F.when(F.col("below") <= round_fn(position), F.col("rating")))
        for round_fn in (F.floor, F.ceil)
    )
    fraction = F.max(position - F.floor(position))
    return F.when(low == high, low).otherwise(low + fraction * (high - low))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and range of the cleaned ratings per platform and year.

    Uses cumulative counts because ``percentile`` buffers all values of a group in one task.
    """
    ratings = union_tables_by_role(read_clean_tables(spark, data_dir, *TITLED_SOURCES))
    group_cols = ["source", "year"]
    cumulative_counts = compute_cumulative_counts(
        ratings.withColumnRenamed("table_name", "source"), group_cols, "rating"
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        F.max("total").alias("films"),
        F.min("rating").alias("min_rating"),
        _quantile(0.25).alias("p25"),
        _quantile(0.5).alias("median"),
        _quantile(0.75).alias("p75"),
        F.max("rating").alias("max_rating"),
    )
