"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import trimmed
from filmlake.plans.linking import union_keyed_titles
from filmlake.plans.traits import (
    get_distinct_film_genres,
    read_with_film_attributes,
    read_with_orphans,
    join_film_attributes,
)
from filmlake.schemas import TITLED_SOURCES
from filmlake.sources.inputs import read_source, read_sources

# Sketches of 2**15 entries have a standard error of about 0.6%.
_LOG_SKETCH_SIZE = 15


def approx_studio_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active studios per year and per trailing five-year window.

    Each year gets one HyperLogLog sketch, which is merged into those of the next four years.
    """
    # Hash first so that empty names, which the sketch would skip, are counted.
    sketch = F.hll_sketch_agg(F.xxhash64("studio"), _LOG_SKETCH_SIZE)
    release_year = F.col("release_year")
    is_release_year = release_year == F.col("year")
    return (
        read_with_film_attributes(spark, data_dir, "studios")
        .groupBy(release_year)
        .agg(F.count("*").alias("credits"), sketch.alias("sketch"))
        .withColumn("year", F.explode(F.sequence(release_year, release_year + 4)))
        .groupBy("year")
        .agg(
            F.max(F.when(is_release_year, F.col("credits"))).alias("credits"),
            F.max(F.when(is_release_year, F.hll_sketch_estimate("sketch"))).alias(
                "studios"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("studios_5y"),
        )
        .filter(F.isnotnull("credits"))
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many match keys each pair of platforms shares, without joining them.

    Theta sketches support intersection, so a single pass over the titles is enough.
    """
    titles = union_keyed_titles(read_sources(spark, data_dir, *TITLED_SOURCES))
    sketches = [
        F.theta_sketch_agg(
            F.when(F.col("source") == source, F.col("match_key")), _LOG_SKETCH_SIZE
        ).alias(source)
        for source in TITLED_SOURCES
    ]

    def estimate_overlap(a: str, b: str) -> Column:
        key_counts = [F.theta_sketch_estimate(a), F.theta_sketch_estimate(b)]
        shared_count = F.least(
            F.theta_sketch_estimate(F.theta_intersection(a, b)), *key_counts
        )
        return F.struct(F.lit(a), F.lit(b), *key_counts, shared_count)

    pairs = F.array(
        *[estimate_overlap(a, b) for a, b in combinations(TITLED_SOURCES, 2)]
    )
    columns = ["source_a", "source_b", "keys_a", "keys_b", "shared_keys"]
    return titles.agg(*sketches).select(F.inline(pairs).alias(*columns))


def approx_rating_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate rating quantiles per genre, with a relative rank error of at most 0.1%."""
    movies, genres = read_with_orphans(spark, data_dir, "genres").values()
    quantiles = F.percentile_approx(
        "scaled_rating", [p / 100 for p in percents], accuracy=1000
    )
    exploded_quantiles = F.inline(F.arrays_zip(F.lit(list(percents)), "ratings"))
    return (
        join_film_attributes(get_distinct_film_genres(genres), movies)
        .groupBy("genre")
        .agg(F.count("*").alias("films"), quantiles.alias("ratings"))
        .select("*", exploded_quantiles.alias("percent", "rating"))
        .select("genre", "percent", "films", "rating")
    )


def approx_frequent_studios(
    spark: SparkSession, data_dir: str, inverse_support: int = 200
) -> DataFrame:
    """Find studios with at least ``1 / inverse_support`` of the raw credits, in a single pass.

    The count error is at most 10% of that threshold, so a studio 20% below it is never returned.
    """
    studio_names = read_source(spark, data_dir, "studios").select(
        trimmed("studio").alias("studio")
    )
    # Sketch error is under 3 / maxItemsTracked of all rows; at most 2 * inverse_support qualify.
    top_k = F.expr(
        f"approx_top_k(studio, {2 * inverse_support}, {40 * inverse_support})"
    )
    return (
        studio_names.filter(F.isnotnull("studio"))
        .agg(top_k.alias("frequent"), F.count("*").alias("total_credits"))
        .select(F.inline("frequent").alias("studio", "credits"), "total_credits")
        .filter(F.col("credits") * inverse_support >= 0.9 * F.col("total_credits"))
    )
