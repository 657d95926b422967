"""Genre trends, frequent genre combinations, and a rating cube by year, genre and studio tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.films import MAJOR, SMALL
from filmlake.operators.itemsets import find_frequent_itemsets
from filmlake.operators.joins import lookup_join
from filmlake.plans.traits import (
    summarize_film_studios,
    get_distinct_film_genres,
    read_with_orphans,
    join_film_attributes,
)
from filmlake.schemas import CHILD_SOURCES
from filmlake.sources.scratch import materialize


def compute_genre_trends(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute film count, release share and mean ratings per genre and year.

    Means cover the current year, the previous year and a trailing three-year window.
    """
    release_counts = movies.groupBy(F.col("release_year").alias("year")).agg(
        F.count("*").alias("all")
    )
    yearly_totals = (
        join_film_attributes(get_distinct_film_genres(genres), movies)
        .groupBy("genre", F.col("release_year").alias("year"))
        .agg(F.count("*").alias("films"), F.sum("scaled_rating").alias("total"))
    )

    def rolling_mean(start: int, end: int) -> Column:
        window = Window.partitionBy("genre").orderBy("year").rangeBetween(start, end)
        return F.sum("total").over(window) / F.sum("films").over(window)

    return lookup_join(yearly_totals, release_counts, "year").select(
        "genre",
        "year",
        "films",
        (F.col("films") / F.col("all")).alias("share"),
        (F.col("total") / F.col("films")).alias("avg_rating"),
        rolling_mean(-1, -1).alias("previous_avg_rating"),
        rolling_mean(-2, 0).alias("avg_rating_3y"),
    )


def genre_rating_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each genre's share of releases and mean rating by year."""
    return compute_genre_trends(*read_with_orphans(spark, data_dir, "genres").values())


def build_film_cube(
    movies: DataFrame, genres: DataFrame, studios: DataFrame
) -> DataFrame:
    """Compute film count and mean rating for every grouping set of year, genre and studio tier.

    A film has several genres and up to two tiers, so ``cube`` would double-count it in subtotals.
    Instead, every film gets an extra null value in each dimension to represent the total.
    """
    tier_flags = summarize_film_studios(join_film_attributes(studios, movies))
    # Orphaned genre rows match no film and are dropped by the join below.
    film_genres = get_distinct_film_genres(genres).unionByName(
        movies.select("id"), allowMissingColumns=True
    )
    partial_totals = (
        lookup_join(film_genres, movies.join(tier_flags, "id", "left"), "id")
        .groupBy("release_year", "genre", "has_major", "has_small")
        .agg(F.count("*").alias("films"), F.sum("scaled_rating").alias("total"))
    )
    tiers = F.array(
        *[F.when(F.col(f"has_{tier}"), tier) for tier in (MAJOR, SMALL)], F.lit(None)
    )
    return (
        partial_totals.withColumn(
            "year", F.explode(F.array("release_year", F.lit(None)))
        )
        .withColumn("studio_group", F.explode(F.array_distinct(tiers)))
        .groupBy("year", "genre", "studio_group")
        .agg(
            F.sum("films").alias("films"),
            (F.sum("total") / F.sum("films")).alias("avg_rating"),
        )
    )


def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by year, genre and studio tier, counting each film once per cell."""
    return build_film_cube(*read_with_orphans(spark, data_dir, *CHILD_SOURCES).values())


def find_frequent_genre_sets(
    movies: DataFrame, genres: DataFrame, inverse_support: int
) -> DataFrame:
    """Return genre sets with support of at least ``1 / inverse_support`` among films with genres."""
    genre_ratings = join_film_attributes(
        get_distinct_film_genres(genres), movies
    ).select("id", "genre", "scaled_rating")
    basket_items = materialize(genre_ratings.toDF("basket", "item", "value"))
    film_count = basket_items.select("basket").distinct().count()
    support = F.col("baskets") / film_count
    expected_support = F.aggregate(
        "items", F.lit(1.0), lambda acc, item: acc * item.baskets / film_count
    )
    return find_frequent_itemsets(
        basket_items, min_baskets=-(-film_count // inverse_support)
    ).select(
        F.col("items.item").alias("genres"),
        F.col("baskets").alias("films"),
        support.alias("support"),
        (support / expected_support).alias("lift"),
        (F.col("total") / F.col("baskets")).alias("avg_rating"),
    )


def genre_combinations(
    spark: SparkSession, data_dir: str, inverse_support: int = 200
) -> DataFrame:
    """Find frequent genre combinations and the mean rating of their films.

    ``lift`` is the ratio of observed support to the support expected if genres were independent.
    """
    return find_frequent_genre_sets(
        *read_with_orphans(spark, data_dir, "genres").values(), inverse_support
    )
