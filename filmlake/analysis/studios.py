"""Studio profiles and studio-based film analysis. Credits are cleaned film-studio rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.films import classify_studio_tier
from filmlake.functions.numbers import stddev_or_zero
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.traits import read_with_film_attributes, with_studio_size
from filmlake.schemas import BASE_SOURCES, MAJOR_STUDIO_MIN_FILMS
from filmlake.sources.scratch import materialize


def build_studio_profiles(
    credits: DataFrame, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Aggregate credits to one row per studio. Credits must include the film's year and rating."""
    profiles = materialize(
        credits.groupBy("studio").agg(
            F.count("*").alias("films"),
            classify_studio_tier(F.count("*"), major_from).alias("studio_group"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
            F.avg("scaled_rating").alias("avg_rating"),
            stddev_or_zero("scaled_rating").alias("rating_variability"),
            F.min(F.struct(-F.col("scaled_rating"), "id"))["id"].alias("best_film_id"),
        )
    )
    # The unpartitioned window only ranks distinct film counts: at most sqrt(2n) for n credits.
    num_larger = F.sum("count").over(Window.orderBy(F.desc("films"))) - F.col("count")
    ranks = (
        profiles.groupBy("films")
        .count()
        .select("films", (num_larger + 1).alias("size_rank"))
    )
    return lookup_join(profiles, ranks, "films").select(*profiles.columns, "size_rank")


def studio_scorecard(
    spark: SparkSession, data_dir: str, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Report each studio's size, size rank, tier, active years, rating stats and best film."""
    return build_studio_profiles(
        read_with_film_attributes(spark, data_dir, "studios"), major_from
    )


def add_prior_studio_stats(
    credits: DataFrame, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Add the studio's film count and mean rating over strictly earlier years to each credit."""
    join_keys = ["studio", "release_year"]
    # Pre-aggregate so the window sees one row per year, however many films the studio has.
    prior_window = Window.partitionBy("studio").orderBy("release_year")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_stats = (
        credits.groupBy(*join_keys)
        .agg(F.count("*").alias("films"), F.sum("scaled_rating").alias("total"))
        .select(
            *join_keys,
            *[
                F.sum(name).over(prior_window).alias(name)
                for name in ("films", "total")
            ],
        )
    )
    return lookup_join(credits, prior_stats, join_keys).select(
        "id",
        *join_keys,
        F.zeroifnull("films").alias("prior_films"),
        (F.col("total") / F.col("films")).alias("prior_avg_rating"),
        classify_studio_tier(F.zeroifnull("films"), major_from).alias(
            "group_at_release"
        ),
    )


def studio_track_record(
    spark: SparkSession, data_dir: str, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Compute point-in-time studio stats for each film, so tiers have no look-ahead bias."""
    return add_prior_studio_stats(
        read_with_film_attributes(spark, data_dir, "studios"), major_from
    )


def _generate_candidate_pairs(traits: DataFrame) -> DataFrame:
    """Pair films that share a small studio, such that ``id`` has no more traits than ``other``.

    ``all`` is the sum of both trait counts, and ``linking`` is the number of shared small studios.
    A small studio has fewer than ``MAJOR_STUDIO_MIN_FILMS`` films, bounding the pairs per credit.
    """
    trait_counts = traits.groupBy("id").agg(F.count("*").alias("size"))
    return (
        lookup_join(traits.filter("is_small_studio"), trait_counts, "id")
        .groupBy("trait")
        .agg(F.collect_list(F.struct("size", "id")).alias("films"))
        .select("films", F.explode("films").alias("a"))
        .select("a", F.explode("films").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .withColumn("all", F.col("a.size") + F.col("b.size"))
        .groupBy("a.id", F.col("b.id").alias("other"), "all")
        .agg(F.count("*").alias("linking"))
    )


def _compute_similarities(pairs: DataFrame, traits: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of each candidate pair.

    The join probes from the film with fewer traits, which avoids collecting traits into arrays.
    """
    remaining_traits = traits.filter(~F.col("is_small_studio")).select(
        "id", "kind", "trait"
    )
    probes = pairs.join(remaining_traits, "id", "left")
    other_traits = remaining_traits.withColumnRenamed("id", "other").withColumn(
        "shared", F.lit(True)
    )
    num_shared = F.col("linking") + F.count("shared")
    return (
        lookup_join(probes, other_traits, ["other", "kind", "trait"], "left")
        .groupBy("id", "other", "all", "linking")
        .agg((num_shared / (F.col("all") - num_shared)).alias("similarity"))
    )


def find_most_similar_films(
    genres: DataFrame, credits: DataFrame, top: int
) -> DataFrame:
    """Return each film's ``top`` most similar films among those sharing a small studio with it."""
    traits_by_kind = {
        "genre": genres.select("id", "genre", F.lit(False)),
        "studio": with_studio_size(credits).select(
            "id", "studio", F.col("films") < MAJOR_STUDIO_MIN_FILMS
        ),
    }
    renamed = {
        kind: df.toDF("id", "trait", "is_small_studio")
        for kind, df in traits_by_kind.items()
    }
    traits = materialize(union_with_label(renamed, "kind"))
    scored_pairs = _compute_similarities(_generate_candidate_pairs(traits), traits)
    both_directions = F.explode(
        F.array(F.array("id", "other"), F.array("other", "id"))
    ).alias("ends")
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    return (
        scored_pairs.select(both_directions, "similarity")
        .select(
            F.col("ends")[0].alias("id"),
            F.col("ends")[1].alias("similar_id"),
            "similarity",
        )
        .select(
            "id",
            F.row_number().over(rank_window).alias("place"),
            "similar_id",
            "similarity",
        )
        .filter(F.col("place") <= top)
    )


def similar_films(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Recommend the most similar films for each film, among those from the same small studios.

    Similarity is the Jaccard index over the two films' genres and studios.
    """
    _, genres, credits = read_clean_tables(spark, data_dir, *BASE_SOURCES).values()
    return find_most_similar_films(genres, credits, top)
