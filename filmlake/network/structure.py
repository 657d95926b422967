"""Structure of the co-production graph, in which studios are connected by shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.graphs import (
    connected_components,
    find_nearest_seeds,
    build_star_edges,
    summarize_components,
)
from filmlake.operators.joins import lookup_join
from filmlake.operators.overlap import find_shared_groups
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.linking import filter_named_credits
from filmlake.plans.traits import (
    read_with_film_attributes,
    count_films_per_studio,
    with_studio_size,
)
from filmlake.schemas import MAJOR_STUDIO_MIN_FILMS
from filmlake.sources.inputs import read_source
from filmlake.sources.scratch import materialize


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned ``id, studio`` rows and materialize them for reuse."""
    return materialize(
        read_clean_tables(spark, data_dir, "movies", "studios")["studios"]
    )


def index_studios(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace studio names with numeric surrogate keys, which are cheaper to shuffle.

    Return the indexed credits and a ``studio, name`` lookup table.
    """
    named_credits = credits.select("id", F.col("studio").alias("name"))
    studio_id = F.monotonically_increasing_id().alias("studio")
    studio_names = materialize(
        named_credits.select("name").distinct().select(studio_id, "name")
    )
    return (
        materialize(
            lookup_join(named_credits, studio_names, "name").select("id", "studio")
        ),
        studio_names,
    )


def compute_weighted_degrees(credits: DataFrame) -> DataFrame:
    """Return ``studio, films, weight``, where the weight counts partners once per shared film."""
    partner_counts = credits.groupBy("id").agg((F.count("*") - 1.0).alias("partners"))
    by_studio = lookup_join(credits, partner_counts, "id").groupBy("studio")
    return by_studio.agg(F.count("*").alias("films"), F.sum("partners").alias("weight"))


def find_repeat_partners(credits: DataFrame) -> DataFrame:
    """Find studio pairs with at least two shared films, given credits with year and rating."""
    # Pack film and studio attributes into structs to avoid joining them back to every pair.
    memberships = (
        with_studio_size(materialize(credits))
        .filter(F.col("films") > 1)
        .select(
            F.struct("id", "release_year", "scaled_rating").alias("group"),
            F.struct("studio", "films").alias("member"),
        )
    )
    shared_count = F.count("*")
    return (
        find_shared_groups(memberships)
        .groupBy(
            F.col("a.studio").alias("studio_a"), F.col("b.studio").alias("studio_b")
        )
        .agg(
            shared_count.alias("shared_films"),
            (
                shared_count
                / (F.max(F.col("a.films") + F.col("b.films")) - shared_count)
            ).alias("overlap"),
            F.avg("group.scaled_rating").alias("avg_rating"),
            F.min("group.release_year").alias("first_year"),
            F.max("group.release_year").alias("last_year"),
        )
        .filter(F.col("shared_films") > 1)
    )


def studio_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find studio pairs that co-produce repeatedly, with the mean rating of their shared films."""
    return find_repeat_partners(read_with_film_attributes(spark, data_dir, "studios"))


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-production graph, using the raw credits.

    Each component is named after its lexicographically first studio and has studio and film counts.
    """
    credits = filter_named_credits(read_source(spark, data_dir, "studios")).select(
        "id", "studio"
    )
    memberships = materialize(credits.toDF("group", "member").distinct())
    components = summarize_components(
        memberships, connected_components(build_star_edges(memberships))
    )
    return components.toDF("studio", "network", "network_studios", "network_films")


def studio_distance_to_major(
    spark: SparkSession, data_dir: str, major_from: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Count the co-production hops from each studio to the nearest major studio.

    ``steps_to_major`` and ``nearest_major`` are null if no major studio is reachable.
    """
    credits = read_credits(spark, data_dir)
    major_studio = F.when(F.col("films") >= major_from, F.col("studio"))
    memberships = (
        with_studio_size(credits)
        .select("id", "studio", major_studio)
        .toDF("group", "member", "seed")
    )
    nearest_majors = find_nearest_seeds(memberships).toDF(
        "studio", "steps_to_major", "nearest_major"
    )
    return count_films_per_studio(credits).join(nearest_majors, "studio", "left")
