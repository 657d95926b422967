"""Crosswalks from external platform names to base platform names, based on shared films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.dedup import keep_first
from filmlake.operators.joins import lookup_join
from filmlake.operators.overlap import find_shared_groups_between
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize

_BASE = "base"


def _build_name_memberships(
    documents: DataFrame, name_cols: dict[str, Column]
) -> DataFrame:
    """Return ``group, member`` per film and name; ``member`` is a ``films, platform, name`` struct."""
    names_by_platform = F.map_from_arrays(
        F.lit(list(name_cols)), F.array(*name_cols.values())
    )
    mentions = (
        documents.select(
            "letterboxd_id", F.explode(names_by_platform).alias("platform", "names")
        )
        .select("letterboxd_id", "platform", F.explode("names").alias("name"))
        .dropna()
        .distinct()
    )
    film_counts = mentions.groupBy("name", "platform").agg(F.count("*").alias("films"))
    # Embed the film count in the member struct to avoid joining it to every pair later.
    return lookup_join(mentions, film_counts, ["name", "platform"]).select(
        F.col("letterboxd_id").alias("group"),
        F.struct("films", "platform", "name").alias("member"),
    )


def build_crosswalk(
    documents: DataFrame, base: Column, **external: Column
) -> DataFrame:
    """Map each external name to the ``base_name`` with the highest film overlap.

    ``base`` and ``external`` are array columns holding a document's names on each platform.
    ``overlap`` is the Jaccard similarity of the two film sets; ties go to the name that sorts first.
    """
    members = materialize(_build_name_memberships(documents, {_BASE: base, **external}))
    is_base = F.col("member.platform") == _BASE
    external_members = members.filter(~is_base)
    base_members = members.filter(is_base)

    # Among base names sharing only one film with an external name, only that film's minimum member
    # (fewest films, then name) can rank first.
    min_base_members = base_members.groupBy("group").agg(F.min("member").alias("b"))
    single_film_pairs = lookup_join(
        external_members.withColumnRenamed("member", "a"), min_base_members, "group"
    )
    pairs = (
        find_shared_groups_between(external_members, base_members)
        .unionByName(single_film_pairs)
        .groupBy("a", "b")
        .agg(F.count_distinct("group").alias("shared_films"))
    )
    shared_films = F.col("shared_films")
    scored_pairs = pairs.select(
        "a.platform",
        F.col("a.name").alias("external_name"),
        F.col("b.name").alias("base_name"),
        F.col("a.films").alias("name_films"),
        shared_films,
        (shared_films / (F.col("a.films") + F.col("b.films") - shared_films)).alias(
            "overlap"
        ),
    )
    sort_key = F.struct(-F.col("overlap"), "base_name")
    return keep_first(scored_pairs, ["platform", "external_name"], sort_key)


def studio_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map imdb and rt company names to base studios by their shared films.

    ``overlap`` is the Jaccard similarity of the two film sets.
    """
    return build_crosswalk(
        read_input(spark, data_dir, "film_docs"),
        base=F.col("studios"),
        imdb=F.array("source_metadata.imdb_movies_company"),
        rt=F.array("source_metadata.rotten_tomatoes_studio_name"),
    ).withColumnRenamed("base_name", "studio")


def genre_name_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map imdb and rt genre names to base genres by their shared films.

    The platforms name their genres differently, so comparing per-genre metrics needs this mapping.
    """
    return build_crosswalk(
        read_input(spark, data_dir, "film_docs"),
        base=F.col("genres.letterboxd.name"),
        imdb=F.array("genres.imdb_movies.name"),
        rt=F.col("genres.rotten_tomatoes.name"),
    ).withColumnRenamed("base_name", "genre")
