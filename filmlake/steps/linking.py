"""Record linkage steps from raw sources to linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import normalized_title
from filmlake.matching.keys import read_keyed_titles
from filmlake.operators.joins import lookup_join
from filmlake.plans.linking import (
    build_base_records,
    build_external_records,
    link_documents,
    filter_unmatched_records,
)
from filmlake.schemas import BASE_SOURCES, TITLED_SOURCES
from filmlake.sources.inputs import read_sources

_EXTERNAL_RATINGS = ("imdb.scaled_score", "rt.scaled_audience_rating")


def _read_external_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_external_records(*read_sources(spark, data_dir, "imdb", "rt").values())


def _read_linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_documents(read_sources(spark, data_dir, *TITLED_SOURCES))


def _flatten_external(external_df: DataFrame) -> DataFrame:
    coalesced_cols = [
        F.coalesce(f"imdb.{name}", f"rt.{name}").alias(name)
        for name in ("title", "release_year")
    ]
    return external_df.select("match_key", *coalesced_cols, *_EXTERNAL_RATINGS)


def normalize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct title with its normalized form."""
    titles_df = read_keyed_titles(spark, data_dir).select("title").distinct()
    return titles_df.withColumn("normalized_title", normalized_title("title"))


def left_join_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join base rows to their genre and studio arrays, defaulting to empty arrays."""
    array_cols = [
        F.coalesce(name, F.array()).alias(name) for name in ("genres", "studios")
    ]
    return build_base_records(read_sources(spark, data_dir, *BASE_SOURCES)).select(
        "id", "title", *array_cols
    )


def full_outer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the two external platforms on match key, preferring the imdb title."""
    return _flatten_external(_read_external_records(spark, data_dir))


def left_join_match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join base rows to external ratings on match key. Null keys never match."""
    base_df = build_base_records(read_sources(spark, data_dir, "movies"))
    linked_df = lookup_join(
        base_df, _read_external_records(spark, data_dir), "match_key", "left"
    )
    return linked_df.select("id", "match_key", *_EXTERNAL_RATINGS)


def anti_join_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external records whose match key is not in the base rows."""
    base_df = build_base_records(read_sources(spark, data_dir, "movies"))
    return _flatten_external(
        filter_unmatched_records(_read_external_records(spark, data_dir), base_df)
    )


def union_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the base and external-only documents, returning id, title, year and match key."""
    documents_df = _read_linked_documents(spark, data_dir)
    return documents_df.select("letterboxd_id", "title", "release_year", "match_key")


def build_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested ratings: a null struct for a missing source, a null field if it is unrated."""
    return _read_linked_documents(spark, data_dir).select(
        "letterboxd_id", "match_key", "ratings"
    )


def source_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flags indicating which platforms contribute to each document."""
    return _read_linked_documents(spark, data_dir).select(
        "letterboxd_id", "match_key", "source_flags.*"
    )
