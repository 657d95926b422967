"""Match key generation, source coverage and collision detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.functions.text import normalized_title, trimmed
from filmlake.operators.reshape import union_with_label
from filmlake.plans.cleaning import clean_sources
from filmlake.plans.linking import (
    build_imdb_records,
    union_keyed_titles,
    build_rt_records,
)
from filmlake.schemas import ROW_NO, TITLED_SOURCES
from filmlake.sources.inputs import read_source, read_sources


def read_keyed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the three sources with titles, combined by ``union_keyed_titles``."""
    return union_keyed_titles(read_sources(spark, data_dir, *TITLED_SOURCES))


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every title and build the title-and-year key that links the platforms."""
    return read_keyed_titles(spark, data_dir).select(
        "source",
        ROW_NO,
        trimmed("title").alias("title"),
        normalized_title("title").alias("normalized_title"),
        "year",
        "match_key",
    )


def imdb_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw imdb source by match key, keeping the last row."""
    return build_imdb_records(read_source(spark, data_dir, "imdb"))


def rt_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw rt source by match key, keeping the first values and all genres."""
    return build_rt_records(read_source(spark, data_dir, "rt"))


def count_coverage(titles: DataFrame, *group_cols: str) -> DataFrame:
    """Count the documents linking would produce per year and source flags, without building them."""
    source = F.col("source")
    per_key = (
        titles.filter((source == "movies") | F.isnotnull("match_key"))
        .groupBy(*group_cols, "match_key", F.col("year").alias("release_year"))
        .agg(
            F.count_if(source == "movies").alias("base_rows"),
            F.bool_or(source == "imdb").alias("has_imdb_movies"),
            F.bool_or(source == "rt").alias("has_rotten_tomatoes"),
        )
    )
    source_flags = [
        (F.col("base_rows") > 0).alias("has_letterboxd"),
        *per_key.columns[-2:],
    ]
    document_count = F.sum(F.greatest("base_rows", F.lit(1))).alias("documents")
    return per_key.groupBy(*group_cols, "release_year", *source_flags).agg(
        document_count
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films per year and combination of platforms, with and without cleaning."""
    sources = read_sources(spark, data_dir, *TITLED_SOURCES)
    titles_by_mode = {
        "lenient": union_keyed_titles(sources),
        "strict": union_keyed_titles(clean_sources(sources)),
    }
    return count_coverage(union_with_label(titles_by_mode, "mode"), "mode")


def match_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with multiple films or spellings in one source, which may cause false matches."""
    return (
        read_keyed_titles(spark, data_dir)
        .filter(F.isnotnull("match_key"))
        .groupBy("source", "match_key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("title").alias("spellings"),
            F.count_distinct("id").alias("film_ids"),
            F.min(nan_as_null("rating")).alias("min_rating"),
            F.max(nan_as_null("rating")).alias("max_rating"),
        )
        .filter((F.col("spellings") > 1) | (F.col("film_ids") > 1))
    )
