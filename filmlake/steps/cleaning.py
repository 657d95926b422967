"""Cleaning steps from raw values to cleaned tables. ``source`` selects the input source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import parse_number, to_bigint, to_int
from filmlake.functions.text import trimmed
from filmlake.operators.dedup import drop_incomplete
from filmlake.plans.cleaning import (
    clean_sources,
    keep_first_complete_rows,
    is_in_year_range,
    read_clean_tables,
)
from filmlake.plans.linking import filter_named_credits
from filmlake.schemas import ROW_NO, SOURCES, STUDY_YEARS, YearRange
from filmlake.sources.csv_records import parse_records
from filmlake.sources.inputs import read_delivery, read_source, read_sources


def drop_null_rows(
    spark: SparkSession, data_dir: str, source: str = "movies"
) -> DataFrame:
    """Drop rows that have a null or NaN in any column."""
    return drop_incomplete(read_source(spark, data_dir, source))


def dedup_keep_first(
    spark: SparkSession, data_dir: str, source: str = "rt"
) -> DataFrame:
    """Deduplicate by key, keeping the first complete row in file order."""
    return keep_first_complete_rows(read_source(spark, data_dir, source), source)


def year_range_filter(
    spark: SparkSession,
    data_dir: str,
    source: str = "imdb",
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Filter raw rows to the inclusive range ``years``, which defaults to the study years."""
    return read_source(spark, data_dir, source).filter(is_in_year_range(source, years))


def semi_join_valid_ids(
    spark: SparkSession, data_dir: str, source: str = "genres"
) -> DataFrame:
    """Return the child rows whose parent film remains after cleaning."""
    valid_df = clean_sources(read_sources(spark, data_dir, "movies", source))[source]
    return valid_df.select(ROW_NO, *SOURCES[source].columns)


def typed_projection(
    spark: SparkSession, data_dir: str, source: str = "movies"
) -> DataFrame:
    """Clean a source and cast it to its table schema, failing on invalid values."""
    source_names = ("movies", source) if SOURCES[source].is_child else (source,)
    return read_clean_tables(spark, data_dir, *source_names, strict=True)[source]


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studio rows that have an id and a non-blank name, as lenient linking requires."""
    return filter_named_credits(read_source(spark, data_dir, "studios"))


def distinct_rows(
    spark: SparkSession, data_dir: str, source: str = "genres"
) -> DataFrame:
    """Remove exact duplicates, keeping the row number of the first occurrence."""
    raw_df = read_source(spark, data_dir, source)
    return raw_df.groupBy(*SOURCES[source].columns).agg(F.min(ROW_NO).alias(ROW_NO))


def _count_raw_values(spark: SparkSession, data_dir: str, *roles: str) -> DataFrame:
    """Count each non-null raw value in the given field roles, returning ``role, text, fields``."""
    parsed_df = parse_records(read_delivery(spark, data_dir))
    values_df = parsed_df.unpivot([], list(roles), "role", "text").filter(
        F.isnotnull("text")
    )
    return values_df.groupBy("role", "text").agg(F.count("*").alias("fields"))


def coerce_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw id, year and genre score as an integer, or null if invalid."""
    value_counts_df = _count_raw_values(spark, data_dir, "id", "year", "genre_score")
    return value_counts_df.withColumn("value", to_bigint(parse_number(trimmed("text"))))


def coerce_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating as a number, or null if invalid."""
    value_counts_df = _count_raw_values(spark, data_dir, "rating")
    return value_counts_df.withColumn("value", parse_number(trimmed("text")))


def coerce_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each raw title, genre and studio, converting blank values to null."""
    value_counts_df = _count_raw_values(spark, data_dir, "title", "genre", "studio")
    return value_counts_df.withColumn("value", trimmed("text"))


def coerce_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each base row's date to an integer release year, or null if invalid."""
    movies_df = read_source(spark, data_dir, "movies")
    return movies_df.select(ROW_NO, "date", to_int("date").alias("release_year"))
