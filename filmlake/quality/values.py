"""Check for values that satisfy the constraints but can still bias the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.operators.dedup import drop_incomplete
from filmlake.operators.reshape import union_with_label
from filmlake.plans.cleaning import (
    classify_first_rows,
    union_sources_by_role,
    classify_all_rows,
)
from filmlake.schemas import ROW_NO, SOURCES, TITLED_SOURCES, TableSpec
from filmlake.sources.inputs import read_sources

# Upper bounds of common rating scales: stars, points and percent.
RATING_SCALES = (5, 10, 100)


def check_rating_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw ratings outside [0, 1]. Cleaning keeps them, so they affect every average.

    ``likely_scale`` is the smallest common scale that fits the rating, and ``rescaled`` is the
    rating divided by that scale.
    """
    rating = nan_as_null("rating")
    likely_scale = F.coalesce(
        *[
            F.when(rating.between(0, upper_bound), upper_bound)
            for upper_bound in RATING_SCALES
        ]
    )
    return (
        union_sources_by_role(read_sources(spark, data_dir, *TITLED_SOURCES))
        .filter(~rating.between(0, 1))
        .select("source", ROW_NO, "rating", likely_scale.alias("likely_scale"))
        .withColumn("rescaled", F.col("rating") / F.col("likely_scale"))
    )


def find_conflicting_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per key whose complete rows conflict, listing the columns that differ."""
    value_columns = [name for name in spec.columns if name not in spec.key]
    differing_columns = F.array(
        *[F.when(F.min(name) < F.max(name), name) for name in value_columns]
    )
    return (
        drop_incomplete(df)
        .groupBy(*spec.key)
        .agg(
            F.min(ROW_NO).alias("first_row_no"),
            F.count("*").alias("key_rows"),
            F.array_compact(differing_columns).alias("differing_columns"),
        )
        .filter(F.size("differing_columns") > 0)
        .drop(*spec.key)
    )


def check_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values, where file order decides which row is loaded."""
    sources = read_sources(spark, data_dir, *TITLED_SOURCES, "genres")
    conflicts = {
        name: find_conflicting_keys(df, SOURCES[name]) for name, df in sources.items()
    }
    return union_with_label(conflicts, "source")


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that cleaning drops from each rated source, and whether their ratings differ.

    ``avg_rating`` is the mean of the ratings in [0, 1] for each source and ``verdict``.
    """
    sources = read_sources(spark, data_dir, *TITLED_SOURCES)
    in_range_rating = F.when(F.col("rating").between(0, 1), F.col("rating"))
    source_row_count = F.sum("row_count").over(Window.partitionBy("source"))
    return (
        classify_all_rows(sources, classify_first_rows(sources))
        .join(union_sources_by_role(sources), ["source", ROW_NO])
        .groupBy("source", "verdict")
        .agg(
            F.count("*").alias("row_count"), F.avg(in_range_rating).alias("avg_rating")
        )
        .withColumn("share", F.col("row_count") / source_row_count)
    )
