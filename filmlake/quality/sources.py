"""Check the raw sources for violations of the table constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.operators.sizing import sized_tasks
from filmlake.plans.constraints import is_missing, is_too_long, key_columns, orphan_ids
from filmlake.schemas import BASE_SOURCES, ROW_NO, SOURCES, Field, Tables
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize


def find_key_violations(sources: Tables) -> DataFrame:
    """Return the rows whose primary key is null or duplicates that of an earlier row."""
    join_keys = ["key_number", "key_text", "source"]
    keys_by_source = {
        name: df.select(ROW_NO, *key_columns(SOURCES[name]))
        for name, df in sources.items()
    }
    keys_df = union_with_label(keys_by_source, "source")
    duplicate_keys = (
        keys_df.groupBy(*join_keys)
        .agg(F.min(ROW_NO).alias("first_row_no"), F.count("*").alias("key_rows"))
        .filter(F.col("key_rows") > 1)
    )
    has_null_key = F.isnull("key_number") | F.isnull("key_text")
    return (
        lookup_join(keys_df, duplicate_keys, join_keys, "left")
        .filter(has_null_key | (F.col(ROW_NO) > F.col("first_row_no")))
        .select(
            "source",
            ROW_NO,
            F.when(has_null_key, "null_key").otherwise("repeated_key").alias("problem"),
            F.coalesce("first_row_no", ROW_NO).alias("first_row_no"),
            F.coalesce("key_rows", F.lit(1)).alias("key_rows"),
        )
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw rows with a null or duplicate primary key, along with the key's first row number."""
    return find_key_violations(read_sources(spark, data_dir))


def _build_column_profile(field: Field) -> Column:
    missing_count = F.count_if(is_missing(field))
    too_long_count = F.count_if(is_too_long(field))
    max_bytes = (
        F.max(F.octet_length(field.name)) if field.is_text else F.lit(None).cast("int")
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        missing_count.alias("missing"),
        too_long_count.alias("too_long"),
        max_bytes.alias("max_bytes"),
        (too_long_count + missing_count if field.required else too_long_count).alias(
            "violations"
        ),
    )


def profile_columns(sources: Tables) -> DataFrame:
    """Return one profile row per source and declared column, scanning each source once."""
    profiles = {
        name: df.agg(
            F.array(*map(_build_column_profile, SOURCES[name].fields)).alias("profiles")
        )
        for name, df in sources.items()
    }
    return union_with_label(profiles, "source").select("source", F.inline("profiles"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and text over the length limit in every column of the raw sources.

    Missing values in the two nullable genre columns are not violations.
    """
    return profile_columns(read_sources(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find film ids that raw genres or studios reference but that are missing from raw movies."""
    sources = read_sources(spark, data_dir, *BASE_SOURCES)
    with sized_tasks(*sources.values()):
        return materialize(orphan_ids(sources, first_row_no=ROW_NO))
