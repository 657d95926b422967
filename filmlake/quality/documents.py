"""Validate stored documents against the rules used to build them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import has_source, mean_genre_score, classify_mood
from filmlake.functions.text import match_key
from filmlake.schemas import RATING_FIELDS
from filmlake.sources.inputs import read_input


def validate_documents(documents: DataFrame) -> DataFrame:
    """Return a ``doc_id, problem`` row for each rule that a document violates."""
    flag_checks = [
        has_source(platform).eqNullSafe(F.isnotnull(f"ratings.{platform}"))
        for platform in RATING_FIELDS
    ]
    expected_category = classify_mood(mean_genre_score(F.col("genres.letterboxd")))
    distinct_studios = F.array_distinct(F.array_compact("studios"))
    checks = {
        "flag_mismatch": F.least(*flag_checks),
        "stale_key": F.col("match_key").eqNullSafe(match_key("title", "release_year")),
        "stale_category": F.col("genre_summary.category") == expected_category,
        "bad_studios": F.array_size("studios") == F.array_size(distinct_studios),
    }
    problems = [
        F.when(is_valid, None).otherwise(problem)
        for problem, is_valid in checks.items()
    ]
    exploded_problems = F.explode(F.array_compact(F.array(*problems))).alias("problem")

    docs_with_id = documents.filter(F.isnotnull("letterboxd_id"))
    first_doc_ids = docs_with_id.groupBy("letterboxd_id").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicates_df = docs_with_id.join(first_doc_ids, "doc_id", "left_anti")
    return documents.select("doc_id", exploded_problems).union(
        duplicates_df.select("doc_id", F.lit("repeated_id"))
    )


def check_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents for wrong flags, stale keys or moods, bad studio lists and duplicate ids."""
    return validate_documents(read_input(spark, data_dir, "film_docs"))
