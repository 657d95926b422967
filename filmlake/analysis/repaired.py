"""Rating queries recomputed after link recovery and studio alias resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis.questions import (
    YEARLY_AVG_COLUMNS,
    compute_tier_stats_from_tables,
)
from filmlake.functions.text import trimmed
from filmlake.matching.aliases import studio_alias_resolution
from filmlake.matching.recovery import match_by_fuzzy_title, match_by_nearest_year
from filmlake.operators.dedup import keep_first
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.plans.cleaning import clean_sources, read_clean_tables
from filmlake.plans.linking import union_keyed_titles
from filmlake.schemas import ROW_NO, TITLED_SOURCES
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize


def studio_tiers_after_merging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare major and small studios by ``exact`` names, and with their aliases ``merged``.

    With exact names, each misspelling of a major studio counts as a separate small studio.
    """
    cleaned = read_clean_tables(spark, data_dir, "movies", "studios")
    # Both variants read these tables, so materialize them once, without the unused title column.
    tables = run_per_table(cleaned, lambda _, df: materialize(df.drop("name")))
    aliases = studio_alias_resolution(spark, data_dir).select("spelling", "studio")
    credits = tables["studios"].withColumn("spelling", trimmed("studio"))
    resolved = lookup_join(
        credits, aliases.toDF("spelling", "company"), "spelling", "left"
    )
    # Blank names have no canonical name and are kept as is, so both variants cover the same credits.
    merged = resolved.select(
        "id", F.coalesce("company", "studio").alias("studio")
    ).distinct()
    variants = {"exact": tables, "merged": tables | {"studios": materialize(merged)}}
    return union_with_label(
        {
            variant: compute_tier_stats_from_tables(inputs)
            for variant, inputs in variants.items()
        },
        "names",
    )


def _extract_title_numbers(key_col: str) -> Column:
    """Extract the numbers and Roman numerals from the title part of a match key."""
    return F.regexp_extract_all(
        F.substring_index(key_col, "_", 1), F.lit(r"[0-9]+|\b[ivx]+\b"), 0
    )


def get_ratings_with_recovered_links(titles: DataFrame) -> DataFrame:
    """Return each film's external ratings as ``id, source, rating, recovered``.

    ``titles`` is the output of ``union_keyed_titles``. Without an exact key match, a film falls
    back to a record that is one year or one edit away and has no other candidate. Edits that
    change a number are rejected because they indicate a sequel.
    """
    key_cols = ["match_key", "source"]
    source = F.col("source")
    dedup_order = F.when(source == "imdb", -F.col(ROW_NO)).otherwise(F.col(ROW_NO))
    records = keep_first(
        titles.filter(source != "movies"), key_cols, dedup_order
    ).select(*key_cols, "rating")
    exact_matches = lookup_join(
        titles.filter(source == "movies").select("id", "match_key"),
        records,
        key_cols[0],
    )

    is_unambiguous = F.col("candidates") == 1
    year_matches = match_by_nearest_year(titles).filter(
        is_unambiguous & (F.abs("year_gap") == 1)
    )
    is_typo = (F.col("distance") == 1) & (
        _extract_title_numbers("match_key") == _extract_title_numbers("base_key")
    )
    title_matches = match_by_fuzzy_title(titles).filter(is_unambiguous & is_typo)
    recovered = (
        year_matches.select(*key_cols, "id")
        .union(title_matches.select(*key_cols, "id"))
        .join(records, key_cols)
    )
    links = exact_matches.withColumn("recovered", F.lit(False)).unionByName(
        recovered.withColumn("recovered", F.lit(True))
    )
    return keep_first(links, ["id", "source"], F.struct("recovered", "match_key"))


def yearly_ratings_after_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each platform's mean rating per year, including high-confidence recovered links.

    ``recovered_films`` counts the films that need a recovered link to have all three ratings.
    """
    titles = materialize(
        union_keyed_titles(
            clean_sources(read_sources(spark, data_dir, *TITLED_SOURCES))
        )
    )
    external_ratings = (
        get_ratings_with_recovered_links(titles)
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("source") == "imdb", F.col("rating"))).alias("imdb"),
            F.max(F.when(F.col("source") == "rt", F.col("rating"))).alias(
                "rotten_tomatoes"
            ),
            F.bool_or("recovered").alias("recovered"),
        )
    )
    films = titles.select("id", "year", F.col("rating").alias("letterboxd"))
    return (
        films.join(external_ratings.dropna(), "id")
        .groupBy(F.col("year").alias("year_interval"))
        .agg(
            F.count("*").alias("films"),
            F.count_if("recovered").alias("recovered_films"),
            *[
                F.avg(platform).alias(name)
                for platform, name in YEARLY_AVG_COLUMNS.items()
            ],
        )
    )
