"""The three rating queries, each implemented for both the table and the document model.

Results may differ between the models. Tables join on the exact title and keep fractional genre
scores; documents link on the normalized title, store integer scores and trim names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import (
    FEARFUL,
    MAJOR,
    POSITIVE,
    SMALL,
    has_all_sources,
    has_source,
    rating_on,
)
from filmlake.functions.numbers import stddev_or_zero
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import create_literal_df
from filmlake.plans.cleaning import read_clean_tables
from filmlake.plans.traits import (
    classify_film_sentiment,
    read_with_orphans,
    join_film_attributes,
)
from filmlake.schemas import (
    MAJOR_STUDIO_MIN_FILMS,
    STUDY_YEARS,
    TITLED_SOURCES,
    Tables,
    YearRange,
)
from filmlake.sources.inputs import read_input

# Output column name for each platform's yearly mean.
YEARLY_AVG_COLUMNS = {
    "imdb": "avg_imdb_rating",
    "letterboxd": "avg_letterboxd_rating",
    "rotten_tomatoes": "avg_rotten_rating",
}


def find_exact_matches(tables: Tables) -> DataFrame:
    """Return the films that match on exact title and year across all platforms, with ratings."""
    join_keys = ["name", "year"]
    base = tables["movies"].select("id", "name", "release_year", "scaled_rating")
    imdb = tables["imdb"].select("name", F.col("year").cast("int"), "scaled_score")
    rt = tables["rt"].select(
        "movie_title", F.col("year").cast("int"), "scaled_audience_rating"
    )
    external_ratings = imdb.toDF(*join_keys, "imdb").join(
        rt.toDF(*join_keys, "rotten_tomatoes"), join_keys
    )
    return lookup_join(
        base.toDF("id", *join_keys, "letterboxd"), external_ratings, join_keys
    )


def _avg_ratings_by_year(films: DataFrame) -> DataFrame:
    means = [
        F.avg(platform).alias(name) for platform, name in YEARLY_AVG_COLUMNS.items()
    ]
    return (
        films.groupBy(F.col("year").alias("year_interval"))
        .agg(*means)
        .orderBy("year_interval")
    )


def _avg_ratings_by_mood(films: DataFrame) -> DataFrame:
    return (
        films.groupBy("genre_category")
        .agg(
            F.avg("scaled_rating").alias("avg_audience_rating"),
            F.count("*").alias("total_films"),
        )
        .orderBy("genre_category")
    )


def _add_studio_tier(
    credits: DataFrame, films: Column, major_min_films: int
) -> DataFrame:
    """Add ``studio_group`` to each credit, joining only the small set of major studios."""
    film_counts = credits.groupBy("studio").agg(films.alias("films"))
    major_studios = film_counts.filter(F.col("films") >= major_min_films).select(
        "studio", F.lit(MAJOR).alias("tier")
    )
    labelled = lookup_join(credits, major_studios, "studio", "left")
    return labelled.withColumn("studio_group", F.coalesce("tier", F.lit(SMALL))).drop(
        "tier"
    )


def _aggregate_by_tier(credits: DataFrame, stddev_expr: Column) -> DataFrame:
    return (
        credits.groupBy("studio_group")
        .agg(
            F.avg("scaled_rating").alias("avg_rating"),
            stddev_expr.alias("rating_variability"),
            F.count_distinct("id").alias("total_films"),
        )
        .orderBy("studio_group")
    )


def compute_yearly_ratings_from_tables(tables: Tables) -> DataFrame:
    """Compute each platform's mean rating per year for the films from ``find_exact_matches``."""
    return _avg_ratings_by_year(find_exact_matches(tables))


def compute_mood_stats_from_tables(tables: Tables) -> DataFrame:
    """Compute mean rating and film count for positive and fear-based films."""
    return _avg_ratings_by_mood(
        classify_film_sentiment(tables["genres"]).join(tables["movies"], "id")
    )


def compute_tier_stats_from_tables(
    tables: Tables,
    major_min_films: int = MAJOR_STUDIO_MIN_FILMS,
    bucketed: bool = False,
) -> DataFrame:
    """Compute rating mean and stddev over each tier's credits, plus its distinct film count.

    Always returns two rows, one per tier.
    """
    credits = join_film_attributes(tables["studios"], tables["movies"], bucketed)
    # Cleaned ratings are never null. Counting them lets both uses of credits reuse shuffles.
    labelled = _add_studio_tier(credits, F.count("scaled_rating"), major_min_films)
    # Null placeholder rows keep empty tiers in the result without affecting the aggregates.
    placeholders = create_literal_df(
        credits.sparkSession, ["studio_group"], [(MAJOR,), (SMALL,)]
    )
    padded = labelled.unionByName(placeholders, allowMissingColumns=True)
    return _aggregate_by_tier(padded, stddev_or_zero("scaled_rating"))


def filter_on_all_platforms(
    documents: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Filter to documents in the given years that are flagged for all three sources."""
    return documents.filter(F.col("release_year").between(*years) & has_all_sources())


def filter_non_neutral_mood(documents: DataFrame) -> DataFrame:
    """Filter to base documents whose stored category is positive or fear-based."""
    category = F.col("genre_summary.category")
    return documents.filter(has_source("letterboxd") & category.isin(POSITIVE, FEARFUL))


def filter_has_base_rating_field(documents: DataFrame) -> DataFrame:
    """Filter to base documents that have a base rating field, even if its value is null."""
    return documents.filter(
        has_source("letterboxd") & F.isnotnull("ratings.letterboxd")
    )


def explode_studio_credits(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode studio lists into one ``id, scaled_rating, studio`` row per non-null element."""
    return documents.select(
        *extra_cols,
        F.col("letterboxd_id").alias("id"),
        rating_on("letterboxd").alias("scaled_rating"),
        F.explode("studios").alias("studio"),
    ).filter(F.isnotnull("studio"))


def compute_yearly_ratings_from_documents(
    documents: DataFrame, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Compute each platform's mean rating per year for documents with all three sources."""
    rating_cols = map(rating_on, ["imdb_movies", "letterboxd", "rotten_tomatoes"])
    films = filter_on_all_platforms(documents, years).select(
        "release_year", *rating_cols
    )
    return _avg_ratings_by_year(films.toDF("year", *YEARLY_AVG_COLUMNS))


def compute_mood_stats_from_documents(documents: DataFrame) -> DataFrame:
    """Compute mean rating and document count per stored category."""
    films = filter_non_neutral_mood(documents).select(
        "genre_summary.category", rating_on("letterboxd")
    )
    return _avg_ratings_by_mood(films.toDF("genre_category", "scaled_rating"))


def compute_tier_stats_from_documents(
    documents: DataFrame, major_min_films: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Compute rating mean, stddev and distinct film count per studio tier from documents.

    Unlike ``compute_tier_stats_from_tables``, empty tiers are omitted and a tier with a single
    rating has a null stddev.
    """
    credits = explode_studio_credits(filter_has_base_rating_field(documents))
    labelled = _add_studio_tier(credits, F.count_distinct("id"), major_min_films)
    return _aggregate_by_tier(labelled, F.stddev_samp("scaled_rating"))


def yearly_ratings(
    spark: SparkSession, data_dir: str, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Compare yearly mean ratings for films that match on exact title across all three platforms.

    Base films with the same title and year are not deduplicated.
    """
    return compute_yearly_ratings_from_tables(
        read_clean_tables(spark, data_dir, *TITLED_SOURCES, years=years)
    )


def genre_mood_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ratings of emotionally positive and fear-based films.

    A film's mood is the sign of its mean genre score.
    """
    return compute_mood_stats_from_tables(read_with_orphans(spark, data_dir, "genres"))


def studio_tier_ratings(
    spark: SparkSession, data_dir: str, major_min_films: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Compare rating mean and standard deviation for major and small studios.

    A film's rating counts once for each of its studios, and a film can be in both tiers.
    """
    return compute_tier_stats_from_tables(
        read_with_orphans(spark, data_dir, "studios"), major_min_films
    )


def doc_yearly_ratings(
    spark: SparkSession, data_dir: str, years: YearRange = STUDY_YEARS
) -> DataFrame:
    """Compute each platform's mean rating per year from stored documents with all three sources."""
    return compute_yearly_ratings_from_documents(
        read_input(spark, data_dir, "film_docs"), years
    )


def doc_genre_mood_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positive and fear-based films by the category stored in the documents."""
    return compute_mood_stats_from_documents(read_input(spark, data_dir, "film_docs"))


def doc_studio_tier_ratings(
    spark: SparkSession, data_dir: str, major_min_films: int = MAJOR_STUDIO_MIN_FILMS
) -> DataFrame:
    """Compare major and small studios using the studio lists in the stored documents."""
    return compute_tier_stats_from_documents(
        read_input(spark, data_dir, "film_docs"), major_min_films
    )
