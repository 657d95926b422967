"""Jobs that nest child rows into document arrays and flatten those arrays back into rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import mean_genre_score, build_genre_summary
from filmlake.plans.linking import build_genre_lists, build_studio_lists
from filmlake.sources.inputs import read_input, read_source


def nest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each film's distinct genres in file order, with their mean score and mood.

    Documents store integer scores, so a film whose only score is 0.5 is classified as neutral.
    """
    genre_lists = build_genre_lists(read_source(spark, data_dir, "genres"))
    scored = genre_lists.withColumn("mean_score", mean_genre_score(F.col("genres")))
    summarized = scored.withColumn("summary", build_genre_summary(F.col("mean_score")))
    return summarized.select("id", "genres", "summary.*")


def nest_studios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each film's distinct trimmed studio names in file order."""
    return build_studio_lists(read_source(spark, data_dir, "studios"))


def flatten_genres(documents: DataFrame) -> DataFrame:
    """Explode each platform's genres into one row per genre, with its 1-based array position."""
    genre_arrays = {
        "letterboxd": F.col("genres.letterboxd"),
        "imdb_movies": F.array("genres.imdb_movies"),
        "rotten_tomatoes": F.col("genres.rotten_tomatoes"),
    }
    by_platform = F.map_from_arrays(
        F.lit(list(genre_arrays)), F.array(*genre_arrays.values())
    )
    return (
        documents.select("doc_id", F.explode(by_platform).alias("platform", "records"))
        .select("doc_id", "platform", F.posexplode("records").alias("index", "record"))
        .filter(F.col("record").isNotNull())
        .select(
            "doc_id",
            "platform",
            (F.col("index") + 1).alias("position"),
            F.col("record.name").alias("genre"),
            "record.genre_score",
        )
    )


def unnest_document_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored documents' genres from all three platforms into one table."""
    return flatten_genres(read_input(spark, data_dir, "film_docs"))
