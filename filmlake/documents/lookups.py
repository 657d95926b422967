"""Jobs that store an existing collection partitioned by year and run lookups against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import FEARFUL
from filmlake.operators.reshape import union_with_label
from filmlake.sources.collection import Collection
from filmlake.sources.inputs import read_input


def document_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    film_id: int | None = None,
    key: str | None = None,
    year: int = 2005,
    category: str = FEARFUL,
    flags: tuple[bool, bool, bool] = (False, True, True),
    studio: str | None = None,
) -> DataFrame:
    """Store the collection partitioned by year, and query it by id, key, year, mood and flags.

    ``flags`` are the source flags for Letterboxd, IMDb and Rotten Tomatoes. ``film_id`` defaults to
    the maximum id in the collection and ``key`` to the minimum match key. Passing ``studio`` adds
    a lookup by studio. Lookups by id, key, year and studio read only partitions with a match.
    """
    documents = read_input(spark, data_dir, "film_docs")
    collection = Collection(spark, output_dir, year_folders=True)
    collection.replace(documents)
    if film_id is None or key is None:
        max_id, min_key = documents.agg(
            F.max("letterboxd_id"), F.min("match_key")
        ).first()
        film_id = max_id if film_id is None else film_id
        key = min_key if key is None else key
    has_letterboxd, has_imdb, has_rt = flags
    results = {
        "by_id": collection.find(letterboxd_id=film_id),
        "by_key": collection.find(match_key=key),
        "by_year": collection.find(release_year=year),
        "by_category": collection.find(category=category),
        "by_flags": collection.find(
            has_letterboxd=has_letterboxd,
            has_imdb_movies=has_imdb,
            has_rotten_tomatoes=has_rt,
        ),
    }
    if studio is not None:
        results["by_studio"] = collection.find(studio=studio)
    output_cols = ["lookup", "doc_id", "letterboxd_id", "title", "release_year"]
    return union_with_label(results, "lookup").select(*output_cols)


def studio_film_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the collection, and return its studio-to-document lookup table.

    The collection is partitioned by year, so ``Collection.find`` reads only a studio's years.
    """
    collection = Collection(spark, output_dir, year_folders=True)
    collection.replace(read_input(spark, data_dir, "film_docs"))
    return collection.studio_lookup()
