"""Update the stored document collection without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import flatten_ratings, has_source, rating_on
from filmlake.functions.numbers import to_int
from filmlake.functions.text import match_key, trimmed
from filmlake.operators.dedup import keep_last
from filmlake.operators.joins import bloom_prefilter, lookup_join
from filmlake.plans.cleaning import clean_sources, drop_orphans
from filmlake.plans.feeds import (
    build_changed_film_rows,
    filter_valid_ratings,
    get_latest_changes,
)
from filmlake.plans.linking import (
    build_base_records,
    build_empty_documents,
    build_external_records,
    link_records,
    linked_by_year,
)
from filmlake.schemas import CHILD_SOURCES, RATING_FIELDS, SOURCES, Tables
from filmlake.sources.collection import Collection
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.inputs import read_input, read_sources
from filmlake.sources.scratch import materialize

# Maps each platform in the rating feed to its document field.
_FEED_PLATFORMS = {"imdb": "imdb_movies", "rt": "rotten_tomatoes"}


def get_latest_document_ids(documents_df: DataFrame) -> DataFrame:
    """Return each film's latest ``doc_id`` and its document count as ``copies``.

    Films are keyed by id, falling back to match key. A document with neither is treated as unique.
    """
    id_is_null = F.isnull("letterboxd_id")
    dedup_keys = [
        F.col("letterboxd_id"),
        F.when(id_is_null, F.col("match_key")),
        F.when(id_is_null & F.isnull("match_key"), F.col("doc_id")),
    ]
    latest_df = documents_df.groupBy(*dedup_keys).agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    return latest_df.select("doc_id", "copies")


def compact_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove duplicates left by repeated appends, keeping each film's latest document unchanged.

    Reads the collection in ``output_dir`` if it exists, and the ``film_docs`` input otherwise.
    """
    collection = Collection(spark, output_dir)
    collection_exists = collection.exists()
    documents_df = (
        collection.documents()
        if collection_exists
        else read_input(spark, data_dir, "film_docs")
    )
    latest_ids_df = get_latest_document_ids(documents_df)
    collection.replace(documents_df.join(latest_ids_df, "doc_id", "left_semi"))
    rating = rating_on("letterboxd").alias("letterboxd_rating")
    compacted_df = collection.documents().join(latest_ids_df, "doc_id")
    return compacted_df.select(
        "doc_id", "letterboxd_id", "match_key", "title", rating, "copies"
    )


def get_latest_external_ratings(feed_df: DataFrame) -> DataFrame:
    """Return the latest ``imdb`` and ``rt`` ratings per match key, with a title and year."""
    valid_df = filter_valid_ratings(
        feed_df.filter(F.col("platform").isin(*_FEED_PLATFORMS))
    )
    latest_df = keep_last(
        valid_df, ["match_key", "platform"], F.struct("seen_at", "update_id")
    )
    rating_cols = [
        F.max(F.when(F.col("platform") == platform, F.col("rating"))).alias(platform)
        for platform in _FEED_PLATFORMS
    ]
    return latest_df.groupBy("match_key").agg(
        trimmed(F.min_by("title", "platform")).alias("title"),
        to_int(F.min("year")).alias("release_year"),
        *rating_cols,
    )


def _merge_external_ratings(documents_df: DataFrame) -> DataFrame:
    """Merge non-null ``imdb`` and ``rt`` values into ``ratings`` and set their source flags."""
    ratings = F.col("ratings")
    flags = F.col("source_flags")
    for column, platform in _FEED_PLATFORMS.items():
        has_update = F.isnotnull(column)
        new_rating = F.struct(F.col(column).alias(RATING_FIELDS[platform]))
        current_rating = F.col(f"ratings.{platform}")
        ratings = ratings.withField(
            platform, F.when(has_update, new_rating).otherwise(current_rating)
        )
        flags = flags.withField(f"has_{platform}", has_update | has_source(platform))
    return documents_df.withColumns({"ratings": ratings, "source_flags": flags})


def upsert_ratings(collection: Collection, ratings_df: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_external_ratings``; return ``match_key, action`` per key."""
    candidates_df = bloom_prefilter(
        collection.candidates(ratings_df, "match_key"), ratings_df, "match_key"
    )
    updates_df = ratings_df.select("match_key", *_FEED_PLATFORMS)
    matched_df = materialize(lookup_join(candidates_df, updates_df, "match_key"))
    matched_keys_df = matched_df.select("match_key").distinct()
    unmatched_df = ratings_df.join(matched_keys_df, "match_key", "left_anti")
    inserts_df = build_empty_documents(unmatched_df, *_FEED_PLATFORMS)
    upserts_df = matched_df.unionByName(inserts_df, allowMissingColumns=True)
    collection.update(removed=matched_df, added=_merge_external_ratings(upserts_df))
    refreshed_df = matched_keys_df.withColumn("action", F.lit("refreshed"))
    actions_df = ratings_df.select("match_key").join(refreshed_df, "match_key", "left")
    return actions_df.fillna({"action": "inserted"})


def refresh_document_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest imdb and rt ratings into the stored documents by match key.

    Only matching documents are rewritten, and a new document is inserted for each unmatched key.
    If ``output_dir`` has no collection, it is first initialized with the lenient documents (linked
    from uncleaned sources).
    """
    collection = Collection(spark, output_dir)
    if not collection.exists():
        with linked_by_year(read_sources(spark, data_dir)) as linked_df:
            collection.replace(linked_df, dealt=True)
    ratings_df = materialize(
        get_latest_external_ratings(read_input(spark, data_dir, "rating_feed"))
    )
    actions_df = upsert_ratings(collection, ratings_df)
    return lookup_join(collection.documents(), actions_df, "match_key", "left").select(
        "letterboxd_id",
        "match_key",
        *flatten_ratings(),
        *map(has_source, _FEED_PLATFORMS.values()),
        F.coalesce("action", F.lit("untouched")).alias("action"),
    )


def relink_films(
    collection: Collection, sources: Tables, changes_df: DataFrame
) -> None:
    """Apply film changes to a collection that was linked from the cleaned ``sources``.

    Only the old and new match keys of changed films are relinked. If the collection is partitioned
    by year, lookups are pruned to the partitions that contain matching documents.
    """
    latest_changes_df = materialize(get_latest_changes(changes_df))
    changed_ids_df = latest_changes_df.select(F.col("id").alias("letterboxd_id"))
    films_df = build_changed_film_rows(latest_changes_df).withColumnRenamed(
        "release_year", "date"
    )

    def find_documents(lookup_df: DataFrame, key_col: str) -> DataFrame:
        matched_df = collection.find_all(lookup_df, key_col)
        return materialize(
            matched_df.select("doc_id", "letterboxd_id", "match_key", "source_flags")
        )

    stale_df = find_documents(changed_ids_df, "letterboxd_id")
    new_keys_df = films_df.select(match_key("name", "date").alias("match_key"))
    keys_df = materialize(stale_df.select("match_key").union(new_keys_df).distinct())
    affected_df = find_documents(keys_df, "match_key")
    unchanged_df = lookup_join(
        affected_df, changed_ids_df, "letterboxd_id", "left_anti"
    )

    def filter_external_source(name: str) -> DataFrame:
        roles = SOURCES[name].roles
        keyed_df = sources[name].withColumn(
            "match_key", match_key(roles["title"], roles["year"])
        )
        return lookup_join(
            bloom_prefilter(keyed_df, keys_df, "match_key"),
            keys_df,
            "match_key",
            "left_semi",
        )

    child_tables = {
        name: drop_orphans(bloom_prefilter(sources[name], films_df, "id"), films_df)
        for name in CHILD_SOURCES
    }
    retained_keys_df = unchanged_df.filter(has_source("letterboxd")).select("match_key")
    relinked_df = link_records(
        build_base_records({"movies": films_df, **child_tables}),
        build_external_records(
            filter_external_source("imdb"), filter_external_source("rt")
        ),
        claimed_keys=new_keys_df.union(retained_keys_df),
    )
    external_only_df = affected_df.filter(~has_source("letterboxd"))
    collection.update(removed=stale_df.unionByName(external_only_df), added=relinked_df)


def relink_changed_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored documents and relink their external records.

    A retitled film is linked to the external data for its new match key, and an external record
    that no longer matches any film becomes a standalone document. If ``output_dir`` has no
    collection, it is first initialized with the strict documents (linked from cleaned sources).
    """
    cleaned_sources = clean_sources(read_sources(spark, data_dir))
    sources = run_per_table(cleaned_sources, lambda _, df: materialize(df))
    collection = Collection(spark, output_dir)
    if not collection.exists():
        with linked_by_year(sources) as linked_df:
            collection.replace(linked_df, dealt=True)
    relink_films(collection, sources, read_input(spark, data_dir, "movie_changes"))
    return collection.documents().select(
        "letterboxd_id",
        "title",
        "release_year",
        "match_key",
        "studios",
        "genre_summary.category",
        *flatten_ratings(),
    )
