"""Approximate matching to recover links that the exact match key misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.text import match_key, normalized_title
from filmlake.matching.keys import read_keyed_titles
from filmlake.operators.edit_distance import edit_distance_join
from filmlake.operators.graphs import (
    connected_components,
    build_star_edges,
    summarize_components,
)
from filmlake.operators.joins import lookup_join
from filmlake.operators.minhash import find_similar_texts
from filmlake.schemas import EXTERNAL_SOURCES, TITLED_SOURCES
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize


def _extract_title(key_col: str) -> Column:
    return F.substring_index(key_col, "_", 1)


def _extract_year(key_col: str) -> Column:
    return F.substring_index(key_col, "_", -1).cast("bigint")


def _build_match_key(title: Column | str, year: Column | str) -> Column:
    return F.concat_ws("_", title, year)


def _get_unmatched_and_base_keys(
    titles: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unmatched external ``source, match_key`` rows, the base keys and the base rows.

    The last two cover only base rows with an id: the distinct ``base_key`` values, and the
    ``base_key, id`` rows including duplicates.
    """
    keyed_titles = titles.filter(F.isnotnull("match_key"))
    is_film = (F.col("source") == "movies") & F.isnotnull("id")
    source_flags = [
        F.bool_or(F.col("source") == name).alias(name) for name in TITLED_SOURCES
    ]
    keys = materialize(
        keyed_titles.groupBy("match_key").agg(
            F.bool_or(is_film).alias("film"), *source_flags
        )
    )
    unmatched = keys.filter(~F.col("movies")).unpivot(
        "match_key", EXTERNAL_SOURCES, "source", "has"
    )
    base_key = F.col("match_key").alias("base_key")
    return (
        unmatched.filter("has").select("source", "match_key"),
        keys.filter("film").select(base_key),
        keyed_titles.filter(is_film).select(base_key, "id"),
    )


def _select_best_matches(
    candidates: DataFrame, base: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Return the ``best`` film and the number of distinct candidate films per external key.

    A base key may have very many films. Films with only one candidate key are pre-aggregated,
    so only those with several keys need a distinct count.
    """
    candidate_keys = candidates.select("base_key").distinct()
    base = materialize(
        lookup_join(base, candidate_keys, "base_key", "left_semi").distinct()
    )
    multi_key_ids = base.groupBy("id").count().filter(F.col("count") > 1)
    films = (
        lookup_join(
            base,
            multi_key_ids.select("id", F.col("id").alias("shared_id")),
            "id",
            "left",
        )
        .groupBy("base_key", "shared_id")
        .agg(
            F.min("id").alias("id"),
            F.count_if(F.isnull("shared_id")).alias("own_films"),
        )
    )
    return (
        candidates.join(films, "base_key")
        .groupBy("source", "match_key")
        .agg(
            F.min(F.struct(*order_by, "id", "base_key")).alias("best"),
            (F.sum("own_films") + F.count_distinct("shared_id")).alias("candidates"),
        )
    )


def match_by_nearest_year(titles: DataFrame, max_gap: int = 2) -> DataFrame:
    """Match each unmatched external key to the base film with the same title and nearest year."""
    unmatched, _, base = _get_unmatched_and_base_keys(titles)
    gaps = [gap for gap in range(-max_gap, max_gap + 1) if gap]
    gap = F.col("year_gap")
    candidates = unmatched.withColumn("year_gap", F.explode(F.lit(gaps))).withColumn(
        "base_key",
        _build_match_key(_extract_title("match_key"), _extract_year("match_key") - gap),
    )
    matches = _select_best_matches(candidates, base, F.abs(gap), -gap, gap)
    return matches.select(
        "source", "match_key", "best.id", "best.year_gap", "candidates"
    )


def link_near_years(spark: SparkSession, data_dir: str, max_gap: int = 2) -> DataFrame:
    """Recover the links that fail only because the platforms disagree on the year.

    Candidates are ranked by smallest gap, then earliest base year, then lowest id.
    """
    return match_by_nearest_year(read_keyed_titles(spark, data_dir), max_gap)


def match_by_fuzzy_title(titles: DataFrame) -> DataFrame:
    """Match each unmatched external key to the base film with the same year and closest title."""
    unmatched, base_keys, base = _get_unmatched_and_base_keys(titles)

    def split_key(df: DataFrame, key_col: str) -> DataFrame:
        return df.select(
            _extract_year(key_col).alias("year"), _extract_title(key_col).alias("text")
        )

    unmatched_titles = split_key(unmatched.select("match_key").distinct(), "match_key")
    candidates = edit_distance_join(
        unmatched_titles, split_key(base_keys, "base_key"), ["year"]
    ).select(
        _build_match_key("left", "year").alias("match_key"),
        _build_match_key("right", "year").alias("base_key"),
        "distance",
    )
    matches = _select_best_matches(
        materialize(lookup_join(candidates, unmatched, "match_key")), base, "distance"
    )
    return matches.select(
        "source", "match_key", "best.id", "best.base_key", "best.distance", "candidates"
    )


def link_fuzzy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the links that fail because of up to two typos or dropped accents in a title.

    The search is exhaustive. Candidates are ranked by smallest edit distance, then lowest id.
    """
    return match_by_fuzzy_title(read_keyed_titles(spark, data_dir))


def approx_similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles across platforms and years: missed links, editions and sequels.

    Pairs share at least 80% of their trigrams. MinHash may miss a few pairs in a thousand.
    """
    titles = read_keyed_titles(spark, data_dir).select(
        normalized_title("title").alias("text")
    )
    return find_similar_texts(titles).toDF("title_a", "title_b", "similarity")


def cluster_match_keys(film_keys: DataFrame) -> DataFrame:
    """Cluster the keys in ``id, match_key`` rows by shared id, or by same title in adjacent years."""
    valid_keys = film_keys.filter(F.isnotnull("match_key")).select("id", "match_key")
    memberships = materialize(valid_keys.toDF("group", "member").distinct())
    keys = memberships.select(F.col("member").alias("dst")).distinct()
    candidate_edges = keys.withColumn(
        "src", _build_match_key(_extract_title("dst"), _extract_year("dst") - 1)
    )
    adjacent_year_edges = candidate_edges.join(keys.toDF("src"), "src", "left_semi")
    labels = connected_components(
        build_star_edges(memberships).unionByName(adjacent_year_edges)
    )
    clusters = summarize_components(memberships, labels)
    return clusters.toDF("match_key", "cluster_key", "cluster_size", "film_ids")


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the match keys that may refer to the same film, for manual review.

    Keys are linked if they have the same title and their years differ by one, or if they share an
    id in the sources or the change feed. Links are transitive, with no depth limit.
    """
    change_keys = read_input(spark, data_dir, "movie_changes").select(
        "id", match_key("name", "date")
    )
    return cluster_match_keys(
        read_keyed_titles(spark, data_dir).select("id", "match_key").union(change_keys)
    )
