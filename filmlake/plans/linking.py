"""Link records from the three platforms into nested film documents.

Every source except the base films is first reduced to one row per id or match key, so joins never
fan out.

When no id or match key is skewed, each source is pre-partitioned: it is shuffled once by that key,
then aggregated and joined without another shuffle. Otherwise, duplicates are aggregated in a
separate shuffle, and each join gets additional shuffles so that skewed partitions can be split.

The match key includes the year. Documents that will be written are therefore linked in partitions
by year slice, and need no further shuffle to be clustered.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.films import NEUTRAL, mean_genre_score, build_genre_summary
from filmlake.functions.numbers import nan_as_null, to_int
from filmlake.functions.text import match_key, trimmed
from filmlake.operators.dedup import keep_last
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import collect_distinct_ordered, collect_ordered_list
from filmlake.operators.sizing import Repartitioner, gathering, build_slicer
from filmlake.plans.cleaning import (
    clean_keeping_orphans,
    repartition_by_film,
    union_sources_by_role,
)
from filmlake.schemas import (
    CHILD_SOURCES,
    DOCUMENT_TYPES,
    GENRE_TYPE,
    ROW_NO,
    SOURCES,
    STUDY_YEARS,
    TITLED_SOURCES,
    Tables,
    YearRange,
)
from filmlake.session import settings

_SLICE_COLUMN = "year_slice"
# Avoid a shuffle when the join inputs are partitioned by only one of the join keys.
_SLICED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _build_genre_struct(name_column: str) -> Column:
    return F.struct(
        trimmed(name_column).alias("name"), to_int("genre_score").alias("genre_score")
    )


def union_keyed_titles(sources: Tables) -> DataFrame:
    """Union the sources that have titles, using role names as columns, and add ``match_key``."""
    return union_sources_by_role(sources).withColumn(
        "match_key", match_key("title", "year")
    )


def build_genre_lists(genres: DataFrame) -> DataFrame:
    """Return ``id, genres``: distinct non-blank genres with integer scores, in file order."""
    valid_genres = genres.filter(F.col("id").isNotNull() & trimmed("genre").isNotNull())
    records = valid_genres.select(
        "id", ROW_NO, _build_genre_struct("genre").alias("genres")
    )
    return collect_distinct_ordered(records, "id", "genres", ROW_NO)


def filter_named_credits(studios: DataFrame) -> DataFrame:
    """Trim studio names and drop rows with a null id or a blank name."""
    credits = studios.withColumn("studio", trimmed("studio"))
    return credits.filter(F.col("id").isNotNull() & F.col("studio").isNotNull())


def build_studio_lists(studios: DataFrame) -> DataFrame:
    """Return ``id, studios``: each film's distinct studio names, in file order."""
    credits = filter_named_credits(studios).withColumnRenamed("studio", "studios")
    return collect_distinct_ordered(credits, "id", "studios", ROW_NO)


def _with_match_key(
    df: DataFrame, title_column: str, repartitioner: Repartitioner | None
) -> DataFrame:
    keyed_df = df.withColumn("match_key", match_key(title_column, "year")).filter(
        F.isnotnull("match_key")
    )
    return repartitioner(keyed_df, "match_key") if repartitioner else keyed_df


def _get_grouping_keys(df: DataFrame) -> list[str]:
    """Return the match key column, plus the slice column if ``df`` is partitioned by it."""
    return [name for name in ("match_key", _SLICE_COLUMN) if name in df.columns]


def build_imdb_records(
    imdb: DataFrame, repartitioner: Repartitioner | None = None
) -> DataFrame:
    """Deduplicate IMDb rows by match key, taking all values from the last row."""
    keyed_df = _with_match_key(imdb, "name", repartitioner)
    return keep_last(keyed_df, _get_grouping_keys(keyed_df), ROW_NO).select(
        *_get_grouping_keys(keyed_df),
        trimmed("name").alias("title"),
        to_int("year").alias("release_year"),
        nan_as_null("scaled_score").alias("scaled_score"),
        trimmed("genre").alias("genre"),
        F.when(trimmed("genre").isNotNull(), to_int("genre_score")).alias(
            "genre_score"
        ),
        trimmed("company").alias("company"),
    )


def build_rt_records(
    rt: DataFrame, repartitioner: Repartitioner | None = None
) -> DataFrame:
    """Return one record per match key, with the first row's values and the genres of all rows."""
    value_columns = ["movie_title", "year", "scaled_audience_rating", "studio_name"]
    first_row_aggs = [F.min_by(name, ROW_NO).alias(name) for name in value_columns]
    # A blank genre is kept as a struct with a null name.
    genre = F.when(F.col("genre_split").isNotNull(), _build_genre_struct("genre_split"))
    keyed_df = _with_match_key(rt, "movie_title", repartitioner)
    keys = _get_grouping_keys(keyed_df)
    return (
        keyed_df.withColumn("genre", genre)
        .groupBy(*keys, "genre")
        .agg(F.min(ROW_NO).alias(ROW_NO), *first_row_aggs)
        .groupBy(*keys)
        .agg(
            collect_ordered_list(F.col("genre"), ROW_NO).alias("genres"),
            *first_row_aggs,
        )
        .select(
            *keys,
            trimmed("movie_title").alias("title"),
            to_int("year").alias("release_year"),
            nan_as_null("scaled_audience_rating").alias("scaled_audience_rating"),
            trimmed("studio_name").alias("studio_name"),
            "genres",
        )
    )


def build_external_records(
    imdb: DataFrame, rt: DataFrame, repartitioner: Repartitioner | None = None
) -> DataFrame:
    """Return ``match_key, imdb, rt``: one struct per platform, null if it lacks the key."""

    def nest_as_struct(records: DataFrame, name: str) -> DataFrame:
        keys = _get_grouping_keys(records)
        return records.select(
            *keys, F.struct(*records.columns[len(keys) :]).alias(name)
        )

    imdb = nest_as_struct(build_imdb_records(imdb, repartitioner), "imdb")
    rt = nest_as_struct(build_rt_records(rt, repartitioner), "rt")
    if not repartitioner:
        return imdb.join(rt, "match_key", "full")
    # Unlike a full outer join, an aggregation preserves the partitioning for the next join.
    grouped = imdb.unionByName(rt, allowMissingColumns=True).groupBy(
        *_get_grouping_keys(imdb)
    )
    return grouped.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in ("imdb", "rt")]
    )


def build_base_records(sources: Tables, gathered: bool = False) -> DataFrame:
    """Return one record per base row, with its genre and studio lists, if any."""
    base = sources["movies"].select(
        "id",
        trimmed("name").alias("title"),
        to_int("date").alias("release_year"),
        match_key("name", "date").alias("match_key"),
        F.struct(nan_as_null("scaled_rating").alias("scaled_rating")).alias("base"),
    )
    if "genres" not in sources and "studios" not in sources:
        null_genres = F.lit(None).cast(f"array<{GENRE_TYPE}>")
        return base.withColumns(
            {"genres": null_genres, "studios": F.lit(None).cast("array<string>")}
        )
    genres = build_genre_lists(sources["genres"])
    studios = build_studio_lists(sources["studios"])
    if gathered:
        return base.join(genres, "id", "left").join(studios, "id", "left")
    return lookup_join(base, genres.join(studios, "id", "full"), "id", "left")


def filter_unmatched_records(external: DataFrame, claimed_keys: DataFrame) -> DataFrame:
    """Return the external records whose ``match_key`` is not in ``claimed_keys``."""
    return external.join(
        claimed_keys.select("match_key").distinct(), "match_key", "left_anti"
    )


def link_records(
    base: DataFrame, external: DataFrame, claimed_keys: DataFrame
) -> DataFrame:
    """Build one document per base record and one per external record not in ``claimed_keys``."""
    linked_df = lookup_join(base, external, "match_key", "left")
    unmatched_df = filter_unmatched_records(external, claimed_keys)
    return _to_documents(linked_df.unionByName(unmatched_df, allowMissingColumns=True))


def _build_match_key_repartitioner(sources: Tables) -> Repartitioner | None:
    # Base rows with a null id are kept and would land in one task, so count null in the skew check.
    keyed_sources = [(sources["movies"], F.xxhash64("id"))]
    keyed_sources += [
        (sources[name], F.col("id")) for name in CHILD_SOURCES if name in sources
    ]
    for name in TITLED_SOURCES:
        roles = SOURCES[name].roles
        keyed_sources.append((sources[name], match_key(roles["title"], roles["year"])))
    return gathering(keyed_sources)


def _shuffle_key() -> Column:
    # Salt null match keys with a hash of the id, which can never equal a real match key.
    return F.coalesce("match_key", F.xxhash64("id").cast("string"))


def _join_records(
    base: DataFrame, external: DataFrame, *extra_conditions: Column
) -> DataFrame:
    """Join pre-partitioned records into documents; the outer join keeps external-only records."""
    right_df = external.withColumnRenamed("match_key", "its_key")
    joined_df = base.join(
        right_df, [_shuffle_key() == F.col("its_key"), *extra_conditions], "full"
    )
    return _to_documents(
        joined_df.withColumn("match_key", F.coalesce("match_key", "its_key"))
    )


def _link_partitioned_sources(
    sources: Tables, repartitioner: Repartitioner
) -> DataFrame:
    """Build documents from sources already partitioned by ``repartition_by_film``."""
    external = build_external_records(sources["imdb"], sources["rt"], repartitioner)
    return _join_records(build_base_records(sources, gathered=True), external)


def link_documents(sources: Tables, bucketed: bool = False) -> DataFrame:
    """Build one document per base row and one per match key found only on external platforms.

    Genres and studios may both be omitted from ``sources`` when their lists are not needed.
    If they are ``bucketed`` the same way as the films, they are nested and joined without a shuffle.
    """
    if repartitioner := _build_match_key_repartitioner(sources):
        return _link_partitioned_sources(
            sources if bucketed else repartition_by_film(sources, repartitioner),
            repartitioner,
        )
    return link_records(
        build_base_records(sources),
        build_external_records(sources["imdb"], sources["rt"]),
        claimed_keys=build_base_records({"movies": sources["movies"]}),
    )


def clean_and_link(sources: Tables, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Strictly clean and link the five raw sources, with fewer shuffles than separate steps.

    Cleaning leaves one row per film and deduplicates the child rows. A single shuffle by id is
    therefore enough to nest and join the child rows, and that join also drops the orphans.
    """
    if repartitioner := _build_match_key_repartitioner(sources):
        return _link_partitioned_sources(
            clean_keeping_orphans(repartition_by_film(sources, repartitioner), years),
            repartitioner,
        )
    cleaned = clean_keeping_orphans(sources, years)
    films = build_base_records({"movies": cleaned["movies"]})
    base = (
        films.drop("genres", "studios")
        .join(build_genre_lists(cleaned["genres"].repartition("id")), "id", "left")
        .join(build_studio_lists(cleaned["studios"].repartition("id")), "id", "left")
    )
    return link_records(
        base, build_external_records(cleaned["imdb"], cleaned["rt"]), claimed_keys=films
    )


@contextmanager
def linked_by_year(
    sources: Tables, strict_years: YearRange | None = None
) -> Iterator[DataFrame]:
    """Yield documents partitioned by release year. Write them before the context exits.

    The documents match ``link_documents``, or ``clean_and_link`` if ``strict_years`` is given.
    """
    repartitioner = _build_match_key_repartitioner(sources)
    if not repartitioner:
        linked_df = (
            clean_and_link(sources, strict_years)
            if strict_years
            else link_documents(sources)
        )
        yield linked_df.hint("rebalance", "release_year")
        return
    assign_slice = build_slicer(
        [(sources[n], to_int(SOURCES[n].roles["year"])) for n in TITLED_SOURCES]
    )

    def repartition_by_slice(df: DataFrame, key: str) -> DataFrame:
        return repartitioner(
            df.withColumn(_SLICE_COLUMN, assign_slice(to_int("year"), F.col(key))),
            _SLICE_COLUMN,
        )

    sources = repartition_by_film(sources, repartitioner)
    if strict_years:
        sources = clean_keeping_orphans(sources, strict_years)
    base = build_base_records(sources, gathered=True)
    base = repartitioner(
        base.withColumn("own_slice", assign_slice(base.release_year, _shuffle_key())),
        "own_slice",
    )
    external = build_external_records(
        sources["imdb"], sources["rt"], repartition_by_slice
    )
    with settings(base.sparkSession, _SLICED_JOIN_CONF):
        yield _join_records(base, external, F.col("own_slice") == F.col(_SLICE_COLUMN))


def link_full_matches(sources: Tables) -> DataFrame:
    """Build only the documents matched on all three platforms, for which inner joins suffice."""
    external = build_external_records(sources["imdb"], sources["rt"])
    matched_df = external.filter(F.col("imdb").isNotNull() & F.col("rt").isNotNull())
    return _to_documents(
        lookup_join(build_base_records(sources), matched_df, "match_key")
    )


def build_empty_documents(films: DataFrame, *extra_columns: str) -> DataFrame:
    """Build documents with no source data from ``title, release_year, match_key`` rows."""
    null_lit, false_lit = F.lit(None), F.lit(False)
    defaults = {
        "letterboxd_id": null_lit,
        "ratings": F.struct(null_lit, null_lit, null_lit),
        "genres": F.struct(F.array(), null_lit, F.array()),
        "genre_summary": F.struct(null_lit, F.lit(NEUTRAL)),
        "studios": F.array(),
        "source_metadata": F.struct(null_lit, null_lit),
        "source_flags": F.struct(false_lit, false_lit, false_lit),
    }
    typed_defaults = [
        value.cast(DOCUMENT_TYPES[name]).alias(name) for name, value in defaults.items()
    ]
    return films.select(
        "title", "release_year", "match_key", *typed_defaults, *extra_columns
    )


def _to_documents(records: DataFrame) -> DataFrame:
    base = F.col("base")
    imdb = F.col("imdb")
    rt = F.col("rt")
    imdb_genre = F.struct(
        imdb["genre"].alias("name"), imdb["genre_score"].alias("genre_score")
    )
    return records.withColumn("mean_score", mean_genre_score(F.col("genres"))).select(
        F.col("id").alias("letterboxd_id"),
        F.coalesce("title", "imdb.title", "rt.title").alias("title"),
        F.coalesce("release_year", "imdb.release_year", "rt.release_year").alias(
            "release_year"
        ),
        "match_key",
        F.struct(
            base.alias("letterboxd"),
            F.when(imdb.isNotNull(), F.struct("imdb.scaled_score")).alias(
                "imdb_movies"
            ),
            F.when(rt.isNotNull(), F.struct("rt.scaled_audience_rating")).alias(
                "rotten_tomatoes"
            ),
        ).alias("ratings"),
        F.struct(
            F.coalesce("genres", F.array()).alias("letterboxd"),
            F.when(imdb["genre"].isNotNull(), imdb_genre).alias("imdb_movies"),
            F.coalesce(rt["genres"], F.array()).alias("rotten_tomatoes"),
        ).alias("genres"),
        build_genre_summary(F.col("mean_score")).alias("genre_summary"),
        F.coalesce("studios", F.array()).alias("studios"),
        F.struct(
            imdb["company"].alias("imdb_movies_company"),
            rt["studio_name"].alias("rotten_tomatoes_studio_name"),
        ).alias("source_metadata"),
        F.struct(
            base.isNotNull().alias("has_letterboxd"),
            imdb.isNotNull().alias("has_imdb_movies"),
            rt.isNotNull().alias("has_rotten_tomatoes"),
        ).alias("source_flags"),
    )
