"""Strict cleaning: drop incomplete rows, deduplicate by key, filter by year, then drop orphans.

The order matters. A film whose first complete row is out of range is dropped, even if a later
duplicate is in range. Ratings and scores are validated last: a non-numeric value is an error only
in a row that would otherwise be kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.errors import LoadRejectedError
from filmlake.operators.dedup import is_complete, keep_first
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_with_label
from filmlake.operators.sizing import Repartitioner, gathering
from filmlake.schemas import (
    BASE_SOURCES,
    CHILD_SOURCES,
    ALL_FIELDS_FILLED,
    ROLE_TYPES,
    ROW_NO,
    SOURCES,
    STUDY_YEARS,
    TABLES,
    Tables,
    TableSpec,
    YearRange,
)
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.inputs import ReadResult, read_sources_with_errors
from filmlake.sources.scratch import materialize

KEPT, BAD_NUMBER = "kept", "bad_number"


def _has_all_fields(df: DataFrame) -> Column:
    return (
        F.isnotnull(ALL_FIELDS_FILLED)
        if ALL_FIELDS_FILLED in df.columns
        else is_complete(df)
    )


def _has_all_numbers(complete_df: DataFrame) -> Column:
    return (
        is_complete(complete_df)
        if ALL_FIELDS_FILLED in complete_df.columns
        else F.lit(True)
    )


def keep_first_complete_rows(df: DataFrame, source: str) -> DataFrame:
    """Deduplicate by the source's key, keeping the first row with no missing values."""
    return keep_first(df.filter(_has_all_fields(df)), SOURCES[source].key, ROW_NO)


def is_in_year_range(source: str, years: YearRange = STUDY_YEARS) -> Column:
    """Check whether a row's year, before any truncation, is within the range."""
    return F.col(SOURCES[source].roles["year"]).between(*years)


def drop_orphans(children: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep the child rows whose ``id`` exists in ``movies``."""
    return lookup_join(children, movies.select("id"), "id", "left_semi")


def _join_stored_films(children: DataFrame, films: DataFrame, how: str) -> DataFrame:
    """Sort-merge join on ``id`` alone, so the output partitioning matches the bucketing.

    Materialized films feed the join directly from its shuffle, so AQE can split a skewed partition.
    """
    return children.join(films.hint("merge"), "id", how)


def repartition_by_film(sources: Tables, repartitioner: Repartitioner) -> Tables:
    """Co-partition films, genres and studios by id, so grouping or joining by film needs no shuffle.

    Duplicates are not reduced before this shuffle and each film goes to a single partition, so the
    sources must not have hot keys.
    """
    return sources | {
        name: repartitioner(sources[name], "id")
        for name in BASE_SOURCES
        if name in sources
    }


def _build_film_repartitioner(sources: Tables) -> Repartitioner | None:
    if not any(name in sources for name in CHILD_SOURCES):
        return None
    return gathering(
        [(sources[name], F.col("id")) for name in BASE_SOURCES if name in sources]
    )


def clean_keeping_orphans(sources: Tables, years: YearRange = STUDY_YEARS) -> Tables:
    """Clean the sources without dropping orphans, for plans that join children to films anyway."""
    deduplicated = {
        name: keep_first_complete_rows(df, name) for name, df in sources.items()
    }
    valid = {name: df.filter(_has_all_numbers(df)) for name, df in deduplicated.items()}
    return {
        name: df if SOURCES[name].is_child else df.filter(is_in_year_range(name, years))
        for name, df in valid.items()
    }


def clean_sources(sources: Tables, years: YearRange = STUDY_YEARS) -> Tables:
    """Return the cleaned rows in their source schema. Genres and studios also require ``movies``."""
    repartitioner = _build_film_repartitioner(sources)
    cleaned = clean_keeping_orphans(
        repartition_by_film(sources, repartitioner) if repartitioner else sources, years
    )

    def semi_join_films(df: DataFrame) -> DataFrame:
        films = cleaned["movies"].select("id")
        return (
            df.join(films, "id", "left_semi")
            if repartitioner
            else drop_orphans(df, films)
        )

    return cleaned | {
        name: semi_join_films(cleaned[name])
        for name in CHILD_SOURCES
        if name in cleaned
    }


def to_table_schema(df: DataFrame, source: str, *extra: str) -> DataFrame:
    """Rename and cast cleaned source columns to the schema of their target table."""
    columns_by_role = SOURCES[source].roles
    typed_columns = [
        F.col(columns_by_role[f.role]).cast(f.type).alias(f.name)
        for f in TABLES[source].fields
    ]
    return df.select(*typed_columns, *extra)


def clean_tables(sources: Tables, years: YearRange = STUDY_YEARS) -> Tables:
    """Clean the sources and return them as typed tables."""
    return {
        name: to_table_schema(df, name)
        for name, df in clean_sources(sources, years).items()
    }


def clean_partitioned_tables(
    sources: Tables, years: YearRange = STUDY_YEARS, extra: Sequence[str] = ()
) -> Tables:
    """Like ``clean_tables``, but leave films, genres and studios partitioned by film id for a store.

    The films are cleaned once, and the shuffle that removes orphans also serves the bucketed write.
    Every table keeps the ``extra`` columns of its source.
    """
    if repartitioner := _build_film_repartitioner(sources):
        sources = repartition_by_film(sources, repartitioner)
    tables = {
        n: to_table_schema(df, n, *extra)
        for n, df in clean_keeping_orphans(sources, years).items()
    }
    films = tables["movies"] = materialize(tables["movies"])
    return {
        name: (
            _join_stored_films(df, films[["id"]], "inner")
            if name in CHILD_SOURCES
            else df
        )
        for name, df in tables.items()
    }


def read_clean_tables(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    years: YearRange = STUDY_YEARS,
    strict: bool = False,
) -> Tables:
    """Read the named sources, by default all five, as cleaned tables in the order given.

    Errors are logged. If ``strict``, ``raise_on_fatal_errors`` raises ``LoadRejectedError`` instead.
    """
    read_result = read_sources_with_errors(spark, data_dir, *names)
    if strict:
        raise_on_fatal_errors(read_result, years)
    return clean_tables(read_result.sources if strict else read_result.logged(), years)


def raise_on_fatal_errors(
    read_result: ReadResult, years: YearRange = STUDY_YEARS
) -> None:
    """Raise ``LoadRejectedError`` for malformed files or records and for fatal numeric errors.

    An invalid id or year is fatal in any complete row. An invalid rating or score is fatal only in
    a row that would otherwise be kept.
    """
    all_errors = Counter(read_result.fault_counts())
    fatal_errors = Counter(
        read_result.fault_counts(only_fatal=True) if all_errors else {}
    )
    # Only sources with an invalid rating or score need cleaning to tell whether the error is fatal.
    if suspect_sources := {source for source, _ in all_errors - fatal_errors}:
        required_sources = (
            suspect_sources | {"movies"}
            if suspect_sources & set(CHILD_SOURCES)
            else suspect_sources
        )
        verdicts = _union_verdicts(
            classify_first_rows(
                {n: read_result.sources[n] for n in required_sources}, years
            )
        )
        bad_number_counts = (
            verdicts.filter(F.col("verdict") == BAD_NUMBER).groupBy("source").count()
        )
        fatal_errors.update(
            {
                (source, BAD_NUMBER): count
                for source, count in bad_number_counts.collect()
            }
        )
    if fatal_errors:
        raise LoadRejectedError(dict(fatal_errors))


def classify_first_rows(sources: Tables, years: YearRange = STUDY_YEARS) -> Tables:
    """Return the first complete row for each key, with its ``verdict``.

    Each result is materialized. Films, genres and studios were last shuffled by film id.
    """
    classified: Tables = {}

    def classify_source(name: str, df: DataFrame) -> DataFrame:
        first_rows = keep_first_complete_rows(df, name)
        if SOURCES[name].is_child:
            films = filter_accepted_rows(classified["movies"]).select(
                "id", F.lit(True).alias("has_film")
            )
            candidates = _join_stored_films(first_rows, films, "left")
            drop_reason = F.when(F.isnull("has_film"), "orphan")
        else:
            candidates = first_rows
            drop_reason = F.when(~is_in_year_range(name, years), "out_of_range")
        verdict = drop_reason.when(_has_all_numbers(first_rows), KEPT).otherwise(
            BAD_NUMBER
        )
        return materialize(
            candidates.select(ROW_NO, *SOURCES[name].columns, verdict.alias("verdict"))
        )

    for is_child in (False, True):
        batch = {
            name: df
            for name, df in sources.items()
            if SOURCES[name].is_child == is_child
        }
        classified |= run_per_table(batch, classify_source)
    return {name: classified[name] for name in sources}


def filter_accepted_rows(classified_df: DataFrame) -> DataFrame:
    """Return the rows from ``classify_first_rows`` that pass cleaning."""
    return classified_df.filter(F.col("verdict") == KEPT)


def _union_verdicts(classified: Tables) -> DataFrame:
    return union_with_label(
        {name: df.select(ROW_NO, "verdict") for name, df in classified.items()},
        "source",
    )


def classify_all_rows(sources: Tables, classified: Tables) -> DataFrame:
    """Return ``source, row_no, verdict`` for every input row, given ``classify_first_rows`` output."""
    verdicts = _union_verdicts(classified)
    all_rows = union_with_label(
        {
            n: df.select(ROW_NO, _has_all_fields(df).alias("complete"))
            for n, df in sources.items()
        },
        "source",
    )
    fallback_verdict = F.when(F.col("complete"), "duplicate").otherwise("incomplete")
    # Join on the row number rather than the key to avoid skew from heavily duplicated keys.
    return all_rows.join(verdicts, ["source", ROW_NO], "left").select(
        "source", ROW_NO, F.coalesce("verdict", fallback_verdict).alias("verdict")
    )


def to_role_schema(df: DataFrame, spec: TableSpec, *extra: str) -> DataFrame:
    """Rename a table's columns to their roles, filling missing roles with null."""
    columns_by_role = spec.roles
    columns = [
        (F.col(columns_by_role[role]) if role in columns_by_role else F.lit(None))
        .try_cast(data_type)
        .alias(role)
        for role, data_type in ROLE_TYPES.items()
    ]
    return df.select(*extra, *columns)


def union_sources_by_role(sources: Tables) -> DataFrame:
    """Union the sources into one DataFrame with ``source``, ``row_no`` and the role columns."""
    normalized = {
        name: to_role_schema(df, SOURCES[name], ROW_NO) for name, df in sources.items()
    }
    return union_with_label(normalized, "source")


def union_tables_by_role(tables: Tables) -> DataFrame:
    """Union the typed tables into one DataFrame with ``table_name`` and the role columns."""
    return union_with_label(
        {name: to_role_schema(df, TABLES[name]) for name, df in tables.items()},
        "table_name",
    )


def split_tables(df: DataFrame, label_column: str) -> Tables:
    """Split role-schema rows into the five typed tables by the table name in ``label_column``."""
    return {
        name: df.filter(F.col(label_column) == name).select(
            *[
                F.col(field.role).cast(field.type).alias(field.name)
                for field in spec.fields
            ]
        )
        for name, spec in TABLES.items()
    }


def count_rows(tables: Tables) -> DataFrame:
    """Return ``table_name, row_count`` for every table, including empty ones."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(counts, "table_name")
