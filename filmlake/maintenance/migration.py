"""Migration of the film document collection into the five relational tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import nan_as_null
from filmlake.maintenance.documents import get_latest_document_ids
from filmlake.plans.cleaning import split_tables
from filmlake.plans.delivery import LOADED, is_too_long, key_columns_by_role
from filmlake.schemas import CHILD_SOURCES, ROLE_TYPES, TABLES, TableSpec
from filmlake.sources.csv_records import value_by_source
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import materialize
from filmlake.sources.store import TableStore

_CANDIDATE_KEY = ["source", "doc_id", "position"]


def documents_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate each film's latest document into the five tables and report every row's outcome.

    A document with an id yields a candidate film row, plus one row per ``position`` in its genres
    and studios. Each external rating yields a candidate row for its platform's table. ``outcome``
    is the first applicable of ``incomplete``, ``too_long``, ``orphan``, ``duplicate`` and
    ``loaded``. Rejected rows are written to the ``quarantine`` table with that reason. Values are
    neither trimmed nor converted.
    """
    documents = read_input(spark, data_dir, "film_docs")
    latest_documents = documents.join(
        get_latest_document_ids(documents), "doc_id", "left_semi"
    )
    candidates = materialize(validate_candidate_rows(latest_documents))
    is_loaded = F.col("outcome") == LOADED
    quarantine = candidates.filter(~is_loaded).withColumnRenamed("outcome", "reason")
    tables = split_tables(candidates.filter(is_loaded), "table_name")
    TableStore(spark, output_dir).replace({**tables, "quarantine": quarantine})
    return candidates


def validate_candidate_rows(documents: DataFrame) -> DataFrame:
    """Return the documents' candidate rows, with columns named by role and an ``outcome``.

    Film ids must be unique across documents. This allows orphaned genres and studios to be
    detected from their own document, without a join.
    """
    is_orphan = F.col("source").isin(*CHILD_SOURCES) & F.isnotnull("film_fault")
    row_reason = value_by_source(
        {name: _row_rejection_reason(spec) for name, spec in TABLES.items()}
    )
    rejection_reason = F.coalesce(row_reason, F.when(is_orphan, "orphan"))
    candidates = materialize(
        _extract_candidate_rows(documents).withColumn("fault", rejection_reason)
    )
    first_per_key = (
        candidates.filter(F.isnull("fault"))
        .groupBy("source", *key_columns_by_role())
        .agg(F.min(F.struct("doc_id", "position")).alias("first"))
        .select("source", "first.*", F.lit(LOADED).alias("outcome"))
    )
    outcome = F.coalesce("fault", "outcome", F.lit("duplicate")).alias("outcome")
    # Join on the candidate key rather than the table key to avoid skew from heavily repeated keys.
    validated = candidates.join(first_per_key, _CANDIDATE_KEY, "left").select(
        *_CANDIDATE_KEY, outcome, *ROLE_TYPES
    )
    return validated.withColumnRenamed("source", "table_name")


def _row_rejection_reason(spec: TableSpec) -> Column:
    """Return the rejection reason from row-level checks on the role columns, or null if valid."""
    null_checks = [
        F.isnull(nan_as_null(field.role) if field.type == "double" else field.role)
        for field in spec.fields
        if field.required
    ]
    return F.when(F.greatest(*null_checks), "incomplete").when(
        is_too_long(spec), "too_long"
    )


def _build_candidate_struct(
    source: str, index: Column | int = 0, **values: Column
) -> Column:
    role_cols = [
        values.get(role, F.lit(None)).cast(dtype).alias(role)
        for role, dtype in ROLE_TYPES.items()
    ]
    return F.struct(
        F.lit(source).alias("source"), F.lit(index + 1).alias("position"), *role_cols
    )


def _extract_candidate_rows(documents: DataFrame) -> DataFrame:
    """Extract all candidate rows in a single pass, each with its document's ``film_fault``."""
    film_cols = {
        "id": F.col("letterboxd_id"),
        "title": F.col("title"),
        "year": F.col("release_year"),
        "rating": F.col("ratings.letterboxd.scaled_rating"),
    }

    def get_genre_cols(genre: Column) -> dict[str, Column]:
        return {"genre": genre["name"], "genre_score": genre["genre_score"]}

    def build_external(
        source: str,
        rating_path: str,
        rating_field: str,
        studio_field: str,
        genre: Column,
    ) -> Column:
        values = {
            "rating": F.col(rating_path)[rating_field],
            "studio": F.col("source_metadata")[studio_field],
        }
        candidate = _build_candidate_struct(
            source,
            title=film_cols["title"],
            year=film_cols["year"],
            **values,
            **get_genre_cols(genre),
        )
        return F.when(F.isnotnull(rating_path), F.array(candidate))

    genres = F.col("genres.letterboxd")
    base_arrays = [
        F.array(_build_candidate_struct("movies", **film_cols)),
        F.transform(
            genres,
            lambda genre, i: _build_candidate_struct(
                "genres", i, id=film_cols["id"], **get_genre_cols(genre)
            ),
        ),
        F.transform(
            "studios",
            lambda name, i: _build_candidate_struct(
                "studios", i, id=film_cols["id"], studio=name
            ),
        ),
    ]
    imdb = build_external(
        "imdb",
        "ratings.imdb_movies",
        "scaled_score",
        "imdb_movies_company",
        F.col("genres.imdb_movies"),
    )
    rt = build_external(
        "rt",
        "ratings.rotten_tomatoes",
        "scaled_audience_rating",
        "rotten_tomatoes_studio_name",
        F.get("genres.rotten_tomatoes", 0),
    )
    candidate_arrays = F.array(
        *[F.when(film_cols["id"].isNotNull(), array) for array in base_arrays], imdb, rt
    )
    return (
        documents.withColumns(film_cols)
        .select(
            "doc_id",
            _row_rejection_reason(TABLES["movies"]).alias("film_fault"),
            F.explode(candidate_arrays).alias("offers"),
        )
        .select("doc_id", "film_fault", F.inline("offers"))
    )
