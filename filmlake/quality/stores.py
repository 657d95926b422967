"""Reconcile the document collection with the five tables at the film level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import NEUTRAL, rating_on
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all, union_with_label
from filmlake.plans.cleaning import to_role_schema, clean_partitioned_tables
from filmlake.plans.linking import linked_by_year
from filmlake.plans.traits import classify_film_sentiment
from filmlake.schemas import STUDY_YEARS, TABLES, Tables, YearRange
from filmlake.sources.collection import Collection
from filmlake.sources.inputs import read_sources
from filmlake.sources.store import TableStore

_FACT_COLUMNS = ["id", "aspect", "label", "value"]
# Map each platform to its table name and to its document field.
_EXTERNAL_TABLES = {"imdb": "imdb", "rotten_tomatoes": "rt"}
_DOCUMENT_FIELDS = {
    "letterboxd": "letterboxd",
    "imdb": "imdb_movies",
    "rotten_tomatoes": "rotten_tomatoes",
}


def reconcile_stores(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str | None = None,
    documents_dir: str | None = None,
    load: bool = True,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """List every film fact that exists only in the tables or only in the documents.

    A fact's ``aspect`` is ``film`` (title and year), ``genre`` (name and score), ``studio``,
    ``mood`` or ``rating`` (platform and rating). Text and numbers are compared exactly, so a
    mismatch produces one row per store. Both stores are first reloaded from the cleaned sources,
    without enforcing text length limits. If ``load`` is false, their current contents are compared.
    """
    store = TableStore(spark, tables_dir)
    collection = Collection(spark, documents_dir)
    if load:
        sources = read_sources(spark, data_dir)
        store.replace(clean_partitioned_tables(sources, years), dealt=True)
        with linked_by_year(sources, years) as linked_df:
            collection.replace(linked_df, dealt=True)
    facts_by_store = {
        "tables": extract_table_facts(store.snapshot().tables(*TABLES)),
        "documents": extract_document_facts(collection.documents()),
    }
    # One shuffle on all fact columns diffs both ways and avoids skew from films with many facts.
    return (
        union_with_label(facts_by_store, "store")
        .groupBy(*_FACT_COLUMNS)
        .agg(
            *[F.bool_or(F.col("store") == name).alias(name) for name in facts_by_store]
        )
        .filter(F.col("tables") != F.col("documents"))
        .select(
            *_FACT_COLUMNS,
            F.when(F.col("tables"), "tables").otherwise("documents").alias("only_in"),
        )
    )


def extract_table_facts(tables: Tables) -> DataFrame:
    """Return ``id, aspect, label, value`` rows, joining external ratings on exact title and year."""
    films = to_role_schema(tables["movies"], TABLES["movies"])
    film_moods = films.join(classify_film_sentiment(tables["genres"]), "id", "left")
    facts = [
        _select_facts(films, "film", "title", "year"),
        _select_facts(films, "rating", F.lit("letterboxd"), "rating"),
        _select_facts(film_moods, "mood", F.coalesce("genre_category", F.lit(NEUTRAL))),
        _select_facts(tables["genres"], "genre", "genre", "genre_score"),
        _select_facts(tables["studios"], "studio", "studio"),
    ]
    external_tables = {
        platform: to_role_schema(tables[name], TABLES[name])
        for platform, name in _EXTERNAL_TABLES.items()
    }
    ratings = union_with_label(external_tables, "platform").select(
        "title", "year", "platform", "rating"
    )
    film_ratings = lookup_join(
        films.select("id", "title", "year"), ratings, ["title", "year"]
    )
    return union_all(
        [*facts, _select_facts(film_ratings, "rating", "platform", "rating")]
    )


def extract_document_facts(documents: DataFrame) -> DataFrame:
    """Return ``id, aspect, label, value`` rows for the documents that have a film id."""
    films = documents.withColumnRenamed("letterboxd_id", "id").filter(F.isnotnull("id"))
    genres = films.select("id", F.inline("genres.letterboxd"))
    facts = [
        _select_facts(films, "film", "title", "release_year"),
        _select_facts(films, "mood", "genre_summary.category"),
        _select_facts(genres, "genre", "name", "genre_score"),
        _select_facts(films, "studio", F.explode("studios")),
    ]
    rating_facts = [
        _select_facts(films, "rating", F.lit(platform), rating_on(field)).filter(
            F.isnotnull("value")
        )
        for platform, field in _DOCUMENT_FIELDS.items()
    ]
    return union_all(facts + rating_facts)


def _select_facts(
    df: DataFrame, aspect: str, label: Column | str, value: Column | str | None = None
) -> DataFrame:
    facts = df.select(
        "id", F.lit(aspect), label, F.lit(None) if value is None else value
    )
    return facts.toDF(*_FACT_COLUMNS).withColumn("value", F.col("value").cast("double"))
