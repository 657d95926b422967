"""Jobs that build the document collection from the sources."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import flatten_ratings
from filmlake.functions.text import trimmed
from filmlake.operators.reshape import union_with_label
from filmlake.plans.linking import clean_and_link, linked_by_year
from filmlake.schemas import SOURCES, STUDY_YEARS, YearRange
from filmlake.sources.collection import Collection
from filmlake.sources.csv_records import (
    TEXT_ROLES,
    parse_numbers,
    parse_records,
    select_source_rows,
)
from filmlake.sources.inputs import read_delivery, read_input, read_sources
from filmlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def store_documents(
    documents: DataFrame,
    output_dir: str | None,
    append: bool = False,
    year_folders: bool | None = None,
    dealt: bool = False,
) -> Collection:
    """Overwrite or append to the collection in ``output_dir``, and log the resulting counts."""
    collection = Collection(documents.sparkSession, output_dir, year_folders)
    if append:
        collection.append(documents, dealt)
    else:
        collection.replace(documents, dealt)
    log.info("the collection holds %s", collection.counts().first().asDict())
    return collection


def load_documents_lenient(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
    year_folders: bool | None = None,
) -> DataFrame:
    """Link the raw sources for all years into film documents, and store them.

    Every base row produces a document, even with a null or duplicate id, as does every match key
    found only on the external platforms. ``year_folders`` partitions the output by year, which
    speeds up lookups in a large collection.
    """
    with linked_by_year(read_sources(spark, data_dir)) as documents:
        collection = store_documents(
            documents, output_dir, append, year_folders, dealt=True
        )
    return collection.documents().drop("doc_id")


def load_documents_strict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
    years: YearRange = STUDY_YEARS,
    year_folders: bool | None = None,
) -> DataFrame:
    """Clean the sources with the table-load rules, link them into documents, and store them."""
    with linked_by_year(read_sources(spark, data_dir), years) as documents:
        collection = store_documents(
            documents, output_dir, append, year_folders, dealt=True
        )
    return collection.documents().drop("doc_id")


def csv_to_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    append: bool = False,
) -> DataFrame:
    """Link a CSV delivery into documents, store them, and return one flat row per document.

    Malformed records are dropped and invalid values become null; no other cleaning is applied.
    """
    parsed = parse_records(read_delivery(spark, data_dir)).drop(
        "file_name", "header", "record"
    )
    trimmed_cols = {role: trimmed(role) for role in TEXT_ROLES}
    records = materialize(parse_numbers(parsed).withColumns(trimmed_cols))
    sources = {
        name: select_source_rows(records, spec) for name, spec in SOURCES.items()
    }
    with linked_by_year(sources) as documents:
        stored = store_documents(documents, output_dir, append, dealt=True).documents()
    return stored.select(
        "letterboxd_id",
        "title",
        "release_year",
        "match_key",
        *flatten_ratings(),
        "genre_summary.category",
        "studios",
        "source_flags.*",
    )


def document_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Migrate an existing collection to a new load, reporting document counts after each step.

    The steps are: store the existing documents, append the strict load, append an empty load, and
    overwrite the collection with the strict load.
    """
    new_documents = materialize(clean_and_link(read_sources(spark, data_dir)))
    collection = Collection(spark, output_dir)
    steps = {
        "initial": (collection.replace, read_input(spark, data_dir, "film_docs")),
        "append": (collection.append, new_documents),
        "append_empty": (collection.append, new_documents.filter(F.lit(False))),
        "replace": (collection.replace, new_documents),
    }
    counts = {}
    for step, (write, documents) in steps.items():
        write(documents)
        counts[step] = collection.counts()
    return union_with_label(counts, "step")
