"""Jobs that export the document collection to CSV or JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.films import flatten_ratings
from filmlake.sources.exports import export_csv, export_json
from filmlake.sources.inputs import read_input
from filmlake.sources.scratch import new_scratch_path


def export_films_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export one flat CSV record per document to ``films_csv``, and read the export back.

    Studios are ``|``-delimited. Empty strings are indistinguishable from null in CSV and are read
    back as null.
    """
    flattened = read_input(spark, data_dir, "film_docs").select(
        "doc_id",
        "letterboxd_id",
        "title",
        "release_year",
        *flatten_ratings(),
        F.array_join("studios", "|").alias("studios"),
    )
    return export_csv(
        flattened, output_dir or new_scratch_path(spark, "exports"), "films_csv"
    )


def document_json_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the nested documents as JSON Lines to ``films_json``, and read them back.

    Nulls are written explicitly, so a missing source stays distinct from one without a rating.
    """
    documents = read_input(spark, data_dir, "film_docs")
    exported = export_json(
        documents, output_dir or new_scratch_path(spark, "exports"), "films_json"
    )
    return exported.select("doc_id", "line", "title", "ratings", "studios")
