"""Individual read, write and export operations on the table and document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis.questions import yearly_ratings
from filmlake.functions.csv_text import header_names
from filmlake.maintenance.tables import open_table_store
from filmlake.plans.cleaning import count_rows, read_clean_tables
from filmlake.schemas import EXTERNAL_SOURCES
from filmlake.sources.collection import Collection
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.exports import export_csv
from filmlake.sources.inputs import read_delivery, read_input
from filmlake.sources.scratch import new_scratch_path
from filmlake.sources.store import TableStore

RATINGS_BY_GENRE_SQL = """
    SELECT genre, count(*) AS films, avg(scaled_rating) AS avg_rating
    FROM genres JOIN movies USING (id)
    GROUP BY genre
"""


def _read_external_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if table not in EXTERNAL_SOURCES:
        raise ValueError(
            f"table must be one of {EXTERNAL_SOURCES}; build_tables loads the others together"
        )
    return read_clean_tables(spark, data_dir, table, strict=True)[table]


def table_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "imdb",
) -> DataFrame:
    """Drop one external platform's table if present, and recreate it with its declared schema."""
    clean_df = _read_external_table(spark, data_dir, table)
    return TableStore(spark, output_dir).replace({table: clean_df}).table(table)


def table_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, table: str = "rt"
) -> DataFrame:
    """Truncate and reload an external platform's table atomically so readers never see it empty."""
    clean_df = _read_external_table(spark, data_dir, table)
    txn = TableStore(spark, output_dir).begin()
    txn.create(table, clean_df.schema)
    txn.append(table, clean_df)
    txn.commit()
    return txn.table(table)


def table_bulk_insert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the cleaned rows to the five tables without validation, and return row counts."""
    txn = TableStore(spark, output_dir).begin()
    written_tables = run_per_table(read_clean_tables(spark, data_dir), txn.append)
    txn.commit()
    return count_rows(txn.tables(*written_tables))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be loaded into each table, without writing anything."""
    return count_rows(read_clean_tables(spark, data_dir))


def sql_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text: str = RATINGS_BY_GENRE_SQL,
) -> DataFrame:
    """Run a Spark SQL query over the stored tables, loading any missing tables first."""
    return open_table_store(spark, data_dir, output_dir).snapshot().sql(text)


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the yearly ratings as CSV with a header, then read back and return the export."""
    export_dir = output_dir or new_scratch_path(spark, "exports")
    return export_csv(yearly_ratings(spark, data_dir), export_dir, "query_a_results")


def document_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append ``film_docs`` to a collection, and return its total and per-source document counts."""
    collection = Collection(spark, output_dir)
    collection.append(read_input(spark, data_dir, "film_docs"))
    return collection.counts()


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored documents in full, using the declared nested schema."""
    return read_input(spark, data_dir, "film_docs")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct CSV header in a delivery into trimmed, lowercase column names."""
    headers_df = read_delivery(spark, data_dir).select("source", "header").distinct()
    return headers_df.withColumn("names", header_names(F.col("header")))
