"""Streaming ingestion of CSV records into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.operators.dedup import is_complete
from filmlake.operators.reshape import union_all
from filmlake.schemas import INPUT_SCHEMAS, ROW_NO, SOURCES, Tables
from filmlake.sources.concurrent import run_per_table
from filmlake.sources.csv_records import parse_records
from filmlake.sources.store import Transaction, TableStore
from filmlake.streaming.runtime import run_stream, build_store_writer

QUARANTINE_TABLE = "quarantine"


def build_landing_tables(parsed_df: DataFrame) -> Tables:
    """Split records into per-source tables of string fields, and quarantine malformed records."""
    tables = {
        name: parsed_df.filter((F.col("source") == name) & ~F.col("malformed")).select(
            ROW_NO,
            "source",
            "file_name",
            *[F.col(field.role).alias(field.name) for field in spec.fields],
        )
        for name, spec in SOURCES.items()
    }
    malformed_df = parsed_df.filter("malformed").select(
        ROW_NO, "source", "file_name", "header", "record"
    )
    return {**tables, QUARANTINE_TABLE: malformed_df}


def land_records(records: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append a stream of CSV records to the landing and quarantine tables."""

    def apply_batch(txn: Transaction, batch_df: DataFrame) -> None:
        run_per_table(build_landing_tables(parse_records(batch_df)), txn.append)

    return build_store_writer(records, store, apply_batch)


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest every CSV record exactly once, and return the stored record counts per file.

    ``complete`` counts the landed records that have a value in all declared columns.
    """
    snapshot = run_stream(
        data_dir, "csv_records", TableStore(spark, output_dir), land_records, follow
    )
    flagged_dfs = []
    for name in [*SOURCES, QUARANTINE_TABLE]:
        table_df = snapshot.table(name, if_absent=INPUT_SCHEMAS["csv_records"])
        flag_cols = [
            F.lit(name != QUARANTINE_TABLE).alias("landed"),
            is_complete(table_df).alias("complete"),
        ]
        flagged_dfs.append(table_df.select(ROW_NO, "source", "file_name", *flag_cols))
    is_landed = F.col("landed")
    return (
        union_all(flagged_dfs)
        .groupBy("source", "file_name")
        .agg(
            F.count_if(is_landed).alias("landed"),
            F.count_if(is_landed & F.col("complete")).alias("complete"),
            F.count_if(~is_landed).alias("quarantined"),
            F.max(ROW_NO).alias("last_row_no"),
        )
    )
