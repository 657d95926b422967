"""Jobs that read CSV deliveries, load each with strict validation, or combine their valid rows."""

from __future__ import annotations

import logging
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.errors import LoadRejectedError, Violations, format_violations
from filmlake.ingest.tables import empty_tables, load_tables
from filmlake.plans.cleaning import (
    to_table_schema,
    clean_keeping_orphans,
    count_rows,
    drop_orphans,
    union_tables_by_role,
)
from filmlake.plans.constraints import has_long_text
from filmlake.plans.inspection import COUNT_COLUMNS, inspect_deliveries
from filmlake.schemas import (
    CHILD_SOURCES,
    ROLE_TYPES,
    SOURCES,
    STUDY_YEARS,
    TABLES,
    YearRange,
)
from filmlake.sources.concurrent import run_concurrently
from filmlake.sources.delivered_files import (
    open_deliveries,
    open_delivery_folder,
    read_source_records,
)
from filmlake.sources.files import Folder
from filmlake.sources.inputs import read_listed_files
from filmlake.sources.scratch import new_scratch_path
from filmlake.sources.store import Snapshot, TableStore

log = logging.getLogger(__name__)

_LOAD_RESULT_SCHEMA = (
    "delivery string, status string, source string, stored_rows bigint"
)
_MAX_CONCURRENT_LOADS = 8


def read_csv_files(
    spark: SparkSession, data_dir: str, split_bytes: int | None = None
) -> DataFrame:
    """Read delivered CSV files of any size as numbered records, and flag unreadable input.

    Files come from ``csv_files.parquet``, falling back to ``delivery/<source>/``. They are read in
    splits of ``split_bytes``, with the same parsing rules as the table and document loads. A quote
    is special only at the start of a field, lines may end in LF, CRLF or CR, and blank lines and a
    leading byte order mark are skipped.

    A record is ``complete``, ``incomplete``, or ``malformed`` if it has extra fields. A file with
    no header or an unterminated quote yields a single ``unreadable`` record numbered 0.
    """
    records = read_source_records(open_deliveries(spark, data_dir).files, split_bytes)
    filtered = records.filter((F.col("record_no") > 0) | F.isnotnull("file_fault"))
    return filtered.select("file_no", "record_no", "status", *ROLE_TYPES)


def csv_files_to_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Combine the CSV files of all deliveries into one set of five tables, and return their rows.

    The files are cleaned as one delivery, so deduplication keeps the earliest row per key. This
    load is never rejected. Malformed input is logged and skipped, and rows exceeding a text length
    limit are dropped along with their child rows. ``load_or_refuse_delivery`` counts these
    violations per delivery.
    """
    files = open_deliveries(spark, data_dir).files.withColumn("delivery", F.lit(""))
    tables = {
        name: to_table_schema(df.filter(~has_long_text(SOURCES[name])), name)
        for name, df in clean_keeping_orphans(
            read_listed_files(files).logged(), years
        ).items()
    }
    tables |= {
        name: drop_orphans(tables[name], tables["movies"]) for name in CHILD_SOURCES
    }
    return union_tables_by_role(
        load_tables(TableStore(spark, output_dir), tables).tables(*TABLES)
    )


def load_delivery(
    store: TableStore, delivery_dir: str, years: YearRange = STUDY_YEARS
) -> Snapshot:
    """Overwrite the five tables from the CSV files, with headers, in ``<delivery_dir>/<source>/``.

    Any violation raises ``LoadRejectedError`` with per-source counts, leaving the store unchanged.
    """
    inspection = inspect_deliveries(
        open_delivery_folder(store.spark, delivery_dir), years
    )
    ((delivery_id, violations),) = inspection.faults()
    if violations:
        raise LoadRejectedError(violations)
    return load_tables(store, inspection.tables(delivery_id))


def get_delivery_store(
    spark: SparkSession, output_dir: str, delivery: str
) -> TableStore:
    """Return the table store that ``load_or_refuse_delivery`` writes for a delivery."""
    return TableStore(spark, f"{output_dir}/delivery-{quote(delivery, safe='')}")


def load_or_refuse_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: str | None = None,
    years: YearRange = STUDY_YEARS,
) -> DataFrame:
    """Load each CSV delivery into its own five tables, or reject the entire delivery.

    Files come from ``csv_files.parquet``, optionally filtered to ``delivery``, falling back to
    ``delivery/<source>/``. The result has one row per delivery and source. A delivery is marked
    ``refused``, and its tables are left empty, if a source has no files or any of these violations:

    - ``bad_files``: a file is unreadable, or its header is missing a declared column;
    - ``malformed``: a record has more fields than the header;
    - ``bad_numbers``: an invalid number in the id or year of a complete record, or in any field of
      a record to be stored;
    - ``too_long``: a record to be stored has text exceeding its column's length limit.
    """
    inspection = inspect_deliveries(open_deliveries(spark, data_dir, delivery), years)
    output_root = output_dir or new_scratch_path(spark, "deliveries")
    # All loads write their counts to one directory, so the report's query plan stays the same size.
    results_dir = Folder(spark, new_scratch_path(spark, "report")).make_temporary(
        "outcomes"
    )

    def process_delivery(delivery_id: str, violations: Violations) -> None:
        store = get_delivery_store(spark, output_root, delivery_id)
        if violations:
            log.error(
                "delivery %s refused: %s", delivery_id, format_violations(violations)
            )
            status = "refused"
            snapshot = store.replace(empty_tables(spark))
        else:
            status = "loaded"
            snapshot = load_tables(store, inspection.tables(delivery_id))
        row_counts = count_rows(snapshot.tables(*TABLES)).toDF("source", "stored_rows")
        result = row_counts.withColumns(
            {"delivery": F.lit(delivery_id), "status": F.lit(status)}
        )
        result.write.parquet(f"{results_dir}/{uuid4().hex}")

    pending = inspection.faults()
    while batch := dict(islice(pending, _MAX_CONCURRENT_LOADS)):
        run_concurrently(
            spark,
            batch,
            lambda delivery_id: process_delivery(delivery_id, batch[delivery_id]),
        )
    load_results = spark.read.schema(_LOAD_RESULT_SCHEMA).parquet(
        results_dir, recursiveFileLookup=True
    )
    report = inspection.counts.join(load_results, ["delivery", "source"])
    return report.select("delivery", "source", "status", *COUNT_COLUMNS, "stored_rows")
