"""Read the five sources from CSV files with headers and varying column order and line endings.

A file listing has the columns ``delivery, source, file_no, path, size``. It is built either by
listing directories or by extracting files from a table that stores their full contents.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions import loose_csv
from filmlake.functions.csv_text import NULL_TOKENS
from filmlake.functions.numbers import whole_bigint
from filmlake.functions.text import trimmed
from filmlake.operators.reshape import create_literal_df, union_with_label
from filmlake.schemas import (
    INPUT_SCHEMAS,
    KEY_ROLES,
    ROLE_TYPES,
    ROW_NO,
    SOURCES,
    TableSpec,
)
from filmlake.sources.concurrent import run_concurrently
from filmlake.sources.csv_records import role_position
from filmlake.sources.csv_splits import read_blocks
from filmlake.sources.files import Folder
from filmlake.sources.scratch import materialize, new_scratch_path
from filmlake.sources.staging import stage_files
from filmlake.sources.task_files import is_accessible, list_files, write_files

UNREADABLE, HEADER = "unreadable", "header"
MALFORMED = "malformed"
INCOMPLETE = "incomplete"
COMPLETE = "complete"


class Deliveries(NamedTuple):
    """The distinct ``delivery`` labels and a listing of their files from known sources."""

    labels: DataFrame
    files: DataFrame


def list_source_files(
    spark: SparkSession, paths: Mapping[str, str], label: str = ""
) -> DataFrame:
    """Build a file listing from one file or directory per source, numbering files in name order.

    If any path is on storage that only Spark can read, the files are staged to scratch space and
    the listing points to the copies.
    """
    locations = [
        (label, source, Folder(spark, path).uri()) for source, path in paths.items()
    ]
    if all(is_accessible(uri) for *_, uri in locations):
        return list_files(
            create_literal_df(spark, ["delivery", "source", "path"], locations)
        )
    staged_by_source = run_concurrently(
        spark, paths, lambda source: stage_files(spark, paths[source])
    )
    return union_with_label(staged_by_source, "source").select(
        F.lit(label).alias("delivery"), "*"
    )


def open_delivery_folder(spark: SparkSession, path: str) -> Deliveries:
    """Open the single delivery in ``<path>/<source>/``, labelled with the base name of ``path``."""
    folder = Folder(spark, path)
    paths = {
        source: f"{folder.path}/{source}" for source in SOURCES if folder.exists(source)
    }
    if not paths:
        raise FileNotFoundError(f"{path} has a folder for none of {', '.join(SOURCES)}")
    label = folder.path.rsplit("/", 1)[-1]
    labels_df = create_literal_df(spark, ["delivery"], [(label,)])
    return Deliveries(labels_df, list_source_files(spark, paths, label))


def open_deliveries(
    spark: SparkSession, data_dir: str, label: str | None = None
) -> Deliveries:
    """Open the deliveries in ``csv_files.parquet``, falling back to ``delivery/<source>/``.

    If ``label`` is given, only that delivery is returned. Files stored in the table are written to
    scratch space byte for byte, so that large files can be read in parallel.
    """
    label_filter = F.lit(True) if label is None else F.col("delivery") == label
    if not Folder(spark, data_dir).exists("csv_files.parquet"):
        deliveries = open_delivery_folder(spark, f"{data_dir}/delivery")
        return Deliveries(*(df.filter(label_filter) for df in deliveries))
    csv_files_df = spark.read.schema(INPUT_SCHEMAS["csv_files"]).parquet(
        f"{data_dir}/csv_files.parquet"
    )
    source_files_df = csv_files_df.filter(
        label_filter & F.col("source").isin(*SOURCES)
    ).drop("file_name")
    relative_path = F.format_string("%s/%d.csv", "source", "file_no")
    files_df = materialize(
        write_files(
            source_files_df, new_scratch_path(spark, "delivered"), relative_path
        )
    )
    return Deliveries(
        csv_files_df.filter(label_filter).select("delivery").distinct(), files_df
    )


def read_source_records(
    files_df: DataFrame, split_bytes: int | None = None
) -> DataFrame:
    """Read the listed files into one row per record, with a ``status`` and a string column per role.

    Each file also yields a row with ``record_no`` 0 and status ``header`` or ``unreadable``. A
    record with more fields than the header is ``malformed`` and has null values. A record is
    ``incomplete`` if any header column, declared or not, is absent or holds a null token.
    ``has_columns`` indicates whether the header contains all of the source's columns. ``row_no`` is
    the 1-based record number across all files of the same delivery and source.
    """
    role_positions = {f"{role}_at": role_position("names", role) for role in ROLE_TYPES}
    values = F.col("values")
    record_no = F.col("record_no") + F.col("place")
    extra_field_count = F.size(values) - F.col("width")
    status = (
        F.when(F.isnotnull("file_fault"), UNREADABLE)
        .when(record_no == 0, HEADER)
        .when(extra_field_count > 0, MALFORMED)
        .when((extra_field_count < 0) | F.exists(values, _is_missing), INCOMPLETE)
        .otherwise(COMPLETE)
    )

    def extract_role_value(role: str) -> Column:
        text = F.get(values, f"{role}_at")
        return F.when(
            (record_no > 0) & (extra_field_count <= 0) & ~_is_missing(text), text
        ).alias(role)

    return (
        read_blocks(files_df, ["delivery", "source"], split_bytes)
        # Parse the header once per block rather than once per record.
        .withColumn("names", F.transform(loose_csv.fields(F.lower("header")), trimmed))
        .withColumns({"width": F.size("names"), **role_positions})
        .select("*", F.posexplode("records").alias("place", "record"))
        .withColumn("values", loose_csv.fields(F.col("record")))
        .select(
            "delivery",
            "source",
            "file_no",
            record_no.alias("record_no"),
            F.when(record_no > 0, F.col("earlier_records") + record_no).alias(ROW_NO),
            status.alias("status"),
            "file_fault",
            F.coalesce(F.least(*role_positions) >= 0, F.lit(False)).alias(
                "has_columns"
            ),
            *map(extract_role_value, ROLE_TYPES),
        )
    )


def has_valid_key(spec: TableSpec) -> Column:
    """Check that the parsed id and year are integers. A base film's date may be fractional."""
    key_fields = [field for field in spec.fields if field.role in KEY_ROLES]
    key_values = [
        whole_bigint(f.role) if f.type == "bigint" else F.col(f.role)
        for f in key_fields
    ]
    return F.least(F.lit(True), *[value.isNotNull() for value in key_values])


def _is_missing(text: Column) -> Column:
    return text.isin(*NULL_TOKENS)
