"""Read the inputs in a data directory using their declared schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.errors import LoadRejectedError, Violations, format_violations
from filmlake.operators.dedup import is_complete
from filmlake.operators.reshape import union_all
from filmlake.schemas import (
    ALL_FIELDS_FILLED,
    INPUT_SCHEMAS,
    KEY_ROLES,
    ROW_NO,
    SOURCES,
    Tables,
    TableSpec,
)
from filmlake.sources.concurrent import run_concurrently
from filmlake.sources.csv_files import read_csv_records
from filmlake.sources.csv_records import has_bad_number, parse_numbers, source_columns
from filmlake.sources.delivered_files import (
    COMPLETE,
    HEADER,
    INCOMPLETE,
    MALFORMED,
    has_valid_key,
    list_source_files,
    read_source_records,
)
from filmlake.sources.files import Folder
from filmlake.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)


class ReadResult(NamedTuple):
    """Source DataFrames and their read errors (``source, row_no, fault, fatal``).

    A ``malformed`` record is dropped from its source, and a ``bad_number`` is read as null.
    File-level errors have no ``row_no``: ``no_header``, ``unclosed_quote`` and ``not_utf8`` skip
    the file, and a ``missing_column`` is read as null. An error is ``fatal`` if it fails a strict
    load regardless of which rows survive cleaning. Tables that already have the declared types add
    no DataFrame to ``faults``.
    """

    sources: Tables
    faults: list[DataFrame]

    def fault_counts(self, only_fatal: bool = False) -> Violations:
        """Count the affected records or files by source and error type."""
        if not self.faults:
            return {}
        errors_df = union_all(self.faults).filter(
            F.col("fatal") | F.lit(not only_fatal)
        )
        counts = errors_df.groupBy("source", "fault").count().collect()
        return {(source, error_type): count for source, error_type, count in counts}

    def logged(self) -> Tables:
        """Log a warning if there are any read errors, then return the sources."""
        if error_counts := self.fault_counts():
            log.warning(
                "broken input is left out and bad numbers are null: %s",
                format_violations(error_counts),
            )
        return self.sources


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (e.g. the document collection or a feed) with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV records from ``csv_records.parquet``, or from files in ``delivery/<source>/``."""
    folder = Folder(spark, data_dir)
    if folder.exists("csv_records.parquet"):
        return read_input(spark, data_dir, "csv_records")
    delivered_sources = [name for name in SOURCES if folder.exists(f"delivery/{name}")]
    if not delivered_sources:
        raise FileNotFoundError(
            f"neither csv_records.parquet nor delivery/<source> in {data_dir}"
        )
    return read_csv_records(
        spark, {name: f"{data_dir}/delivery/{name}" for name in delivered_sources}
    )


def read_sources_with_errors(
    spark: SparkSession, data_dir: str, *names: str
) -> ReadResult:
    """Read the named sources (all five by default) and return them with their read errors.

    Each source is read from ``raw_<name>.parquet``, which must have a ``row_no``, falling back to
    ``raw_<name>.csv``, a CSV file or directory of CSV files with headers. Raises
    ``LoadRejectedError`` if a CSV source has no readable file.
    """
    folder = Folder(spark, data_dir)
    names = names or tuple(SOURCES)

    def read(name: str) -> ReadResult:
        if folder.exists(f"raw_{name}.parquet"):
            return _read_parquet_source(spark, data_dir, SOURCES[name])
        if not folder.exists(f"raw_{name}.csv"):
            raise FileNotFoundError(
                f"neither raw_{name}.parquet nor raw_{name}.csv in {data_dir}"
            )
        files_df = list_source_files(spark, {name: f"{data_dir}/raw_{name}.csv"})
        result, readable_file_count = _read_csv_source(files_df, SOURCES[name])
        if not readable_file_count:
            raise LoadRejectedError(result.fault_counts() or {(name, "no_files"): 1})
        return result

    return _merge_readings(run_concurrently(spark, names, read))


def read_listed_files(files_df: DataFrame) -> ReadResult:
    """Read all five sources from the CSV file listing of a single delivery."""

    def read(name: str) -> ReadResult:
        return _read_csv_source(
            files_df.filter(F.col("source") == name), SOURCES[name]
        )[0]

    return _merge_readings(run_concurrently(files_df.sparkSession, SOURCES, read))


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> Tables:
    """Return the sources from ``read_sources_with_errors``, logging any read errors."""
    return read_sources_with_errors(spark, data_dir, *names).logged()


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single source. See ``read_sources``."""
    return read_sources(spark, data_dir, name)[name]


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case the column names."""
    return df.toDF(*[name.strip().lower() for name in df.columns])


def _merge_readings(results: dict[str, ReadResult]) -> ReadResult:
    sources = {name: result.sources[name] for name, result in results.items()}
    return ReadResult(
        sources,
        [errors_df for result in results.values() for errors_df in result.faults],
    )


def _read_csv_source(files_df: DataFrame, spec: TableSpec) -> tuple[ReadResult, int]:
    """Parse a CSV source once, and return the result and the number of readable files."""
    status = F.col("status")
    has_all_fields = (status == COMPLETE) & F.col("has_columns")
    fatal_error = F.coalesce(
        "file_fault",
        F.when((status == HEADER) & ~F.col("has_columns"), "missing_column")
        .when(status == MALFORMED, MALFORMED)
        .when(has_all_fields & ~has_valid_key(spec), "bad_number"),
    )
    typed_df, metrics = materialize_and_measure(
        parse_numbers(read_source_records(files_df)).select(
            ROW_NO,
            *source_columns(spec),
            F.when(has_all_fields & has_valid_key(spec), True).alias(ALL_FIELDS_FILLED),
            "source",
            "status",
            F.coalesce(fatal_error, F.when(has_bad_number(spec), "bad_number")).alias(
                "fault"
            ),
            fatal_error.isNotNull().alias("fatal"),
        ),
        readable=F.count_if(status == HEADER),
    )
    source_df = typed_df.filter(status.isin(COMPLETE, INCOMPLETE)).select(
        ROW_NO, *spec.columns, ALL_FIELDS_FILLED
    )
    errors_df = typed_df.filter(F.isnotnull("fault")).select(
        "source", ROW_NO, "fault", "fatal"
    )
    return ReadResult({spec.name: source_df}, [errors_df]), metrics["readable"]


def _read_parquet_source(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> ReadResult:
    df = normalize_columns(spark.read.parquet(f"{data_dir}/raw_{spec.name}.parquet"))
    actual_types = dict(df.dtypes)
    expected_types = {
        ROW_NO: "bigint",
        **{field.name: field.type for field in spec.fields},
    }
    if missing_columns := [name for name in expected_types if name not in actual_types]:
        raise ValueError(f"source {spec.name} lacks the columns {missing_columns}")
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in expected_types.items()
        if actual_types[name] != dtype
    }
    if not casts:
        return ReadResult({spec.name: df}, [])

    key_columns = [
        ROW_NO,
        *(field.name for field in spec.fields if field.role in KEY_ROLES),
    ]
    cast_failed = {
        name: F.isnotnull(name) & cast.isNull() for name, cast in casts.items()
    }
    nan_checks = [
        F.isnan(cast)
        for name, cast in casts.items()
        if expected_types[name] == "double"
    ]
    has_all_fields = is_complete(df) & ~_any_of(nan_checks)
    has_invalid_key = _any_of(
        cast_failed[name] for name in key_columns if name in cast_failed
    )
    errors_df = df.filter(_any_of(cast_failed.values())).select(
        F.lit(spec.name).alias("source"),
        F.col(ROW_NO).try_cast("bigint").alias(ROW_NO),
        F.lit("bad_number").alias("fault"),
        (has_all_fields & has_invalid_key).alias("fatal"),
    )
    if set(casts) - set(key_columns):
        casts[ALL_FIELDS_FILLED] = F.when(has_all_fields & ~has_invalid_key, True)
    return ReadResult({spec.name: df.withColumns(casts)}, [errors_df])


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
