"""Jobs that inspect a raw CSV delivery before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.csv_text import header_names, split_raw_fields
from filmlake.functions.numbers import to_bigint, to_int
from filmlake.functions.text import trimmed
from filmlake.schemas import ROLE_TYPES, ROW_NO, SOURCES
from filmlake.sources.csv_records import (
    NUMERIC_ROLES,
    TEXT_ROLES,
    count_non_null,
    parse_numbers,
    parse_records,
    value_by_source,
)
from filmlake.sources.inputs import read_delivery


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV records of all sources into string columns, mapped by header name.

    Null tokens become null and other values are unchanged. A record is flagged ``malformed``, with
    all values null, if its source is unknown, its quoting is invalid or it has too many fields.
    """
    parsed = parse_records(read_delivery(spark, data_dir))
    return parsed.select(ROW_NO, "source", "malformed", *ROLE_TYPES)


def coerce_records(records: DataFrame) -> DataFrame:
    """Drop malformed records, cast the rest, and count the invalid numeric values in each."""
    converters = {"id": to_bigint, "year": to_int, "genre_score": to_int}
    converters |= dict.fromkeys(TEXT_ROLES, trimmed)
    valid_records = parse_numbers(parse_records(records).filter(~F.col("malformed")))
    typed = valid_records.withColumns(
        {role: convert(role) for role, convert in converters.items()}
    )
    invalid_count = F.col("numeric_fields") - count_non_null(NUMERIC_ROLES)
    return typed.select(
        ROW_NO, "source", *ROLE_TYPES, invalid_count.alias("bad_numbers")
    )


def csv_coerce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce CSV fields to numbers and trimmed strings, with null for invalid values.

    Ids, years and genre scores are parsed as decimals and truncated, so ``1999.0`` is a valid year.
    """
    return coerce_records(read_delivery(spark, data_dir))


def audit_headers(records: DataFrame) -> DataFrame:
    """Report each file's missing columns, extra columns, and total and malformed record counts."""
    file_keys = ["source", "file_name", "header"]
    declared_cols = value_by_source(
        {name: F.lit(spec.columns) for name, spec in SOURCES.items()}
    )
    header_cols = header_names(F.col("header"))
    # Pre-aggregate by field count to avoid parsing the header once per record.
    by_width = records.groupBy(
        *file_keys, F.array_size(split_raw_fields(F.col("record"))).alias("width")
    )
    is_valid = declared_cols.isNotNull() & (F.col("width") <= F.array_size(header_cols))
    expected = F.coalesce(declared_cols, F.array())
    actual = F.coalesce(F.array_compact(header_cols), F.array())
    return (
        by_width.count()
        .groupBy(*file_keys)
        .agg(
            F.sort_array(F.array_except(expected, actual)).alias("missing_columns"),
            F.sort_array(F.array_except(actual, expected)).alias("extra_columns"),
            F.sum("count").alias("records"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("count"))).alias(
                "malformed_records"
            ),
        )
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing each delivered file's header with the declared schema.

    Differences in column order, case, surrounding whitespace and quoting are ignored.
    """
    return audit_headers(read_delivery(spark, data_dir))
