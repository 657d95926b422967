"""Read directories of CSV files with headers as ordered records, keeping the files splittable.

Spark only supports quoted line breaks with ``multiLine``, which reads each file in a single task
and assumes all files share a header. This module reads files as text lines, in splits, and shuffles
only the lines of multi-line records in order to reassemble them.

This is the RFC 4180 reader used by the jobs that quarantine individual records. See ``csv_splits``
for reading whole files in the more lenient dialect used by the loads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.csv_text import ends_inside_quotes, is_valid_record
from filmlake.operators.dedup import keep_first
from filmlake.operators.joins import lookup_join
from filmlake.operators.ordered import (
    SLICE_COLUMN,
    last_preceding,
    apply_sliced_windows,
    sum_preceding,
)
from filmlake.operators.reshape import collect_ordered_list, union_with_label
from filmlake.schemas import ROW_NO
from filmlake.sources.scratch import materialize, materialize_and_measure

_FILE_KEYS = ["source", "file_name"]


def read_csv_records(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read one CSV file or directory per source as ``row_no, source, file_name, header, record``.

    ``row_no`` is ordered by source, file path and position. Empty lines are skipped. An unclosed
    quote corrupts only its own line, not subsequent records.
    """
    lines_df, metrics = materialize_and_measure(
        _read_lines(spark, paths), openers=F.count_if("opens")
    )
    lines_df = _add_line_numbers(lines_df)
    if metrics["openers"]:
        lines_df = _merge_multiline_records(lines_df, _find_multiline_spans(lines_df))
    records_df = lines_df.filter(~F.col("line").isin("", "\r"))
    headers_df = keep_first(records_df, _FILE_KEYS, ROW_NO).select(
        *_FILE_KEYS,
        F.col(ROW_NO).alias("header_no"),
        _strip_carriage_return("line").alias("header"),
    )
    return (
        lookup_join(records_df, materialize(headers_df), _FILE_KEYS)
        .filter(F.col(ROW_NO) > F.col("header_no"))
        .select(
            ROW_NO,
            *_FILE_KEYS,
            "header",
            _strip_carriage_return("line").alias("record"),
        )
    )


def _strip_carriage_return(col_name: str) -> Column:
    text = F.col(col_name)
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all lines, flagging whether each could open, continue or close a quoted field.

    Each file split becomes one slice.
    """
    lines_by_source = {
        source: spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias(SLICE_COLUMN),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
        )
        for source, path in paths.items()
    }
    text = _strip_carriage_return("line")
    has_quote = F.col("line").contains('"')
    quote_prefixed_text = F.concat(F.lit('"'), text)
    return union_with_label(lines_by_source, "source").withColumns(
        {
            "opens": has_quote & ends_inside_quotes(text),
            "continues": ~has_quote | ends_inside_quotes(quote_prefixed_text),
            "closes": has_quote & is_valid_record(quote_prefixed_text),
        }
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers by offsetting each position by the line count of earlier splits."""
    splits_df = lines_df.groupBy(*_FILE_KEYS, SLICE_COLUMN).agg(
        F.count("*").alias("lines"), F.max("position").alias("last_position")
    )
    # This unpartitioned window is small: it has one row per file split, not per line.
    last_line = F.sum("lines").over(Window.orderBy(*_FILE_KEYS, SLICE_COLUMN))
    offsets_df = splits_df.select(
        *_FILE_KEYS, SLICE_COLUMN, (last_line - F.col("last_position")).alias("offset")
    )
    with_offsets_df = lines_df.join(
        materialize(offsets_df), [*_FILE_KEYS, SLICE_COLUMN]
    )
    return with_offsets_df.withColumn(ROW_NO, F.col("position") + F.col("offset"))


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` row numbers of each multi-line record."""
    opens, closes, openers = map(F.col, ("opens", "closes", "openers"))
    # Continuation lines never change the quote state, so they can be filtered out.
    events_df = lines_df.filter(~F.col("continues")).select(
        *_FILE_KEYS, SLICE_COLUMN, ROW_NO, opens, closes
    )
    counted_df = apply_sliced_windows(
        events_df, _FILE_KEYS, [ROW_NO], openers=sum_preceding(opens.cast("bigint"))
    )
    # A line that could both open and close a field toggles the quote state; any other line resets
    # it to a known value. The state is therefore the parity of the opening lines, counted from the
    # last reset inclusive.
    quote_state_df = apply_sliced_windows(
        materialize(counted_df),
        _FILE_KEYS,
        [ROW_NO],
        decided_at=last_preceding(F.when(~(opens & closes), openers)),
        first=last_preceding(F.when(opens, F.col(ROW_NO))),
    )
    in_quotes = F.bit_get(openers - F.zeroifnull("decided_at"), F.lit(0)) == 1
    return quote_state_df.filter(in_quotes & closes).select(
        "first", F.col(ROW_NO).alias("last")
    )


def _merge_multiline_records(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each span into a single record, regardless of its length."""
    span_row_no = F.explode(F.sequence("first", "last")).alias(ROW_NO)
    span_rows_df = materialize(spans_df.select("first", span_row_no))
    merged_df = (
        lines_df.join(span_rows_df, ROW_NO)
        .groupBy(*_FILE_KEYS, "first")
        .agg(F.array_join(collect_ordered_list(F.col("line"), ROW_NO), "\n"))
    )
    return (
        lines_df.join(span_rows_df, ROW_NO, "left_anti")
        .select(*_FILE_KEYS, ROW_NO, "line")
        .union(merged_df)
    )
