"""Classify the records of a CSV delivery as loaded or rejected, with the rejection reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.numbers import whole_bigint
from filmlake.operators.dedup import keep_first
from filmlake.operators.joins import lookup_join
from filmlake.plans.cleaning import to_table_schema
from filmlake.schemas import ROW_NO, SOURCES, STUDY_YEARS, Tables, TableSpec, YearRange
from filmlake.sources.csv_records import (
    NUMERIC_ROLES,
    count_non_null,
    has_declared_values,
    parse_numbers,
    parse_records,
    value_by_source,
    select_source_rows,
)
from filmlake.sources.scratch import materialize

LOADED = "loaded"


def classify_records(records: DataFrame, years: YearRange = STUDY_YEARS) -> DataFrame:
    """Return every record with its parsed role columns and its ``outcome``.

    A rejected record gets the first that applies of ``malformed``, ``incomplete``, ``bad_number``,
    ``duplicate``, ``out_of_range``, ``orphan`` and ``too_long``; the children of a ``too_long``
    film are orphans as well. All five sources share the same shuffles.
    """
    validated = materialize(_validate_records(records))
    outcomes = _classify_first_valid_records(
        validated.filter(F.col("fault").isNull()), years
    )
    outcome = F.coalesce("fault", "outcome", F.lit("duplicate"))
    return validated.join(outcomes, ROW_NO, "left").withColumn("outcome", outcome)


def build_loaded_tables(
    classified_df: DataFrame, names: Sequence[str] = tuple(SOURCES)
) -> Tables:
    """Return the loaded records from ``classify_records`` as typed tables."""
    loaded = classified_df.filter(F.col("outcome") == LOADED)
    return {
        name: to_table_schema(select_source_rows(loaded, SOURCES[name]), name)
        for name in names
    }


def is_too_long(spec: TableSpec) -> Column:
    """Check whether a role-schema row of the given table has a text field over its byte limit."""
    exceeds_limit = [
        F.octet_length(f.role) > f.max_bytes for f in spec.fields if f.is_text
    ]
    return F.greatest(F.lit(False), *exceeds_limit)


def is_too_long_by_role() -> Column:
    """Apply ``is_too_long`` with the spec of each row's ``source``."""
    return value_by_source({name: is_too_long(spec) for name, spec in SOURCES.items()})


def key_columns_by_role() -> list[Column]:
    """Return ``key_number, key_text``, a common key that lets all sources share one shuffle."""
    return [
        _key_part(is_text=False).alias("key_number"),
        _key_part(is_text=True).alias("key_text"),
    ]


def _validate_records(records: DataFrame) -> DataFrame:
    """Parse the records and add a ``fault`` column with the row-level validation error, if any."""
    parsed = parse_records(records).withColumn(
        "filled", has_declared_values() & ~F.col("has_gap")
    )
    has_integer_keys = value_by_source(
        {name: _has_integer_keys(spec) for name, spec in SOURCES.items()}
    )
    has_all_numbers = count_non_null(NUMERIC_ROLES) == F.col("numeric_fields")
    error = (
        F.when(F.col("malformed"), "malformed")
        .when(~F.col("filled"), "incomplete")
        .when(~has_all_numbers | ~has_integer_keys, "bad_number")
    )
    return parse_numbers(parsed).withColumn("fault", error)


def _has_integer_keys(spec: TableSpec) -> Column:
    integer_checks = [
        whole_bigint(f.role).isNotNull() for f in spec.fields if f.type == "bigint"
    ]
    return F.least(F.lit(True), *integer_checks)


def _key_part(is_text: bool) -> Column:
    return value_by_source(
        {
            spec.name: F.col(field.role)
            for spec in SOURCES.values()
            for field in spec.fields
            if field.name in spec.key and field.is_text == is_text
        }
    )


def _classify_first_valid_records(
    valid_records: DataFrame, years: YearRange
) -> DataFrame:
    """Return ``row_no, outcome`` for the first valid record of each key."""
    candidates = valid_records.select(
        "source",
        *key_columns_by_role(),
        ROW_NO,
        F.col("id").cast("bigint"),
        F.col("year").between(*years).alias("in_range"),
        is_too_long_by_role().alias("long"),
    )
    deduplicated = keep_first(candidates, ["source", "key_number", "key_text"], ROW_NO)
    films = deduplicated.filter((F.col("source") == "movies") & F.col("in_range"))
    is_child = F.col("source").isin(
        *[name for name, spec in SOURCES.items() if spec.is_child]
    )
    outcome = (
        F.when(~F.col("in_range"), "out_of_range")
        .when(is_child & F.col("film_is_long").isNull(), "orphan")
        .when(F.col("long"), "too_long")
        .when(F.col("film_is_long"), "orphan")
        .otherwise(LOADED)
    )
    parents = films.select("id", F.col("long").alias("film_is_long"))
    return lookup_join(deduplicated, parents, "id", "left").select(
        ROW_NO, outcome.alias("outcome")
    )
