"""From CSV records to typed source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.csv_text import parse_field_values, header_names
from filmlake.functions.numbers import parse_number, to_bigint
from filmlake.functions.text import trimmed
from filmlake.operators.joins import lookup_join
from filmlake.schemas import ROLE_TYPES, ROW_NO, SOURCES, Field, TableSpec
from filmlake.sources.scratch import materialize

TEXT_ROLES = [role for role, kind in ROLE_TYPES.items() if kind == "string"]
NUMERIC_ROLES = [role for role in ROLE_TYPES if role not in TEXT_ROLES]


def value_by_source(values: dict[str, Column]) -> Column:
    """The value given for a row's ``source``, or null for any other source."""
    chosen = F.lit(None)
    for source, value in values.items():
        chosen = F.when(F.col("source") == source, value).otherwise(chosen)
    return chosen


def role_position(names: str, role: str) -> Column:
    """A role's place among header names, from 0: -1 if absent, null if not the source's."""
    own_names = {name: F.lit(spec.roles.get(role)) for name, spec in SOURCES.items()}
    return F.array_position(names, value_by_source(own_names)).cast("int") - 1


def _resolve_header_layouts(records: DataFrame) -> DataFrame:
    """Per known source and header, its ``width`` and the place of each role."""
    headers = (
        records.select("source", "header")
        .filter(F.col("source").isin(*SOURCES))
        .distinct()
    )
    return headers.withColumn("names", header_names(F.col("header"))).select(
        "source",
        "header",
        F.array_size("names").alias("width"),
        *[role_position("names", role).alias(f"{role}_at") for role in ROLE_TYPES],
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Bind the fields of each record by the names in its header.

    Adds one text column per role, ``malformed`` (all roles are then null), and ``has_gap``, which
    tells whether any field under the header, declared or not, is missing.
    """
    # Each header is parsed once. Stored, the few layouts are known to be small enough to broadcast.
    layouts = materialize(_resolve_header_layouts(records))
    sound = F.coalesce(F.array_size("fields") <= F.col("width"), F.lit(False))
    return (
        lookup_join(records, layouts, ["source", "header"], "left")
        .withColumn("fields", parse_field_values(F.col("record")))
        .select(
            *records.columns,
            (~sound).alias("malformed"),
            (F.array_size(F.array_compact("fields")) < F.col("width")).alias("has_gap"),
            *[
                F.when(sound, F.get("fields", f"{role}_at")).alias(role)
                for role in ROLE_TYPES
            ],
        )
    )


def has_declared_values() -> Column:
    """Whether a parsed record has a value in every column that its source declares."""
    declared = value_by_source(
        {spec.name: F.lit(len(spec.fields)) for spec in SOURCES.values()}
    )
    return count_non_null(list(ROLE_TYPES)).eqNullSafe(declared)


def parse_numbers(parsed: DataFrame) -> DataFrame:
    """Turn the numeric roles into doubles; ``numeric_fields`` counts those that held any text."""
    return parsed.withColumns(
        {
            "numeric_fields": count_non_null(NUMERIC_ROLES),
            **{role: parse_number(trimmed(role)) for role in NUMERIC_ROLES},
        }
    )


def count_non_null(columns: list[str]) -> Column:
    """How many of the columns are not null."""
    return sum(F.isnotnull(name).cast("int") for name in columns)


def _typed_field_value(field: Field) -> Column:
    return to_bigint(field.role) if field.type == "bigint" else F.col(field.role)


def has_bad_number(spec: TableSpec) -> Column:
    """Whether, after ``parse_numbers``, some numeric field held text that its column cannot."""
    numbers = sum(
        _typed_field_value(f).isNotNull().cast("int")
        for f in spec.fields
        if not f.is_text
    )
    return numbers < F.col("numeric_fields")


def source_columns(spec: TableSpec) -> list[Column]:
    """The roles of one source, after ``parse_numbers``, under its own names and types."""
    return [_typed_field_value(field).alias(field.name) for field in spec.fields]


def select_source_rows(
    numbered: DataFrame, spec: TableSpec, *extra: Column
) -> DataFrame:
    """One source's sound records, after ``parse_numbers``, with its own columns."""
    own = numbered.filter((F.col("source") == spec.name) & ~F.col("malformed"))
    return own.select(ROW_NO, *source_columns(spec), *extra)
