"""Column expressions for strict RFC 4180 CSV parsing.

``from_csv`` maps columns by position and silently repairs invalid quoting. Neither suits a
delivery, where each file has its own column order and malformed records must be detected. The
regexes use possessive quantifiers, so matching takes linear time and constant stack space on input
of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.text import trimmed

# Field values parsed as null; these are the defaults of pandas' CSV reader.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_RAW_NULL_TOKENS = [*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)]

QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'


def is_valid_record(text: Column) -> Column:
    """Check that text is one non-empty record with no unescaped quotes or unquoted line breaks."""
    return text.rlike(rf"\A(?!\z)(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether text is a valid record prefix that ends inside a quoted field."""
    return text.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{QUOTED_TEXT_PATTERN}\z')


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes; null if it is empty or has invalid quoting."""
    matches = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    fields = F.when(record.contains('"'), matches).otherwise(F.split(record, ","))
    return F.when(is_valid_record(record), fields)


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a raw field and unescape doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field_values(record: Column) -> Column:
    """Split a record into unquoted fields, replacing ``NULL_TOKENS`` with null."""
    return F.transform(
        split_raw_fields(record),
        lambda raw: F.when(~raw.isin(_RAW_NULL_TOKENS), unquoted(raw)),
    )


def header_names(header: Column) -> Column:
    """Parse a header into trimmed, lowercase column names, preserving their order.

    Blank names become null, and a malformed header returns null.
    """
    return F.transform(
        split_raw_fields(F.lower(header)), lambda name: trimmed(unquoted(name))
    )
