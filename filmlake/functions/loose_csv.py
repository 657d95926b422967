"""Column expressions for lenient parsing of real-world CSV exports.

This dialect is more permissive than RFC 4180. A quote is special only at the start of a field, so
``Twelve 12" Single`` is plain text, and text after a closing quote is part of the same field.
The regexes use possessive quantifiers, so matching takes linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.csv_text import QUOTED_TEXT_PATTERN

_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}")?+(?!")[^,\r\n]*+'


def fields(record: Column) -> Column:
    """Split a record into unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*+)', n)
        for n in (1, 2)
    )
    text = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), text).otherwise(field)
