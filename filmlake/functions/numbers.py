"""Numeric conversions that return null for invalid values instead of failing the job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts literals such as "inf" and suffixes as in "3d".
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null.

    NaN marks a missing value, but Spark sorts it above every number and propagates it to averages.
    """
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < math.inf, _to_column(value))


def parse_number(text: Column) -> Column:
    """Parse trimmed text in decimal or scientific notation as a finite double."""
    number = F.regexp_substr(text, F.lit(_DECIMAL_PATTERN)).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def to_int(number: Column | str) -> Column:
    """Cast to int, truncating toward zero; null for NaN or on overflow."""
    return _to_column(number).try_cast("int")


def to_bigint(number: Column | str) -> Column:
    """Cast a double to bigint, truncating toward zero; null for NaN or on overflow."""
    number = _to_column(number)
    # The cast alone would clamp exactly 2**63 to the largest bigint.
    return F.when(number < 2.0**63, number.try_cast("bigint"))


def whole_bigint(number: Column | str) -> Column:
    """Cast a double to bigint, or return null if the cast would be lossy."""
    return F.when(F.rint(number) == _to_column(number), to_bigint(number))


def clamp(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def stddev_or_zero(value: Column | str) -> Column:
    """Compute a group's sample standard deviation, with 0 instead of null for a single value."""
    return F.when(F.count(value) == 1, 0.0).otherwise(F.stddev_samp(value))
