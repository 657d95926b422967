"""Validate whole deliveries before a strict load, reporting loadable rows and blocking errors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.errors import Violations
from filmlake.operators.dedup import keep_first
from filmlake.operators.joins import lookup_join
from filmlake.plans.cleaning import split_tables
from filmlake.plans.delivery import key_columns_by_role, is_too_long_by_role
from filmlake.schemas import (
    CHILD_SOURCES,
    ROLE_TYPES,
    ROW_NO,
    SOURCES,
    STUDY_YEARS,
    Tables,
    YearRange,
)
from filmlake.sources.csv_records import (
    has_declared_values,
    parse_numbers,
    value_by_source,
)
from filmlake.sources.delivered_files import (
    COMPLETE,
    MALFORMED,
    Deliveries,
    has_valid_key,
    read_source_records,
)
from filmlake.sources.scratch import materialize

COUNT_COLUMNS = (
    "files",
    "bad_files",
    "records",
    "malformed",
    "bad_numbers",
    "too_long",
)
_ERROR_COUNT_COLUMNS = ("bad_files", "malformed", "bad_numbers", "too_long")
_GROUP_KEYS = ["delivery", "source"]


class InspectionResult(NamedTuple):
    """The ``COUNT_COLUMNS`` per delivery and source, and the cleaned records in the role schema."""

    counts: DataFrame
    kept: DataFrame

    def faults(self) -> Iterator[tuple[str, Violations]]:
        """Yield each delivery's label and the violations that block its load."""
        counts = F.struct(
            "source",
            (F.col("files") == 0).cast("int").alias("no_files"),
            *_ERROR_COUNT_COLUMNS,
        )
        per_delivery = self.counts.groupBy("delivery").agg(F.collect_list(counts))
        for label, rows in per_delivery.toLocalIterator():
            error_names = ("no_files", *_ERROR_COUNT_COLUMNS)
            yield label, {
                (row.source, n): row[n] for row in rows for n in error_names if row[n]
            }

    def tables(self, delivery: str) -> Tables:
        """Return the five typed tables of one delivery."""
        return split_tables(self.kept.filter(F.col("delivery") == delivery), "source")


def inspect_deliveries(
    deliveries: Deliveries, years: YearRange = STUDY_YEARS
) -> InspectionResult:
    """Read and clean the files of each delivery independently.

    The text is parsed once, and all deliveries and sources share the same shuffles. An invalid id
    or year always counts as an error, since cleaning depends on it. An invalid rating or score, or
    text over its length limit, counts only in a record that would be stored.
    """
    records = materialize(parse_numbers(read_source_records(deliveries.files)))
    is_file = F.col("record_no") == 0
    has_columns = F.col("has_columns")
    is_complete = has_columns & (F.col("status") == COMPLETE)
    has_key = value_by_source(
        {name: has_valid_key(spec) for name, spec in SOURCES.items()}
    )
    cleaned = _clean_records(records.filter(is_complete & has_key), years)
    # Sort so that each table's write can skip the other rows using Parquet statistics.
    cleaned = materialize(cleaned.sortWithinPartitions(*_GROUP_KEYS))

    read_counts = records.groupBy(*_GROUP_KEYS).agg(
        F.count_if(is_file).alias("files"),
        F.count_if(is_file & ~has_columns).alias("bad_files"),
        F.count_if(~is_file & has_columns).alias("records"),
        F.count_if(has_columns & (F.col("status") == MALFORMED)).alias("malformed"),
        F.count_if(is_complete & ~has_key).alias("bad_numbers"),
    )
    cleaned_counts = cleaned.groupBy(*_GROUP_KEYS).agg(
        F.count_if(~has_declared_values()).alias("bad_numbers"),
        F.count_if(is_too_long_by_role()).alias("too_long"),
    )
    counts = (
        deliveries.labels.withColumn("source", F.explode(F.lit(list(SOURCES))))
        .unionByName(read_counts, allowMissingColumns=True)
        .unionByName(cleaned_counts, allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in COUNT_COLUMNS])
    )
    return InspectionResult(materialize(counts), cleaned)


def _clean_records(records: DataFrame, years: YearRange) -> DataFrame:
    keyed = records.select(*_GROUP_KEYS, *key_columns_by_role(), ROW_NO, *ROLE_TYPES)
    keyed = keyed.withColumn("id", F.col("id").cast("bigint"))
    deduplicated = keep_first(keyed, [*_GROUP_KEYS, "key_number", "key_text"], ROW_NO)
    is_child = F.col("source").isin(*CHILD_SOURCES)
    in_range_records = deduplicated.filter(~is_child & F.col("year").between(*years))
    films = in_range_records.filter(F.col("source") == "movies").select(
        "id", "delivery"
    )
    children = lookup_join(
        deduplicated.filter(is_child), films, ["id", "delivery"], "left_semi"
    )
    return in_range_records.unionByName(children).select(*_GROUP_KEYS, *ROLE_TYPES)
