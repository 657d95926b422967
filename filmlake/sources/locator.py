"""Secondary index from document id, film id, match key or studio to year partitions.

The locator stores a document count per value and partition. Each change appends positive counts
for added documents and negative counts for removed ones, so the sums are always exact. Values are
stored as hashes: a collision can only cause a lookup to scan an extra partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEAR_FOLDER = "year_folder"
#: Each year in this inclusive range has its own partition. Null and out-of-range years go to 0.
FOLDER_YEARS = (1870, 2100)
_SCALAR_FIELDS = ("doc_id", "letterboxd_id", "match_key")
INDEXED_FIELDS = (*_SCALAR_FIELDS, "studio")


def year_folder(year: Column) -> Column:
    """Return the partition value for a release year."""
    return F.when(year.between(*FOLDER_YEARS), year.cast("int")).otherwise(0)


def _hash_field_value(field: str, value: Column) -> Column:
    typed_value = value.try_cast(
        "bigint" if field in ("doc_id", "letterboxd_id") else "string"
    )
    return F.when(typed_value.isNotNull(), F.xxhash64(F.lit(field), typed_value))


def build_locator_entries(
    added_df: DataFrame, removed_df: DataFrame | None = None
) -> DataFrame:
    """Build ``digest, year_folder, documents`` deltas. Even a hot key has one row per partition."""
    scalar_hashes = F.array(
        *[_hash_field_value(name, F.col(name)) for name in _SCALAR_FIELDS]
    )
    studio_hashes = F.transform(
        F.coalesce("studios", F.array()), lambda name: _hash_field_value("studio", name)
    )

    def build_deltas(documents_df: DataFrame, sign: int) -> DataFrame:
        return documents_df.select(
            F.explode(
                F.array_compact(F.array_union(scalar_hashes, studio_hashes))
            ).alias("digest"),
            YEAR_FOLDER,
            F.lit(sign).alias("documents"),
        )

    deltas_df = build_deltas(added_df, 1)
    if removed_df is not None:
        deltas_df = deltas_df.union(build_deltas(removed_df, -1))
    return _sum_document_counts(deltas_df).filter(F.col("documents") != 0)


def find_partitions_with_all(
    locator_df: DataFrame, filters: Mapping[str, object]
) -> DataFrame:
    """Return each ``year_folder`` that contains all of the values in ``filters``.

    The locator is bucketed by digest, so bucket pruning limits the scan to one bucket per value.
    """
    digests = [
        _hash_field_value(field, F.lit(value)) for field, value in filters.items()
    ]
    matched_df = _sum_document_counts(
        locator_df.filter(F.col("digest").isin(*digests))
    ).filter(F.col("documents") > 0)
    return (
        matched_df.groupBy(YEAR_FOLDER)
        .count()
        .filter(F.col("count") == len(filters))
        .drop("count")
    )


def find_partitions_with_any(
    locator_df: DataFrame, keys_df: DataFrame, field: str
) -> DataFrame:
    """Return each ``year_folder`` that contains any value of ``field`` from ``keys_df``.

    Regardless of their number, only the lookup keys are shuffled, to match the locator's buckets.
    """
    digests_df = keys_df.select(
        _hash_field_value(field, F.col(field)).alias("digest")
    ).distinct()
    matched_df = _sum_document_counts(
        locator_df.join(digests_df, "digest", "left_semi")
    ).filter(F.col("documents") > 0)
    return matched_df.select(YEAR_FOLDER).distinct()


def _sum_document_counts(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("digest", YEAR_FOLDER).agg(
        F.sum("documents").alias("documents")
    )
