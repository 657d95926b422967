"""Skew-tolerant joins that spread a hot key over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 500
# Maximum Bloom filter size in 64-bit words. At eight keys per word, the false positive rate is 4%.
_BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have a hot key, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small. Otherwise adaptive query execution splits the skewed
    partition, but only if both sides come straight from a shuffle and nothing downstream reuses
    the partitioning. That fails in the common case of a lookup aggregated on the join key. A second
    join key, derived from the first, forces dedicated shuffles, so the split always applies.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.hash(F.col(keys[0]).try_cast(df.schema[keys[0]].dataType))
    return (
        df.withColumn("_route", key_hash)
        .join(lookup.withColumn("_route", key_hash), [*keys, "_route"], how)
        .drop("_route")
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``on`` value may be in ``keys``, without shuffling ``df``.

    Use this before a join to avoid shuffling unmatched rows. Only a Bloom filter of bounded size is
    broadcast. False positives increase with the number of keys, but there are no false negatives.
    """
    key_hash = F.xxhash64(F.col(on).try_cast(df.schema[on].dataType))
    word_index = F.shiftrightunsigned(key_hash, 18) % _BLOOM_FILTER_WORDS
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    a, b, c = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_surrogate_key(distinct_values: DataFrame, name: str) -> Column:
    """Return a collision-free surrogate key for the column ``name``.

    The key is the column's 64-bit hash, or the column itself if any two hashes collide.
    ``distinct_values`` must contain every value of the column exactly once.
    """
    hashed = F.xxhash64(name)
    collisions = distinct_values.groupBy(hashed).count().filter(F.col("count") > 1)
    return hashed if collisions.isEmpty() else F.col(name)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Both sides carry the key's row count in column ``size``. The left rows of a hot key are salted
    by ``spread_by`` into tiles of about ``TILE_ROWS`` rows, and the right rows are replicated to
    every tile.
    """
    num_tiles = F.ceil(F.col(size) / TILE_ROWS)
    salted = left.withColumn("_tile", F.pmod(F.xxhash64(spread_by), num_tiles))
    replicated = right.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop(size)
    # Force a sort-merge join: size estimates ignore exploded rows, so Spark might broadcast them.
    return salted.join(replicated.hint("merge"), [*on, "_tile"]).drop("_tile")
