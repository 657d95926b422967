"""A Bloom filter in built-in expressions, which thins rows out before an exact join shuffles them.

The filter is a table of 64-bit words, and a hash sets three bits in one of them. It never drops a
match. Its size is bounded whatever it holds, so it can always be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of the rows without a match, 1 in 2,000 passes at one hash per word, and 1 in 25 at eight.
MAX_WORDS = 1 << 21
_WORDS_PER_HASH = 4


def apply_bloom_filter(
    rows: DataFrame, wanted: DataFrame, column: str, count: int
) -> DataFrame:
    """The rows whose 64-bit hash in ``column`` is among the ``count`` wanted, and a few others."""
    key = F.col(column)
    words = min(MAX_WORDS, _WORDS_PER_HASH * count + 1)
    word = F.shiftrightunsigned(key, 18) % words
    places = [
        F.shiftright(key, 6 * number).bitwiseAND(63).cast("int") for number in range(3)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    ]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])
    table = wanted.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    is_set = (word == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    return rows.join(F.broadcast(table), is_set, "left_semi")
