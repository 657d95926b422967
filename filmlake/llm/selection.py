"""Row selection helpers: bounded deterministic sampling and filtering documents by id."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import materialize_and_count

#: Broadcast threshold, as a count of 64-bit values. Above it, both sides of a join are shuffled.
BROADCAST_NUMBERS = 2_000_000


def broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    """Add a broadcast hint if ``num_values``, the value count of ``df``, is within the threshold."""
    return F.broadcast(df) if num_values <= BROADCAST_NUMBERS else df


def filter_documents_by_id(docs_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``selected_df``."""
    ids_df, num_ids = materialize_and_count(selected_df.select("doc_id"))
    return docs_df.join(broadcast_if_small(ids_df, num_ids), "doc_id", "left_semi")


def collect_sample(df: DataFrame, key: str, size: int, total: int) -> pa.Table:
    """Collect at most ``size`` of the ``total`` rows, sampled and ordered by a hash of ``key``."""
    key_hash = F.xxhash64(key)
    # Pre-filter so that each task does not send a full sample of its own.
    candidates_df = df.filter(F.pmod(key_hash, F.lit(max(total, 1))) < 2 * size)
    return candidates_df.orderBy(key_hash, key).limit(size).toArrow()
