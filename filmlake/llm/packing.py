"""Best-fit packing of documents into training sequences, with optimality certificates.

Pieces are hash-partitioned into partitions of bounded size, each packed with best-fit decreasing.
A partition whose sequence count meets the lower bound is certified optimal and is final. Otherwise
its least-filled sequences go to the next repacking round (``exchange``), which merges them with
those of a few other partitions and keeps the new packing only if it uses fewer sequences. Every
round reduces the partition count, so there are few rounds and each shuffles less than the last.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.bins import best_fit_decreasing, compute_bin_lower_bound
from filmlake.llm.corpus import (
    store,
    materialize_and_count,
    materialize_with_metrics,
    select_texts,
)
from filmlake.llm.selection import broadcast_if_small
from filmlake.llm.tokens import ID_BYTES, tokenize
from filmlake.operators.reshape import union_all, collect_ordered_list

SEQUENCE_TOKENS = 2048
EXCHANGE_PARTNERS = 4
# A sequence id encodes the partition, exchange round and bin index, from high bits to low.
_BIN_BITS, _EXCHANGE_BITS = 24, 6
_PIECE_KEY = ["doc_id", "piece"]
_STATE_COLUMN_TYPES = {
    "sequence_id": "long",
    "offset": "long",
    "sequences": "long",
    "lower_bound": "long",
    "offered": "boolean",
}


class PackingResult(NamedTuple):
    """The packed pieces, and ``exchange, partition, sequences, lower_bound`` for each partition."""

    pieces: DataFrame
    certificates: DataFrame

    def certified_pieces(self) -> DataFrame:
        """Return the pieces with the ``sequences`` and ``lower_bound`` of their final partition."""
        partition_key = F.shiftleft("partition", _EXCHANGE_BITS) + F.col("exchange")
        partition_stats = self.certificates.select(
            partition_key.alias("_origin"), "sequences", "lower_bound"
        )
        pieces = self.pieces.drop(*partition_stats.columns)
        keyed_pieces = pieces.withColumn(
            "_origin", F.shiftright("sequence_id", _BIN_BITS)
        )
        return keyed_pieces.join(store(partition_stats), "_origin").drop("_origin")


def chunk_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize and split documents into ``doc_id, piece, start, length, ids`` rows that fit a sequence.

    Only documents longer than ``capacity`` are split, and only their first piece may be shorter than
    it. A null or empty text yields one piece containing the end token. Rows with a null ``doc_id``
    are dropped, rows are deduplicated by ``doc_id``, and other columns are ignored.
    """
    num_pieces = F.ceil(F.col("n_tokens") / capacity).cast("int")
    end = F.col("n_tokens") - (num_pieces - 1 - F.col("piece")).cast("long") * capacity
    start = F.greatest(end - capacity, F.lit(0))
    ids = F.substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES)
    return (
        tokenize(select_texts(docs), tokenizer_file)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), num_pieces - 1)))
        .withColumns({"start": start, "length": end - start, "ids": ids})
        .select("doc_id", "piece", "start", "length", "ids")
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = 25_000
) -> PackingResult:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and ``offset``, contiguous from 0.

    ``doc_id, piece`` must be unique. Other columns are preserved, but existing ``sequence_id`` and
    ``offset`` columns are replaced. Ties in length are broken by ``doc_id, piece``, so the result
    does not depend on input partitioning. Empty input returns no rows. Each task holds the lengths
    of about ``partition_pieces`` pieces in memory.
    """
    if not EXCHANGE_PARTNERS <= partition_pieces <= 1 << (_BIN_BITS - 2):
        raise ValueError(
            f"partition_pieces must be from {EXCHANGE_PARTNERS} to {1 << (_BIN_BITS - 2)}"
        )
    pieces, num_pieces = materialize_and_count(pieces.drop("sequence_id", "offset"))
    num_partitions = max(1, -(-num_pieces // partition_pieces))
    pending = pieces.select(
        *_PIECE_KEY,
        "length",
        F.pmod(F.xxhash64(*_PIECE_KEY), F.lit(num_partitions)).alias("partition"),
        *[
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in _STATE_COLUMN_TYPES.items()
        ],
    )

    results = []
    for exchange_round in count():
        repack_limit = (
            partition_pieces // EXCHANGE_PARTNERS if num_partitions > 1 else 0
        )
        packed, metrics = materialize_with_metrics(
            _pack_partitions(pending, capacity, exchange_round, repack_limit),
            offered=F.count_if("offered"),
        )
        results.append(packed.withColumn("exchange", F.lit(exchange_round)))
        if not metrics["offered"]:
            break
        num_partitions = -(-num_partitions // EXCHANGE_PARTNERS)
        merged_partition = F.floor(F.col("partition") / EXCHANGE_PARTNERS)
        pending = packed.filter("offered").withColumn("partition", merged_partition)

    all_rounds = union_all(results)
    assignments = all_rounds.filter(~F.col("offered")).select(
        *_PIECE_KEY, "sequence_id", "offset"
    )
    certificates = all_rounds.select(
        "exchange", "partition", "sequences", "lower_bound"
    ).distinct()
    return PackingResult(
        pieces.join(broadcast_if_small(assignments, 4 * num_pieces), _PIECE_KEY),
        certificates,
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token ``ids`` and its pieces' document ids and lengths."""
    parts = collect_ordered_list(F.struct("doc_id", "length", "ids"), "offset").alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _pack_partitions(
    pieces: DataFrame, capacity: int, exchange_round: int, repack_limit: int
) -> DataFrame:
    def pack_partition(table):
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_numpy()
        if lengths.max() > capacity:
            raise ValueError(
                f"a piece of {lengths.max()} tokens exceeds the capacity {capacity}"
            )
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if exchange_round:
            previous_bins = np.unique(
                table["sequence_id"].to_numpy(), return_inverse=True
            )[1]
            if previous_bins.max() <= bins.max():
                bins = previous_bins
                offsets = table["offset"].to_numpy()
        num_sequences = bins.max() + 1
        lower_bound = compute_bin_lower_bound(lengths, capacity)
        partition_key = table["partition"][0].as_py() << _EXCHANGE_BITS | exchange_round
        state = {
            "sequence_id": partition_key << _BIN_BITS | bins,
            "offset": offsets,
            "sequences": np.full(len(bins), num_sequences),
            "lower_bound": np.full(len(bins), lower_bound),
            "offered": _mask_emptiest_bins(
                bins,
                lengths,
                capacity,
                repack_limit if num_sequences > lower_bound else 0,
            ),
        }
        return pa.table(
            {name: state.get(name, table[name]) for name in table.column_names}
        )

    return pieces.groupBy("partition").applyInArrow(pack_partition, pieces.schema)


def _mask_emptiest_bins(
    bins: np.ndarray, lengths: np.ndarray, capacity: int, max_items: int
) -> np.ndarray:
    """Return a mask of the items in the emptiest non-full bins, up to ``max_items`` in total."""
    loads = np.bincount(bins, lengths)
    order = np.argsort(loads, kind="stable")
    selected = (loads[order] < capacity) & (
        np.cumsum(np.bincount(bins)[order]) <= max_items
    )
    return np.isin(bins, order[selected])
