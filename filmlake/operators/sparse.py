"""Repeated matrix-vector products with a sparse design matrix of ``example, term, value`` rows.

Terms and examples are each hash-partitioned into blocks of bounded size, which are packed into
arrays and stored in buckets, so the matrix is never shuffled again. A product shuffles one number
in each direction per channel (the ``wire`` column), which connects a term to a block of examples
that use it. A wide example (one with many terms) is pre-aggregated on the term side and has one
channel per term block, so neither frequent terms nor wide examples skew the block sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.sources.buckets import Buckets
from filmlake.sources.scratch import materialize, materialize_bucketed

ENTRIES_PER_BLOCK = 400_000

#: The vectors of one term block, keyed by name.
Vectors = Mapping[str, np.ndarray]

_ROUTING_DTYPES = dict.fromkeys(["_peers", "_ends", "_wires", "_slots"], np.int32) | {
    "_values": np.float64
}
_MESSAGE_SCHEMA = "block int, peer int, numbers binary"


class PackedDesign:
    """A block-partitioned design matrix and its ``terms``.

    The ``fixed`` columns of ``terms`` are constant vectors that every step can read. A *state* is
    a materialized table of additional vectors, with one row per term block.
    """

    def __init__(
        self, design: DataFrame, terms: DataFrame, fixed: Sequence[str]
    ) -> None:
        num_blocks = max(ceil(design.count() / ENTRIES_PER_BLOCK), 2)
        self._buckets = Buckets("block", num_blocks)
        slot = F.row_number().over(Window.partitionBy("block").orderBy("term")) - 1
        partitioned_terms = self._buckets.align(
            terms.withColumn("block", F.pmod(F.hash("term"), num_blocks))
        )
        self._terms = materialize(partitioned_terms.withColumn("slot", slot))

        entry_counts = design.groupBy("example").count()
        wide_examples = entry_counts.filter(
            F.col("count") > ENTRIES_PER_BLOCK // 4
        ).select("example")
        wide_examples = materialize(
            wide_examples.withColumn("wire", -1 - F.monotonically_increasing_id())
        )
        indexed_entries = lookup_join(
            design.select("example", "term", "value").dropna(subset="example"),
            self._terms.select("term", "block", "slot"),
            "term",
        )
        entries = materialize(
            lookup_join(indexed_entries.drop("term"), wide_examples, "example", "left")
        )
        example_block = F.pmod(F.hash("example"), num_blocks)
        is_wide = F.isnotnull("wire")

        def build_links(block, peer, key, stores_value) -> GroupedData:
            link_columns = [block, peer, F.coalesce("wire", "slot"), key]
            weighted_links = entries.filter(stores_value).select(*link_columns, "value")
            passthrough_links = (
                entries.filter(~stores_value)
                .select(*link_columns, F.lit(1.0))
                .distinct()
            )
            return self._dealt(
                weighted_links.union(passthrough_links).toDF(
                    "block", "peer", "wire", "key", "value"
                )
            )

        def pack_examples(key, links):
            slots = np.unique(links["key"].to_numpy(), return_inverse=True)[1]
            return _serialize_block(key, _build_routing_table(links, slots))

        def pack_terms(key, block_terms, links):
            block_terms = block_terms.sort_by("slot")
            vectors = {name: block_terms[name].to_numpy() for name in fixed}
            return _serialize_block(
                key, _build_routing_table(links, links["key"].to_numpy()) | vectors
            )

        by_example = build_links(example_block, "block", "example", ~is_wide)
        by_term = self._dealt(self._terms.select("block", "slot", *fixed)).cogroup(
            build_links("block", example_block, "slot", is_wide)
        )
        self._example_blocks = self._store(
            by_example.applyInArrow(pack_examples, _build_state_schema(_ROUTING_DTYPES))
        )
        self._term_blocks = self._store(
            by_term.applyInArrow(
                pack_terms, _build_state_schema([*_ROUTING_DTYPES, *fixed])
            )
        )

    def step(
        self,
        state: DataFrame | None,
        vector_fn: Callable[[Vectors], np.ndarray],
        update_fn: Callable[[Vectors, np.ndarray], Mapping],
        vector_names: Sequence[str],
        scalar_names: Sequence[str] = (),
    ) -> DataFrame:
        """Compute ``X.T @ X @ v`` for the design matrix ``X`` and materialize the next state.

        For each block, ``vector_fn`` returns its part of ``v``. ``update_fn`` receives the block's
        vectors and its part of the product, and returns a mapping with the new values for
        ``vector_names`` and ``scalar_names``.
        """

        def scatter(key, table):
            block = _deserialize_block(table)
            return _build_messages(key, block, vector_fn(block))

        def aggregate_and_reply(key, table, messages):
            block = _deserialize_block(table)
            return _build_messages(key, block, _aggregate_messages(block, messages))

        def gather(key, table, messages):
            block = _deserialize_block(table)
            updated = update_fn(
                block, _aggregate_messages(block, messages, len(vector_fn(block)))
            )
            return _serialize_block(
                key, {name: updated[name] for name in (*vector_names, *scalar_names)}
            )

        term_messages = self._with_state(state).applyInArrow(scatter, _MESSAGE_SCHEMA)
        by_example = self._example_blocks.groupBy("block").cogroup(
            self._dealt(term_messages)
        )
        example_messages = by_example.applyInArrow(aggregate_and_reply, _MESSAGE_SCHEMA)
        by_term = self._with_state(state).cogroup(self._dealt(example_messages))
        return self._store(
            by_term.applyInArrow(
                gather, _build_state_schema(vector_names, scalar_names)
            )
        )

    def terms_with(
        self,
        name: str,
        state: DataFrame | None,
        vector_fn: Callable[[Vectors], np.ndarray],
    ) -> DataFrame:
        """Return the terms with the output of ``vector_fn`` added as the column ``name``."""

        def unpack(key, table):
            values = vector_fn(_deserialize_block(table))
            slots = np.arange(len(values), dtype=np.int32)
            block_ids = np.full_like(slots, key[0].as_py())
            return pa.table({"block": block_ids, "slot": slots, name: values})

        values = self._with_state(state).applyInArrow(
            unpack, f"block int, slot int, {name} double"
        )
        # Force a sort-merge join: size estimates ignore unpacked rows, so Spark might broadcast them.
        return self._terms.join(values.hint("merge"), ["block", "slot"]).drop(
            "block", "slot"
        )

    def _with_state(self, state: DataFrame | None) -> GroupedData:
        if state is None:
            return self._term_blocks.groupBy("block")
        return self._term_blocks.join(state.hint("merge"), "block").groupBy("block")

    def _dealt(self, df: DataFrame) -> GroupedData:
        return self._buckets.align(df).groupBy("block")

    def _store(self, blocks: DataFrame) -> DataFrame:
        return materialize_bucketed(blocks, self._buckets)


def _build_state_schema(
    vector_names: Sequence[str], scalar_names: Sequence[str] = ()
) -> str:
    columns = [f"{name} binary" for name in vector_names] + [
        f"{name} double" for name in scalar_names
    ]
    return ", ".join(["block int", *columns])


def _serialize_block(key: tuple, values: Mapping) -> pa.Table:
    columns = {"block": pa.array([key[0].as_py()], pa.int32())}
    for name, value in values.items():
        value = np.asarray(value, _ROUTING_DTYPES.get(name, np.float64))
        columns[name] = [value.tobytes() if value.ndim else float(value)]
    return pa.table(columns)


def _deserialize_block(table: pa.Table) -> Vectors:
    return {
        name: np.frombuffer(value, _ROUTING_DTYPES.get(name, np.float64))
        for name, value in table.to_pylist()[0].items()
        if isinstance(value, bytes)
    }


def _build_routing_table(links: pa.Table, slots: np.ndarray) -> dict:
    """Index a block's channels by peer and channel ID, the same order that its peers use."""
    peers, channels, values = (
        links[name].to_numpy() for name in ("peer", "wire", "value")
    )
    order = np.lexsort((slots, channels, peers))
    peers, channels = peers[order], channels[order]
    is_new_channel = (np.diff(peers, prepend=-1) != 0) | (
        np.diff(channels, prepend=0) != 0
    )
    peers, channel_counts = np.unique(peers[is_new_channel], return_counts=True)
    arrays = [
        peers,
        channel_counts.cumsum(),
        is_new_channel.cumsum() - 1,
        slots[order],
        values[order],
    ]
    return dict(zip(_ROUTING_DTYPES, arrays))


def _build_messages(key: tuple, block: Vectors, vector: np.ndarray) -> pa.Table:
    channel_sums = np.bincount(
        block["_wires"], block["_values"] * vector[block["_slots"]]
    )
    payloads = [
        chunk.tobytes() for chunk in np.split(channel_sums, block["_ends"])[:-1]
    ]
    sender = np.full_like(block["_peers"], key[0].as_py())
    columns = [block["_peers"], sender, pa.array(payloads, pa.binary())]
    return pa.table(columns, names=["block", "peer", "numbers"])


def _aggregate_messages(
    block: Vectors, messages: pa.Table, min_length: int = 0
) -> np.ndarray:
    channel_sums = np.frombuffer(
        b"".join(messages.sort_by("peer")["numbers"].to_pylist())
    )
    return np.bincount(
        block["_slots"], block["_values"] * channel_sums[block["_wires"]], min_length
    )
