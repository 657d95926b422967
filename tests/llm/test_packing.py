"""Tests for best-fit bin packing, its lower bounds and repacking across partitions."""

import random
import zlib
from collections import defaultdict

import numpy as np

from filmlake.llm.bins import best_fit_decreasing, compute_bin_lower_bound
from filmlake.llm.jobs import pack_documents, read_table
from filmlake.llm.packing import assemble_sequences, chunk_documents, pack
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    create_df,
    random_text,
    encode_text,
    add_dirty_data,
)
from tests.support import collect_sorted_rows


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = {(*loads, first)} | {
        tuple(sorted((*loads[:n], load + first, *loads[n + 1 :])))
        for n, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(brute_force_min_bins(rest, capacity, option) for option in options)


def check_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token counts."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_lower_bound_never_exceeds_optimum():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(2, 30)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        bins, _ = best_fit_decreasing(np.array(lengths), capacity)
        bound = compute_bin_lower_bound(np.array(lengths), capacity)
        assert (
            sum(lengths) / capacity
            <= bound
            <= brute_force_min_bins(lengths, capacity)
            <= bins.max() + 1
        )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_bin_lower_bound(np.full(10, 51), 100) == 10
    assert compute_bin_lower_bound(np.full(30, 34), 100) == 15


def test_assigns_each_item_to_fullest_bin_that_fits():
    bins, offsets = best_fit_decreasing(np.array([1, 4, 7, 5, 3]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 1, 0, 1, 0], [9, 5, 0, 0, 7])


def test_packs_every_token_exactly_once_on_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(random_text(n, n) for n in range(40)),
    ]
    docs = add_dirty_data(documents(spark, texts), "ids", "length", "piece", "offset")
    packed_df = pack(chunk_documents(docs, 64), 64).pieces
    check_sequence_lengths(packed_df, 64)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )

    chunks_by_doc = defaultdict(list)
    for (
        doc_id,
        chunk_index,
        start,
        length,
        _,
        sequence_id,
        offset,
    ) in collect_sorted_rows(packed_df):
        assert (chunk_index, 4 * start) == (
            len(chunks_by_doc[doc_id]),
            len(b"".join(chunks_by_doc[doc_id])),
        )
        assert length == 64 or chunk_index == 0
        chunks_by_doc[doc_id].append(
            sequences[sequence_id][4 * offset : 4 * (offset + length)]
        )
    assert [b"".join(chunks) for chunks in chunks_by_doc.values()] == [
        as_bytes(encode_text(t)) for t in texts
    ]


def test_repacking_partitions_above_lower_bound_reduces_sequence_count(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [(n, 0, rng.randint(8, 45)) for n in range(1600)]
    chunks = create_df(spark, rows, "doc_id long, piece int, length long")
    packing = pack(chunks, 100, partition_pieces=200)
    certificates = collect_sorted_rows(packing.certificates)

    assert collect_sorted_rows(packing.pieces.select(*chunks.columns)) == rows
    assert all(bound <= num_sequences for *_, num_sequences, bound in certificates)
    initial_count = sum(
        num_sequences for exchange, _, num_sequences, _ in certificates if exchange == 0
    )
    assert len(check_sequence_lengths(packing.pieces, 100)) < initial_count
    certified_rows = collect_sorted_rows(packing.certified_pieces())
    assert [row[:-2] for row in certified_rows] == collect_sorted_rows(packing.pieces)
    assert {row[-2:] for row in certified_rows} == {row[-2:] for row in certificates}


def test_optimal_partitions_are_not_repacked(spark):
    chunks = create_df(
        spark, [(n, 0, 60) for n in range(100)], "doc_id long, piece int, length long"
    )
    certificates = collect_sorted_rows(
        pack(chunks, 100, partition_pieces=25).certificates
    )
    assert [
        (exchange, num_sequences - bound)
        for exchange, _, num_sequences, bound in certificates
    ] == [(0, 0)] * 4


def test_empty_input_returns_no_chunks(spark):
    assert pack(chunk_documents(documents(spark, []))).pieces.isEmpty()


def test_job_leaves_under_two_percent_of_capacity_unused(spark, tiny):
    docs = collect_sorted_rows(read_table(spark, tiny).select("doc_id", "text"))
    token_ids = {doc_id: encode_text(text) for doc_id, text in docs}
    packed_df = pack_documents(spark, tiny)
    sequence_lengths = check_sequence_lengths(packed_df, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, token_ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
    for doc_id, _, start, length, checksum, *_ in collect_sorted_rows(packed_df):
        assert checksum == zlib.crc32(
            as_bytes(token_ids[doc_id][start : start + length])
        )
