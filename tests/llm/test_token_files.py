"""Tests for Huffman coding and the lossless round trip of token ids through token files."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest

from filmlake.llm.huffman import HuffmanCode, compute_code_lengths
from filmlake.llm.jobs import encode_documents, read_table
from filmlake.llm.token_files import TokenFile, read_token_files, write_token_files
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


def expected_rows(docs):
    ids_per_doc = [encode_text(text) for _, text in docs]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [
        (doc[0], start, len(ids), as_bytes(ids))
        for doc, ids, start in zip(docs, ids_per_doc, starts)
    ]


def test_code_lengths_are_optimal_within_length_limit():
    rng = random.Random(3)
    for _ in range(40):
        counts = np.array(
            [2 ** rng.randint(0, 9) + rng.randint(0, 3) for _ in range(6)]
        )
        limit = rng.choice([3, 4])
        candidates = np.array(list(product(range(1, limit + 1), repeat=6)))
        lengths = compute_code_lengths(counts, limit).astype(int)
        assert lengths.max() <= limit and (0.5**lengths).sum() == 1
        assert (
            lengths @ counts
            == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
        )


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(compute_code_lengths(np.array([2, 0, 9, 1, 1]), 8))
    data, bit_offsets = code.encode(np.array([2, 0, 3, 4]))
    assert f"{int.from_bytes(data):032b}" == "010110111".ljust(32, "0")
    assert bit_offsets.tolist() == [0, 1, 3, 6]


@pytest.mark.parametrize("alphabet", [1, 2, 3000])
def test_decodes_blocks_individually_and_in_batch(alphabet):
    symbols = np.random.default_rng(4).zipf(1.3, 20_003) % alphabet
    code = HuffmanCode(compute_code_lengths(np.bincount(symbols), 12))
    data, bit_offsets = code.encode(symbols)
    block_sizes = np.diff(np.arange(0, len(symbols), 100), append=len(symbols))
    assert np.array_equal(code.decode(data, bit_offsets[::100], block_sizes), symbols)
    assert np.array_equal(
        code.decode(data, bit_offsets[[700]], block_sizes[[7]]), symbols[700:800]
    )


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="more than 3 bits"):
        compute_code_lengths(np.ones(9, int), 3)


def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, many_partitions):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 40_000),
        *(random_text(n, 20 * n) for n in range(30)),
    ]
    rows = list(
        zip(random.Random(5).sample(range(-50, 10**12, 10**9), len(texts)), texts)
    )
    docs = add_dirty_data(
        create_df(spark, rows, "doc_id long, text string"), "ids", "start", "range"
    )
    path = tmp_path / "token files"
    manifest = collect_sorted_rows(
        write_token_files(docs, str(path), block_tokens=64, file_tokens=5000)
    )

    expected = expected_rows(sorted(rows))
    assert collect_sorted_rows(read_token_files(spark, str(path))) == expected
    token_stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    assert len(manifest) > 4 and sum(entry[2] for entry in manifest) == len(
        token_stream
    )
    for name, start, count, *_ in manifest:
        with pa.OSFile(str(path / name)) as file:
            token_slice = TokenFile(file).ids(count // 3, count)
        assert np.array_equal(
            token_slice, token_stream[start + count // 3 : start + count]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(path))


def test_empty_input_writes_no_token_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(documents(spark, []), str(tmp_path)).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_round_trips_every_document(spark, tiny):
    expected = expected_rows(
        collect_sorted_rows(read_table(spark, tiny).select("doc_id", "text"))
    )
    checksum_rows = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert collect_sorted_rows(encode_documents(spark, tiny)) == checksum_rows
