"""Test Lempel-Ziv fingerprints against the full phrase sets."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh32_digest

from filmlake.llm.fingerprints import (
    compare_texts,
    fingerprint_similarity,
    parse_phrases,
    add_fingerprints,
    add_next_text,
)
from filmlake.llm.jobs import fingerprint_documents, read_table
from tests.llm.support import EDGE_CASE_TEXTS, create_df, random_text, add_dirty_data
from tests.support import get_executed_plan, collect_sorted_rows


def compared(spark, pairs):
    pairs_df = create_df(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    fingerprints_df = add_fingerprints(
        pairs_df.withColumn("left", F.lit("clash")), left="a", right="b"
    )
    return fingerprints_df.select("n", fingerprint_similarity("left", "right"))


def jaccard(a, b):
    a = parse_phrases(a or "")
    b = parse_phrases(b or "")
    return len(a & b) / len(a | b) if a | b else 1


def reference_fingerprint(text):
    """Parse the text into phrases with a trie and return the 128 smallest phrase hashes."""
    root = node = {}
    start, hashes = 0, set()
    for end, character in enumerate(text, 1):
        if character in node:
            node = node[character]
        else:
            hashes.add(
                int.from_bytes(xxh32_digest(text[start:end].encode()), signed=True)
            )
            node[character], node, start = {}, root, end
    return sorted(hashes)[:128]


def test_parses_shortest_unseen_phrases():
    assert parse_phrases("abababaabé😀😀aa") == {
        "a",
        "b",
        "ab",
        "aba",
        "abé",
        "😀",
        "😀a",
    }


def test_similarity_is_exact_for_short_identical_and_edge_case_texts(spark):
    pairs = [(a, b) for a in EDGE_CASE_TEXTS[:-1] for b in EDGE_CASE_TEXTS[:-1]] + [
        (random_text(1, 50_000),) * 2
    ] * 2
    assert collect_sorted_rows(compared(spark, pairs)) == [
        (n, jaccard(*pair)) for n, pair in enumerate(pairs)
    ]


def test_similarity_approximates_jaccard_for_long_texts(spark):
    pairs = [
        (random_text(1, 4000), f"{random_text(1, n)} {random_text(2, 4000 - n)}")
        for n in (3900, 2000, 0)
    ]
    similarities = [value for _, value in collect_sorted_rows(compared(spark, pairs))]
    assert similarities == sorted(similarities, reverse=True)
    assert similarities == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)


def test_fingerprints_all_columns_in_single_pass(spark):
    assert get_executed_plan(compared(spark, [("a", "b")])).count("compute(") == 1
    assert compared(spark, []).isEmpty()


@pytest.mark.parametrize("count", [0, 1, 3, 42])
def test_compares_adjacent_documents_across_ranges_with_wraparound(spark, count):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        *(random_text(n, 10 * n) for n in range(1, 31)),
    ][:count]
    docs_df = create_df(
        spark,
        [(7 * n - 20, t) for n, t in enumerate(texts)],
        "doc_id long, text string",
    )
    paired_df = add_next_text(
        add_dirty_data(docs_df, "next_text", "range", "guest", "fingerprint")
    )
    expected = []
    for i in range(count):
        text = texts[i] or ""
        next_text = texts[i - 1] or ""
        a, b = reference_fingerprint(text), reference_fingerprint(next_text)
        is_shared = [value in a and value in b for value in sorted({*a, *b})[:128]] or [
            True
        ]
        expected.append(
            (7 * i - 20, text, next_text, a, b, sum(is_shared) / len(is_shared))
        )
    assert collect_sorted_rows(compare_texts(paired_df, next="next_text")) == expected


def test_job_fingerprints_every_document(spark, tiny):
    docs = collect_sorted_rows(read_table(spark, tiny).select("doc_id", "text"))
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    assert collect_sorted_rows(fingerprint_documents(spark, tiny)) == expected
