"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from filmlake.llm import bloom
from filmlake.llm.corpus import select_texts
from filmlake.llm.jobs import read_table, report_personal_data
from filmlake.llm.mentions import extract_phrases, find_mentions
from filmlake.llm.personal_data import find_personal_data, redact
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, add_dirty_data
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def reference_pii_report(text):
    spans = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text)
            if is_valid(kind, m[0])
        ]
        for kind, pattern in PATTERNS.items()
    ]
    return list(map(len, spans)), ",".join(
        span for kind_spans in spans for span in kind_spans
    )


def test_base_spans_match_reference_regexes_on_edge_cases(spark, tmp_path):
    fragments = [
        *"@.-+ _(\né😀70",
        "a@b.c",
        "255.0.10.001",
        "256.1.1.1",
        "+1 (555) 0100",
        "4111",
    ]
    fragments += [
        "4111 1111-1111 1111",
        "4111111111111112",
        "6011000000000000001",
        " or ",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "é me@x.example " * 20_000,
    ]
    docs = add_dirty_data(documents(spark, texts), "kind", "start", "value", "spans")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    report_rows = collect_sorted_rows(report_personal_data(spark, str(tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, report_rows, strict=True):
        expected_counts, expected_spans = reference_pii_report(text or "")
        assert (counts, digest) == (
            expected_counts,
            sha256(expected_spans.encode()).hexdigest(),
        ), text
        assert re.sub(r",?identifier:\d+:\d+", "", spans) == expected_spans


def test_bootstrapping_discovers_identifiers_transitively_from_seeds(spark):
    seeded = [f"Please reach me via user{n}@mail.example" for n in range(8)]
    first_hop = [f"reach me via handle_{n}" for n in range(4)]
    bridge = [f"Login: handle_{n}" for n in range(4)]
    second_hop = ["my login: ZX-90417.", "é ZX-90417 was here"]
    # "the" also precedes seeds, but it mostly precedes ordinary words.
    generic = [f"the 10.0.0.{n}" for n in range(5)]
    duplicates = ["memo a@b.example"] * 9
    clean = [
        "memo A320-200",
        "the ISO-9001 rules",
        random_text(1, 200).replace(" ", " the "),
        None,
        "",
    ]
    overlapping = ["x +1.22.33.44.55.6 y bob@1.2.3.4 z"]
    texts = (
        seeded
        + first_hop
        + bridge
        + second_hop
        + generic
        + duplicates
        + overlapping
        + clean
    )
    docs = documents(spark, texts)
    assert [
        text for _, text in collect_sorted_rows(redact(docs, find_personal_data(docs)))
    ] == [
        *["Please reach me via <EMAIL>"] * 8,
        *["reach me via <IDENTIFIER>"] * 4,
        *["Login: <IDENTIFIER>"] * 4,
        "my login: <IDENTIFIER>.",
        "é <IDENTIFIER> was here",
        *["the <IP>"] * 5,
        *["memo <EMAIL>"] * 9,
        "x <PHONE> y <EMAIL> z",
        *clean,
    ]


def reference_bootstrap(pairs):
    """Return the confidence of each instance, given two-word texts as (context word, value) pairs."""
    counts_by_context = defaultdict(Counter)
    mention_counts = Counter(value for _, value in pairs)
    for context, value in pairs:
        counts_by_context[context][value] += 1
    confidences = seeds = {value: 1.0 for value in mention_counts if "@" in value}
    for _ in range(4):
        updated = dict(seeds)
        for counts in counts_by_context.values():
            instances = set(counts) - {"plain"}
            support = instances & set(confidences)
            weight = sum(confidences[value] for value in support)
            pattern_confidence = weight / (
                weight + 0.1 * len(instances - support) + 0.5 * counts["plain"] + 1
            )
            for value in instances:
                if (
                    len(support) >= 3
                    and pattern_confidence >= 0.6
                    and counts[value] >= 0.1 * mention_counts[value]
                ):
                    updated[value] = max(updated.get(value, 0), pattern_confidence)
        confidences, previous = updated, confidences
        if len(confidences) == len(previous):
            break
    return confidences


def test_confidences_match_reference_bootstrap_on_random_graph(spark):
    rng = random.Random(3)
    values = [f"user{n}@mail.example" for n in range(15)] + [
        f"handle_{n}" for n in range(150)
    ]
    pairs = [
        (
            "cue" + "x" * n,
            "plain" if rng.random() < 0.07 else values[5 * n + rng.randrange(25)],
        )
        for n in rng.choices(range(28), k=500)
    ]
    confidences = reference_bootstrap(pairs)
    expected = [
        (doc_id, confidences[value])
        for doc_id, (_, value) in enumerate(pairs)
        if value in confidences
    ]
    assert 30 < len(confidences) < 120 and len(set(confidences.values())) > 4
    result = find_personal_data(documents(spark, list(map(" ".join, pairs))))
    assert_same_rows(result.select("doc_id", "confidence"), expected)


def test_detects_identifiers_injected_into_sample_texts(spark, sample):
    rng, texts, injected = random.Random(1), [], set()
    contexts = [
        "contact me at",
        "customer account",
        "signed in as",
        "my reference is",
        "billed to",
    ]
    for doc_id, (text,) in enumerate(
        collect_sorted_rows(read_table(spark, sample).select("text"))
    ):
        head, space, tail = text.partition(" ")
        identifiers = [
            f"ZX-{doc_id:05d}",
            f"fox_{doc_id}_den",
            f"@hare{doc_id}x",
            f"{doc_id}K77Q1",
        ]
        context = (
            rng.choice(contexts)
            if doc_id % 4
            else rng.choice(["engine type", "see figure"])
        )
        value = (
            f"user{doc_id}@mail.example" if doc_id % 4 == 1 else rng.choice(identifiers)
        )
        texts.append(f"{head} {context} {value}{space}{tail}")
        if doc_id % 4 > 1:
            injected.add((doc_id, len(head) + len(context) + 2))
    spans = find_personal_data(documents(spark, texts)).where("kind = 'identifier'")
    detected = set(collect_sorted_rows(spans.select("doc_id", "start")))
    assert len(detected & injected) >= 0.9 * max(len(injected), len(detected))


@pytest.mark.parametrize(
    ("words", "most_others"), [(1 << 21, 20), (125, 5000), (1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(bloom, "MAX_WORDS", words)
    df = spark.range(100_000).selectExpr(
        "id < 1000 AS wanted", "xxhash64(id) AS phrase"
    )
    filtered_df = bloom.apply_bloom_filter(df, df.where("wanted"), "phrase", 1000)
    pass_counts = Counter(
        is_member for is_member, _ in collect_sorted_rows(filtered_df)
    )
    assert pass_counts[True] == 1000 and pass_counts[False] <= most_others


def test_empty_input_returns_no_spans(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_mention_and_phrase_extraction_use_no_python_udfs(spark):
    texts = select_texts(documents(spark, ["a@b.example"]).repartition(2))
    for df in (find_mentions(texts), extract_phrases(texts)):
        assert not re.search("Python|Arrow|Pandas", get_executed_plan(df))
