"""Test candidate pair filtering in MinHash LSH buckets. All texts are synthetic."""

import random
from string import ascii_lowercase

from filmlake.operators import minhash
from tests import brute_force
from tests.support import collect_sorted_rows


def generate_similar_texts(count):
    rng = random.Random(1)
    names = ["".join(rng.choices(ascii_lowercase, k=8)) for _ in range(count)]
    texts = [f"the curious monsoon of {name}" for name in names]
    return texts + [f"{text}s" for text in texts[:20]]


def test_pairs_sharing_only_a_prefix_are_pruned_within_buckets(spark):
    texts_df = spark.createDataFrame(
        list(enumerate(generate_similar_texts(500))), "no long, text string"
    )
    candidates = collect_sorted_rows(
        minhash._screen_lsh_buckets(texts_df, 520, crowded_above=64, seed=0).distinct()
    )
    assert all(band is None for *_, band in candidates)
    pairs = {(min(pair), max(pair)) for *pair, _ in candidates}
    assert {(text_id, 500 + text_id) for text_id in range(20)} <= pairs and len(
        pairs
    ) < 500


def test_oversized_buckets_return_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_PROBE_EVERY", 1)
    texts = generate_similar_texts(60)
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = collect_sorted_rows(minhash.find_similar_texts(texts_df, crowded_above=1))
    assert actual == sorted(brute_force.find_similar_pairs(texts))
