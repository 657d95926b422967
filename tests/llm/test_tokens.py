"""Tests that word-by-word tokenization produces the same ids as tokenizing the full text."""

import os
from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmlake.llm import tokens
from filmlake.llm.tokens import CachingEncoder, get_default_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, as_bytes, random_text, encode_text

TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0   　'sé€漢😀a1.,", "'ll", "<|endoftext|>"]


@cache
def encoder() -> CachingEncoder:
    return CachingEncoder(Path(get_default_tokenizer_path()).read_text(), end_id=0)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_word_splitting_preserves_token_ids(texts):
    assert encoder().by_words
    assert encoder().encode(pa.array(texts)).to_pylist() == [
        as_bytes(encode_text(t)) for t in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 50)
    for text in (random_text(seed, 100) for seed in range(3)):
        assert encoder().encode(pa.array([text])).to_pylist() == [
            as_bytes(encode_text(text))
        ]
        assert encoder().cached_bytes <= 4000


def test_cache_eviction_retains_reused_words(monkeypatch):
    local_encoder = CachingEncoder(
        Path(get_default_tokenizer_path()).read_text(), end_id=0
    )
    cache_misses = []
    for text in (" often seldom", " often", "".join(f" w{i}" for i in range(100))):
        local_encoder.encode(pa.array([text]))
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)
    monkeypatch.setattr(
        local_encoder,
        "_ask",
        lambda text: cache_misses.append(text) or encode_text(text)[:-1],
    )
    text = " often seldom"
    assert local_encoder.encode(pa.array([text])).to_pylist() == [
        as_bytes(encode_text(text))
    ]
    assert cache_misses == [" seldom"]


def test_cache_slot_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 2)
    local_encoder = CachingEncoder(
        Path(get_default_tokenizer_path()).read_text(), end_id=0
    )
    for text in (random_text(seed % 3, 100) for seed in range(9)):
        assert local_encoder.encode(pa.array([text])).to_pylist() == [
            as_bytes(encode_text(text))
        ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    fallback_encoder = CachingEncoder(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(), end_id=7
    )
    texts = EDGE_CASE_TEXTS[1:-1]
    expected = [
        [*fallback_encoder.tokenizer.encode(t, add_special_tokens=False).ids, 7]
        for t in texts
    ]
    assert not fallback_encoder.by_words
    assert fallback_encoder.encode(pa.array(texts)).to_pylist() == list(
        map(as_bytes, expected)
    )
