"""Tokenize text into token ids, serialized as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from filmlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    split_batches,
    to_bytes,
    to_list_array,
)
from filmlake.llm.corpus import or_empty
from filmlake.llm.words import hash_spans

ID_DTYPE = np.dtype("<u4")
ID_BYTES = ID_DTYPE.itemsize
CACHE_BYTES = 32 << 20
_SLOT_BITS = 22
_MAX_PROBES = 3
# Overhead per cache entry: two int32 offsets.
_ENTRY_BYTES = 8
_ENTRIES_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_BATCH = 1 << 19
_WORDS_PER_BATCH = 64


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _GrowableBinaryArray:
    """Append-only array of string or binary values, initialized with a single empty value."""

    def __init__(self, kind: pa.DataType) -> None:
        self._kind = kind
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_bytes(values)
        self._offsets.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(self._kind, len(self), buffers).take(indices)


class CachingEncoder:
    """Batch text encoder that caches token ids per word and only tokenizes cache misses.

    A byte-level BPE never merges a visible character with the whitespace after it, or a letter with
    punctuation, so splitting a text at those boundaries yields the same ids. With any other type of
    tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_words = _is_plain_byte_level(self.tokenizer)
        self._end = np.array(end_id, ID_DTYPE).tobytes()
        self._token_bytes = _token_bytes(self.tokenizer)
        self._forget()

    @property
    def cached_bytes(self) -> int:
        return self._words.nbytes + self._ids.nbytes

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, terminated by ``end_id``."""
        if not self.by_words:
            ids = [np.array(self._ask(text), ID_DTYPE) for text in texts.to_pylist()]
            return pa.array(
                [text_ids.tobytes() + self._end for text_ids in ids], pa.binary()
            )
        data, text_offsets = to_bytes(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        entries = self._look_up(words.dictionary)
        word_ids = self._ids.take(entries).take(words.indices)
        ids = to_list_array(word_ids, np.searchsorted(boundaries, text_offsets))
        return pc.binary_join_element_wise(pc.binary_join(ids, b""), self._end, b"")

    def _ask(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _forget(self) -> None:
        # Each hash table slot holds the index of a cache entry, or 0 if it is empty.
        self._slots = np.zeros((1 << _SLOT_BITS) + _MAX_PROBES, np.int32)
        self._words, self._ids = _GrowableBinaryArray(
            pa.string()
        ), _GrowableBinaryArray(pa.binary())
        self._reused = bytearray(1)

    def _make_room(self) -> None:
        """Evict words that had no cache hit, and cap the rest at half the cache capacity."""
        reused = np.flatnonzero(np.frombuffer(self._reused, bool))
        words = self._words.take(reused)
        ids = self._ids.take(reused)
        sizes = (
            pc.add(pc.binary_length(words), pc.binary_length(ids)).to_numpy()
            + _ENTRY_BYTES
        )
        num_retained = np.searchsorted(np.cumsum(sizes), CACHE_BYTES // 2)
        self._forget()
        for start in range(0, num_retained, _ENTRIES_PER_BATCH):
            chunk = slice(start, min(start + _ENTRIES_PER_BATCH, num_retained))
            self._remember(words[chunk], ids[chunk], _hash_to_slots(words[chunk]))

    def _remember(
        self, words: pa.Array, ids: pa.Array, slots: np.ndarray
    ) -> np.ndarray:
        self._slots[slots] = entries = len(self._words) + np.arange(len(words))
        self._words.extend(words)
        self._ids.extend(ids)
        self._reused += bytes(len(words))
        return entries

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache entry index of each distinct word, encoding and caching any misses.

        Entries are located by hash, then compared byte for byte to rule out collisions.
        """
        if self.cached_bytes > CACHE_BYTES:
            self._make_room()
        slots = _hash_to_slots(words) - 1
        entries = np.zeros(len(words), np.int64)
        pending = np.arange(len(words))
        for _ in range(_MAX_PROBES):
            slots[pending] += 1
            candidates = self._slots[slots[pending]]
            is_hit = np.asarray(
                pc.equal(self._words.take(candidates), words.take(pending))
            )
            entries[pending[is_hit]] = candidates[is_hit]
            pending = pending[~is_hit & (candidates > 0)]
        np.frombuffer(self._reused, bool)[entries] = entries > 0
        misses = np.flatnonzero(entries == 0)
        new_words = words.take(misses)
        entries[misses] = self._remember(
            new_words, self._encode_words(new_words), slots[misses]
        )
        return entries

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Words that cannot merge are concatenated into one tokenizer call, which halves the cost.
        """
        data, offsets = to_bytes(words)
        is_chunk_boundary = ~_find_safe_boundaries(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_BATCH] = True
        chunks = from_bytes(data, offsets[is_chunk_boundary], pa.string()).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ask, chunks)), ID_DTYPE)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return from_bytes(ids, token_offsets * ID_BYTES, pa.binary())


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(words)
    return (hash_spans(data, offsets[:-1], offsets[1:]) >> (64 - _SLOT_BITS)).view(
        np.int64
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is a lossless byte-level BPE with standard word boundaries."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(" \n,.")
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length by id. A byte-level token has one byte per character."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets in UTF-8 text that no token can span."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    # Non-ASCII whitespace has the lead byte 0xC2 or 0xE1 to 0xE3.
    is_safe[2:-1] &= data[:-2] != 0xC2
    is_safe[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    is_safe[1:-1] |= follows_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return is_safe


def get_smallest_id_dtype(tokenizer_file: str | None = None) -> np.dtype:
    """Return the smallest unsigned dtype that fits every token id in the vocabulary."""
    vocabulary = Tokenizer.from_file(
        str(tokenizer_file or get_default_tokenizer_path())
    ).get_vocab()
    return np.min_scalar_type(max(vocabulary.values())).newbyteorder("<")


def make_batch_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None, end_id: int = 0
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a ``mapInArrow`` function that replaces non-null ``text`` with ``ids, n_tokens``."""
    tokenizer_json = Path(tokenizer_file or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    # Python workers reuse their copy of a broadcast across tasks, which preserves the word cache.
    broadcast = spark.sparkContext.broadcast(
        SimpleNamespace(text=tokenizer_json, encoder=None)
    )

    def encode_batches(batches):
        state = broadcast.value
        for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            state.encoder = state.encoder or CachingEncoder(state.text, end_id)
            ids = state.encoder.encode(batch["text"])
            counts = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("ids", ids).append_column(
                "n_tokens", pa.array(counts)
            )

    return encode_batches


def tokenize(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row's full text and return the ``keep`` columns plus ``ids`` and ``n_tokens``.

    ``tokenizer_file`` is a JSON file for the tokenizers library and is only needed on the driver.
    Every sequence ends with ``end_id``; a null or empty text yields only that token. Partitioning
    and row order are preserved.
    """
    encode_batches = make_batch_tokenizer(docs_df.sparkSession, tokenizer_file, end_id)
    schema = StructType(docs_df.select(*keep).schema.fields[:])
    schema = schema.add("ids", "binary").add("n_tokens", "long")
    return docs_df.select(*keep, or_empty("text").alias("text")).mapInArrow(
        encode_batches, schema
    )
