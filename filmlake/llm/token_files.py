"""Read and write token ids as Huffman-coded binary files with random access.

A single canonical, length-limited code is built from the corpus-wide token frequencies. Tokens are
encoded in blocks, and a checkpoint stores each block's starting bit offset, so blocks can be
decoded independently. Each file is self-contained. Metadata integers are little-endian int64.

    codes        32-bit big-endian words, most significant bit first
    code lengths one byte per token id in the vocabulary
    documents    all doc_ids, then all document token counts
    checkpoints  all block bit offsets, then all block token counts
    trailer      global token offset, size of codes in bytes, vocabulary size, document count,
                 block count, ``TOKHUFF1``
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    chunk_by_size,
    split_batches,
    to_bytes,
)
from filmlake.llm.corpus import store, select_texts
from filmlake.llm.huffman import HuffmanCode, compute_code_lengths
from filmlake.llm.shards import ShardFolder
from filmlake.llm.tokens import (
    ID_BYTES,
    ID_DTYPE,
    make_batch_tokenizer,
    get_smallest_id_dtype,
)

MAGIC = b"TOKHUFF1"
_TRAILER_FORMAT = "<5q8s"
_INT64_DTYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = "name string, start long, n_tokens long, first_doc_id long, last_doc_id long, bytes long"
_STAGING_SCHEMA = (
    "doc_id long, ids binary, n_tokens long, inside long, uses array<long>"
)
_IDS_PER_BATCH = 1 << 21


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    max_bits: int = 18,
    block_tokens: int = 1024,
    file_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize all texts, write them in ascending ``doc_id`` order, and return the manifest.

    Every document ends with token id 0, which is the only token of a null or empty text. Rows with
    a null ``doc_id`` are dropped, the rest are deduplicated by ``doc_id``, and extra columns are
    ignored. Empty input gives an empty manifest. Each file contains up to about ``file_tokens``
    tokens, and documents are never split across files.
    """
    if not 1 <= max_bits <= 24:
        raise ValueError(
            "max_bits must be from 1 to 24, to keep the decoding table small"
        )
    folder = ShardFolder(docs_df.sparkSession, path)
    folder.require_uncommitted(docs_df.sparkSession)
    sorted_df = (
        select_texts(docs_df)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    id_dtype = get_smallest_id_dtype(tokenizer_file)
    staged_df = store(_tokenize_and_count(sorted_df, tokenizer_file, id_dtype))
    tokens_df = _add_start_offsets(staged_df)
    code_lengths = compute_code_lengths(_sum_token_frequencies(staged_df), max_bits)

    def write_partition(batches):
        code = HuffmanCode(code_lengths)
        for start, group in groupby(
            _split_by_file(batches, file_tokens), itemgetter(0)
        ):
            name = f"tokens-{start:018d}.huff"
            file_batches = map(itemgetter(1), group)
            with folder.create(name) as stream:
                entry = _write_file(
                    stream, file_batches, id_dtype, code, start, block_tokens
                )
            yield pa.RecordBatch.from_pylist([{"name": name, **entry}])

    return folder.commit(tokens_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``, where ``start`` is the global token offset."""
    folder = ShardFolder(spark, path)

    def read_partition(batches):
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with folder.open(name) as stream:
                yield from TokenFile(stream).documents()

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return folder.reading_tasks(spark).mapInArrow(read_partition, schema)


class TokenFile:
    """Random-access reader for a single token file. Training code can use it without Spark."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        trailer = stream.read_at(trailer_size, max(0, stream.size() - trailer_size))
        if len(trailer) < trailer_size or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.start, code_bytes, vocab_size, num_docs, num_blocks, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        stream.seek(code_bytes)
        self.code = HuffmanCode(np.frombuffer(stream.read(vocab_size), np.uint8))
        self.doc_ids, self.doc_tokens = self._read_pairs(num_docs)
        bit_offsets, self._block_tokens = self._read_pairs(num_blocks)
        self._bits = np.append(bit_offsets, 8 * code_bytes)
        self._block_starts = lengths_to_offsets(self._block_tokens)

    def _read_pairs(self, count: int) -> np.ndarray:
        data = self._stream.read(2 * count * _INT64_DTYPE.itemsize)
        return np.frombuffer(data, _INT64_DTYPE).reshape(2, count)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the file's token ids in ``[start, stop)``, reading only the blocks needed."""
        first_block = np.searchsorted(self._block_starts, start, "right") - 1
        end_block = np.searchsorted(self._block_starts, stop)
        first_word = self._bits[first_block] // 32
        end_word = -(-self._bits[end_block] // 32)
        data = self._stream.read_at(4 * (end_word - first_word), 4 * first_word)
        bit_offsets = self._bits[first_block:end_block] - 32 * first_word
        ids = self.code.decode(
            data, bit_offsets, self._block_tokens[first_block:end_block]
        )
        return ids[start - self._block_starts[first_block] :][: stop - start].astype(
            ID_DTYPE, copy=False
        )

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Yield all documents in order, in batches of a few million tokens."""
        offsets = lengths_to_offsets(self.doc_tokens)
        for first_doc, end_doc in chunk_by_size(self.doc_tokens, _IDS_PER_BATCH):
            bounds = offsets[first_doc : end_doc + 1]
            ids = self.ids(bounds[0], bounds[-1])
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[first_doc:end_doc],
                    "start": self.start + bounds[:-1],
                    "n_tokens": self.doc_tokens[first_doc:end_doc],
                    "ids": from_bytes(
                        ids, (bounds - bounds[0]) * ID_BYTES, pa.binary()
                    ),
                }
            )


def _tokenize_and_count(
    sorted_df: DataFrame, tokenizer_file: str | None, id_dtype: np.dtype
) -> DataFrame:
    """Tokenize sorted documents, adding a partition id (``range``) and local offset (``inside``).

    Each partition ends with a summary row that has a null ``doc_id`` and the token frequencies in
    ``uses``. Counting in the same pass means the token ids are only read again for encoding.
    """
    tokenize = make_batch_tokenizer(sorted_df.sparkSession, tokenizer_file)
    schema = to_arrow_schema(StructType.fromDDL(_STAGING_SCHEMA))

    def tokenize_partition(batches):
        num_tokens, frequencies = 0, np.zeros(0, np.int64)
        for batch in tokenize(batches):
            ids = to_bytes(batch["ids"])[0].view(ID_DTYPE)
            offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
            downcast_ids = from_bytes(
                ids.astype(id_dtype), offsets * id_dtype.itemsize, pa.binary()
            )
            columns = [
                batch["doc_id"],
                downcast_ids,
                batch["n_tokens"],
                num_tokens + offsets[:-1],
            ]
            yield pa.record_batch(
                [*columns, pa.nulls(len(batch), schema[-1].type)], schema=schema
            )
            num_tokens = num_tokens + offsets[-1]
            frequencies = _add_counts(frequencies, np.bincount(ids))
        yield pa.RecordBatch.from_pylist([{"uses": frequencies}], schema)

    return sorted_df.mapInArrow(tokenize_partition, _STAGING_SCHEMA).withColumn(
        "range", F.spark_partition_id()
    )


def _add_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros(max(len(a), len(b)), np.int64)
    total[: len(a)] += a
    total[: len(b)] += b
    return total


def _sum_token_frequencies(staged_df: DataFrame) -> np.ndarray:
    """Return corpus-wide token frequencies. Only one count per token id reaches the driver."""

    def sum_histograms(batches):
        histograms = (
            histogram.values.to_numpy()
            for batch in batches
            for histogram in batch["uses"]
        )
        total = reduce(_add_counts, histograms, np.zeros(0, np.int64))
        yield pa.record_batch({"id": np.flatnonzero(total), "uses": total[total > 0]})

    partial_counts_df = (
        staged_df.select("uses")
        .dropna()
        .mapInArrow(sum_histograms, "id long, uses long")
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    ids = totals["id"].to_numpy()
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals["uses"].to_numpy()
    return counts


def _add_start_offsets(staged_df: DataFrame) -> DataFrame:
    """Return the staged documents with their global token offset as ``start``."""
    tokens_df = staged_df.where(F.isnotnull("doc_id"))
    # Only one value per partition is collected and broadcast.
    sizes = dict(sorted(tokens_df.groupBy("range").sum("n_tokens").collect()))
    offsets = {
        "range": list(sizes),
        "before": list(accumulate(sizes.values(), initial=0))[:-1],
    }
    offsets_df = tokens_df.sparkSession.createDataFrame(
        pa.table(offsets), "range int, before long"
    )
    start = (F.col("before") + F.col("inside")).alias("start")
    return tokens_df.join(F.broadcast(offsets_df), "range").select(
        "doc_id", start, "n_tokens", "ids"
    )


def _split_by_file(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple]:
    """Yield ``(file_start, batch)`` pairs, splitting batches at file boundaries.

    A new file starts where token offsets are not contiguous or cross a multiple of ``file_tokens``.
    """
    file_start = expected_start = last_start = -1
    for batch in split_batches(batches, "ids", 1 << 17):
        starts = batch["start"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        is_new_file = starts != np.append(expected_start, ends[:-1])
        is_new_file |= (
            np.diff(starts // file_tokens, prepend=last_start // file_tokens) != 0
        )
        for first_row, end_row in pairwise(
            np.union1d([0, len(is_new_file)], np.flatnonzero(is_new_file))
        ):
            file_start = (
                int(starts[first_row]) if is_new_file[first_row] else file_start
            )
            yield file_start, batch.slice(first_row, end_row - first_row)
        expected_start, last_start = ends[-1], starts[-1]


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    id_dtype: np.dtype,
    code: HuffmanCode,
    start: int,
    block_tokens: int,
) -> dict:
    documents, checkpoints = [], []
    for batch in batches:
        data, bit_offsets = code.encode(
            to_bytes(batch["ids"])[0].view(id_dtype).astype(np.int64)
        )
        block_starts = np.arange(0, len(bit_offsets), block_tokens)
        checkpoints.append(
            [
                8 * stream.tell() + bit_offsets[block_starts],
                np.diff(block_starts, append=len(bit_offsets)),
            ]
        )
        documents.append(np.stack([batch["doc_id"], batch["n_tokens"]]))
        stream.write(data)
    documents = np.hstack(documents)
    checkpoints = np.hstack(checkpoints)
    code_bytes = stream.tell()
    stream.write(code.lengths.astype(np.uint8).tobytes())
    stream.write(
        documents.astype(_INT64_DTYPE).tobytes()
        + checkpoints.astype(_INT64_DTYPE).tobytes()
    )
    sizes = len(code.lengths), documents.shape[1], checkpoints.shape[1]
    stream.write(struct.pack(_TRAILER_FORMAT, start, code_bytes, *sizes, MAGIC))
    return {
        "start": start,
        "n_tokens": documents[1].sum(),
        "first_doc_id": documents[0, 0],
        "last_doc_id": documents[0, -1],
        "bytes": stream.tell(),
    }
