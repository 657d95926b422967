"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts. The model is a matrix of log-probabilities with
one row per language and one column per hash bucket, so its size is independent of the corpus. It is
broadcast, and each batch of texts is scored as a sparse matrix product: the entries for its n-grams
are gathered and summed per text.

The language is predicted from the full text. Mixed-language text is detected separately, by scoring
each segment of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.arrays import (
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    split_batches,
)
from filmlake.llm.corpus import or_empty

UNDETERMINED = "und"
#: Maximum number of matrix entries, which bounds the data collected to the driver and broadcast.
MAX_MODEL_ENTRIES = 1 << 24
MAX_LANGUAGES = 1 << 12
SEGMENT_CHARS = 64
#: A segment matches a language if its log-likelihood margin over every other language reaches this
#: fraction of the expected margin, minus a tolerance in nats per character. Close variants have an
#: expected margin near zero, so they match each other.
MIN_LEAD, LEAD_TOLERANCE = 0.3, 0.3
_COUNTS_PER_TASK = 1 << 22
_TEXT_BYTES_PER_BATCH = 1 << 16
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model: sorted languages with their log-priors and n-gram log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bucket_bits: int

    def usual_leads(self) -> np.ndarray:
        """Return each language's expected margin over every other, in nats per character."""
        log_probs = self.log_probabilities
        expected = (np.exp(log_probs) * (log_probs < 0)) @ log_probs.T
        return expected.diagonal()[:, None] - expected


def train_language_model(
    docs: DataFrame, max_order: int = 4, bucket_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on each row's full ``text`` and ``lang``, using n-grams up to ``max_order``.

    Rows with a null in either column, or with no letters, are ignored. Duplicate rows are counted
    each time. If there are no usable rows, the model has no languages. ``bucket_bits`` is reduced
    when there are many languages, and more than ``MAX_LANGUAGES`` raises ``ValueError``.
    """
    labelled = docs.select(F.col("lang").cast("string"), or_empty("text").alias("text"))
    labelled = labelled.filter(F.isnotnull("lang"))
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    bucket_bits = min(
        bucket_bits, (MAX_MODEL_ENTRIES // max(len(languages), 1)).bit_length() - 1
    )
    num_buckets = 1 << bucket_bits
    lang_ids = {lang: lang_id for lang_id, lang in enumerate(languages)}
    max_buffered_rows = max(1, _COUNTS_PER_TASK // num_buckets)
    if len(languages) > max_buffered_rows:
        # Sort so that a task processes one language at a time and flushes its counts only once.
        labelled = labelled.sortWithinPartitions("lang")

    def count_ngrams(batches):
        buffer = {}

        def flush(lang_id):
            row = buffer.pop(lang_id)
            entries = lang_id * len(row) + np.flatnonzero(row)
            return pa.record_batch({"entry": entries, "uses": row[row > 0]})

        for batch in split_batches(batches, "text", 16 * _TEXT_BYTES_PER_BATCH):
            batch = batch.filter(_has_letter(batch["text"]))
            for lang in batch["lang"].unique():
                if (lang_id := lang_ids[lang.as_py()]) not in buffer:
                    if len(buffer) == max_buffered_rows:
                        yield flush(next(iter(buffer)))
                    # The last column holds the document count.
                    buffer[lang_id] = np.zeros(num_buckets + 1, np.int64)
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for bucket_ids in _hash_ngrams(
                    *_to_code_points(texts), max_order, bucket_bits
                ):
                    buffer[lang_id][:-1] += np.bincount(
                        bucket_ids, minlength=num_buckets + 1
                    )[:-1]
                buffer[lang_id][-1] += len(texts)
        yield from map(flush, list(buffer))

    partial_counts = labelled.mapInArrow(count_ngrams, "entry long, uses long")
    totals = partial_counts.groupBy("entry").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((len(languages), num_buckets + 1), np.float32)
    counts.flat[totals["entry"].to_numpy()] = totals["uses"].to_numpy()
    has_docs = counts[:, -1] > 0
    doc_counts = counts[has_docs, -1].astype(float)
    ngram_counts = counts[has_docs, :-1]
    smoothed = ngram_counts + smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(
        [lang for lang, is_trained in zip(languages, has_docs) if is_trained],
        np.log(doc_counts / doc_counts.sum()),
        # Zero out unseen n-grams, which would favour the language with the least training text.
        log_probs * ngram_counts.any(axis=0),
        max_order,
        bucket_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``purity`` columns, computed from each row's full ``text``.

    Purity is the fraction of the text that matches the predicted language or a close variant. An
    even mix of two languages has a purity of about 0.5, regardless of length. The score is the
    posterior probability times the purity, so it is also low when variants are indistinguishable.

    Ties go to the first language in code point order. Texts that are null or have no letters get
    ``und`` and zeros, as do all texts if the model has no languages. Rows are scored independently,
    including duplicates and rows without an id. Existing columns with the output names are
    replaced, and all others are preserved.
    """
    # The extra column of zeros is the sentinel bucket for positions where no n-gram ends.
    matrix = np.pad(model.log_probabilities, [(0, 0), (0, 1)])
    min_margins = MIN_LEAD * model.usual_leads() - LEAD_TOLERANCE
    broadcast_model = docs.sparkSession.sparkContext.broadcast((matrix, min_margins))
    labels = [*model.languages, UNDETERMINED]
    log_priors = model.log_priors
    max_order = model.max_order
    bucket_bits = model.bucket_bits

    def classify_chunk(texts):
        matrix, min_margins = broadcast_model.value
        segment_scores, lengths, offsets = _score_segments(
            texts, matrix, max_order, bucket_bits
        )
        log_joint = (
            np.add.reduceat(segment_scores, offsets[:-1], dtype=float) + log_priors
        )
        lang_ids = log_joint.argmax(axis=1)
        posteriors = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        segment_lang_ids = np.repeat(lang_ids, np.diff(offsets))
        margins = (
            np.take_along_axis(segment_scores, segment_lang_ids[:, None], axis=1)
            - segment_scores
        )
        is_match = (margins >= min_margins[segment_lang_ids] * lengths[:, None]).all(
            axis=1
        )
        purities = np.diff(lengths_to_offsets(is_match)[offsets]) / np.diff(offsets)
        return lang_ids, posteriors * purities, purities

    def predict(texts):
        lang_ids, (scores, purities) = np.full(len(texts), len(log_priors)), np.zeros(
            (2, len(texts))
        )
        valid_rows = np.flatnonzero(
            np.asarray(_has_letter(texts)) & (len(log_priors) > 0)
        )
        for start, end in chunk_by_size(
            pc.binary_length(texts).to_numpy()[valid_rows], _TEXT_BYTES_PER_BATCH
        ):
            rows = valid_rows[start:end]
            lang_ids[rows], scores[rows], purities[rows] = classify_chunk(
                texts.take(rows)
            )
        columns = [
            pa.array(labels).take(lang_ids),
            pa.array(scores),
            pa.array(purities),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "purity"])

    schema = "lang_pred string, score double, purity double"
    prediction = F.arrow_udf(predict, schema)(or_empty("text"))
    # Wrap the UDF in a generator so that a downstream filter cannot make Spark evaluate it twice.
    return docs.drop("lang_pred", "score", "purity").select(
        "*", F.inline(F.array(prediction))
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, pad both ends with a space, and return the code points and offsets."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    # Replace control characters, including line breaks, with spaces.
    return np.maximum(code_points, ord(" ")), lengths_to_offsets(
        np.array([len(text) for text in padded])
    )


def _hash_ngrams(
    code_points: np.ndarray, offsets: np.ndarray, max_order: int, bucket_bits: int
) -> Iterator[np.ndarray]:
    """For each n-gram order, yield the hash bucket of the n-gram ending at each position.

    Positions where no complete n-gram ends get the sentinel bucket ``2**bucket_bits``.
    """
    hashes = np.zeros_like(code_points)
    for order in range(max_order):
        hashes = ((np.roll(hashes, 1) >> 3) ^ code_points) * np.uint32(_HASH_MULTIPLIER)
        bucket_ids = (hashes >> (32 - bucket_bits)).astype(np.int64)
        incomplete_positions = np.minimum(
            offsets[:-1, None] + np.arange(order), offsets[1:, None] - 1
        )
        bucket_ids[incomplete_positions] = 1 << bucket_bits
        yield bucket_ids


def _score_segments(
    texts: pa.Array, matrix: np.ndarray, max_order: int, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text evenly into segments and score them.

    Returns log-likelihoods per segment and language, segment lengths, and per-text segment offsets.
    """
    code_points, offsets = _to_code_points(texts)
    segment_counts = np.maximum(np.diff(offsets) // SEGMENT_CHARS, 1)
    text_starts, text_lengths, num_segments = np.repeat(
        [offsets[:-1], np.diff(offsets), segment_counts], segment_counts, axis=1
    )
    starts = (
        text_starts + concat_ranges(0, segment_counts) * text_lengths // num_segments
    )
    scores = np.zeros((len(matrix), len(starts)), np.float32)
    for bucket_ids in _hash_ngrams(code_points, offsets, max_order, bucket_bits):
        for lang_scores, log_probs in zip(scores, matrix):
            lang_scores += np.add.reduceat(
                log_probs.take(bucket_ids, mode="clip"), starts
            )
    # Each character contributes an n-gram of every order, so normalize to count it only once.
    return (
        scores.T / max_order,
        np.diff(starts, append=len(code_points)),
        lengths_to_offsets(segment_counts),
    )
