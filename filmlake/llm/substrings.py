"""Exact substring deduplication with a compressed FM-index per shard.

A window is a fixed-length sequence of words. It is a duplicate if the same sequence also starts
earlier in the corpus: in a document with a smaller id, or earlier in the same document.

Querying every shard with every document would be quadratic, so the data is sharded by content. A
window's anchor is its minimizer (the smallest hash of its shorter n-grams), so identical windows
have the same anchor. Consecutive windows with the same anchor form a passage, and passages are
partitioned by anchor; an anchor that occurs only once cannot be part of a duplicate. Each shard
indexes its passages, queries the index with them in corpus order, and emits the intervals whose
matching statistics reach the window length. Hashes are only used for partitioning: the index
compares the actual words.

Skewed anchors are salted across several shards. The few windows that are first occurrences within
such a shard are then compared in a further pass, anchored by their own hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.arrays import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    split_batches,
    to_list_array,
)
from filmlake.llm.corpus import store, materialize_with_metrics, select_texts
from filmlake.llm.fm_index import FmIndex
from filmlake.llm.words import WordSpans
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all

WINDOW_WORDS = 20


def remove_repeats(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    shard_words: int = 400_000,
    crowd: int = 2000,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_words, n_removed, text, removed``.

    A word and its trailing whitespace are removed if a duplicate window covers it. Duplicates are
    detected on the original input. ``removed`` lists the removed word ranges as ``start, end``,
    with ``end`` exclusive.

    Null text is treated as empty, text shorter than a window is unchanged, and very long text is
    distributed across shards. Rows with a null ``doc_id`` are dropped, the rest are deduplicated by
    ``doc_id``, and extra columns are ignored. Empty input gives empty output. ``shard_words`` is
    the target number of words per shard, and ``crowd`` is the skew threshold: the approximate
    maximum number of passages per anchor in one shard. Neither affects the result.
    """
    if window < 1 or crowd < 2:
        raise ValueError("window must be at least 1 and crowd at least 2")
    texts_df = select_texts(docs_df)
    intervals_df = _find_repeated_intervals(texts_df, window, shard_words, crowd)
    range_type = "struct<start: long, end: long>"
    schema = f"doc_id long, n_words long, n_removed long, text string, removed array<{range_type}>"
    return texts_df.join(_group_by_document(intervals_df), "doc_id", "left").mapInArrow(
        _remove_marked_words, schema
    )


def _find_repeated_intervals(
    texts_df: DataFrame, window: int, shard_words: int, crowd: int
) -> DataFrame:
    """Return ``doc_id, start, words`` intervals that occur earlier and cover every duplicate."""
    marks_df, total_words = _route_passages(
        store(_build_anchored_passages(texts_df, window)), crowd
    )
    schema = (
        "doc_id long, route long, spread boolean, start long, words long, text string"
    )
    passages_df = texts_df.join(_group_by_document(marks_df), "doc_id").mapInArrow(
        _extract_passages, schema
    )
    interval_dfs = []
    while True:
        results_df, metrics = materialize_with_metrics(
            _search_shards(passages_df, total_words // shard_words + 1, window),
            undecided=F.count("text"),
        )
        interval_dfs.append(results_df.filter(F.isnull("text")).drop("text"))
        if not metrics["undecided"]:
            return union_all(interval_dfs)
        anchored_df = results_df.withColumns(
            {"anchor": F.xxhash64("text"), "holds": F.lit(1)}
        )
        passages_df, total_words = _route_passages(
            anchored_df.filter(F.isnotnull("text")), crowd
        )


def _build_anchored_passages(texts_df: DataFrame, window: int) -> DataFrame:
    """Split texts into passages that contain every window exactly once.

    The ``holds`` column counts the occurrences of the anchor within its passage.
    """
    # Trade-off: longer n-grams match less often by chance, while shorter ones give fewer passages.
    ngram_size = -(-2 * window // 5)
    ngrams_per_window = window - ngram_size + 1

    def compute_anchors(batches):
        for batch in split_batches(batches, "text"):
            words = WordSpans(batch["text"])
            hashes, offsets = words.grams(ngram_size)
            min_hashes = hashes.copy()
            for shift in range(1, ngrams_per_window):
                np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
            window_counts = np.maximum(words.counts - window + 1, 0)
            positions = concat_ranges(offsets[:-1], window_counts)
            starts = concat_ranges(0, window_counts)
            anchors = min_hashes[positions]
            run_starts = np.flatnonzero(
                (starts == 0) | (anchors != np.roll(anchors, 1))
            )
            # Only periodic text has the same anchor for more than ``ngrams_per_window`` windows.
            first_windows = np.flatnonzero(
                concat_ranges(0, np.diff(run_starts, append=len(anchors)))
                % ngrams_per_window
                == 0
            )
            sizes = np.diff(first_windows, append=len(anchors)) + ngrams_per_window - 1
            is_anchor = hashes[
                concat_ranges(positions[first_windows], sizes)
            ] == np.repeat(anchors[first_windows], sizes)
            yield pa.record_batch(
                {
                    "anchor": anchors[first_windows].view(np.int64),
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), window_counts)[
                        first_windows
                    ],
                    "start": starts[first_windows],
                    "words": sizes + ngram_size - 1,
                    "holds": np.add.reduceat(is_anchor, lengths_to_offsets(sizes)[:-1]),
                }
            )

    return texts_df.mapInArrow(
        compute_anchors, "anchor long, doc_id long, start long, words long, holds long"
    )


def _route_passages(passages_df: DataFrame, crowd: int) -> tuple[DataFrame, int]:
    """Return passages with a repeated anchor, keyed by a salted ``route``, and their word total."""
    anchor_counts_df = (
        passages_df.groupBy("anchor")
        .agg(F.sum("holds").alias("uses"))
        .filter("uses > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.ceil(F.col("uses") / crowd))
    routed_df = lookup_join(passages_df, anchor_counts_df, "anchor").select(
        "doc_id",
        F.xxhash64("anchor", salt).alias("route"),
        (F.col("uses") > crowd).alias("spread"),
        *passages_df.drop("anchor", "doc_id", "holds").columns,
    )
    materialized_df, metrics = materialize_with_metrics(
        routed_df, words=F.zeroifnull(F.sum("words"))
    )
    return materialized_df, metrics["words"]


def _group_by_document(df: DataFrame) -> DataFrame:
    """Collect each document's rows into a ``marks`` array, bounded by the document's length."""
    mark = F.struct(*df.drop("doc_id").columns)
    return df.groupBy("doc_id").agg(F.collect_list(mark).alias("marks"))


def _flatten_marks(
    batch: pa.RecordBatch, words: WordSpans
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Explode ``marks`` into rows with their ``doc_id``, and return their batch word offsets."""
    counts = batch["marks"].value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    marks = pa.RecordBatch.from_struct_array(batch["marks"].flatten())
    mark_starts = words.offsets[row_indices] + marks["start"].to_numpy()
    return marks.add_column(0, "doc_id", batch["doc_id"].take(row_indices)), mark_starts


def _extract_passages(batches):
    """Extract the passage text for each mark, joining its words with single spaces."""
    for batch in split_batches(batches, "text"):
        words = WordSpans(batch["text"])
        marks, mark_starts = _flatten_marks(batch, words)
        sizes = marks["words"].to_numpy()
        passage_words = to_list_array(
            words.strings().take(concat_ranges(mark_starts, sizes)),
            lengths_to_offsets(sizes),
        )
        yield marks.append_column("text", pc.binary_join(passage_words, " "))


def _search_shards(passages_df: DataFrame, num_shards: int, window: int) -> DataFrame:
    """Return duplicate intervals (null ``text``) and undecided windows (non-null ``text``)."""

    def search_shard(table):
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        offsets = lengths_to_offsets(table["words"].to_numpy())
        vocabulary, word_ids, index = _index_passages(
            table["text"].combine_chunks(), offsets
        )
        passage_ids, ends, lengths = _compute_matching_statistics(
            index, word_ids, offsets, window
        )

        is_duplicate = lengths >= window
        # Skip matches that the next match extends, to avoid reporting them twice.
        is_extended = (np.diff(ends, append=0) == 1) & (np.diff(lengths, append=0) == 1)
        is_undecided = ~is_duplicate & table["spread"].to_numpy()[passage_ids]
        selected = np.flatnonzero(is_duplicate & ~is_extended | is_undecided)
        passage_ids = passage_ids[selected]
        is_undecided = is_undecided[selected]
        word_counts = np.maximum(lengths[selected], window)
        starts = ends[selected] - word_counts
        window_text = vocabulary.take(
            word_ids[concat_ranges(starts, word_counts * is_undecided)]
        )
        window_text = pc.binary_join(
            to_list_array(window_text, lengths_to_offsets(word_counts * is_undecided)),
            " ",
        )
        return pa.table(
            {
                "doc_id": table["doc_id"].take(passage_ids),
                "start": table["start"].to_numpy()[passage_ids]
                + starts
                - offsets[passage_ids],
                "words": word_counts,
                "text": pc.if_else(is_undecided, window_text, None),
            }
        )

    # Shards are equally sized, so round-robin assignment balances tasks better than hashing.
    num_partitions = min(
        num_shards,
        int(passages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    sharded_df = passages_df.withColumn(
        "route", F.pmod("route", F.lit(num_shards)).cast("int")
    )
    shard_groups = sharded_df.repartitionById(num_partitions, "route").groupBy("route")
    return shard_groups.applyInArrow(
        search_shard, "doc_id long, start long, words long, text string"
    )


def _index_passages(
    texts: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, FmIndex]:
    """Return the vocabulary, all passages as word ids, and an index of their first occurrences."""
    encoded_passages = texts.dictionary_encode()
    passage_codes = encoded_passages.indices.to_numpy()
    words = WordSpans(encoded_passages.dictionary)
    encoded_words = words.strings().dictionary_encode()
    word_ids = encoded_words.indices.to_numpy().astype(np.int64)
    first_occurrences = np.unique(passage_codes, return_index=True)[1]
    index = FmIndex(
        word_ids, words.offsets, concat_ranges(offsets[first_occurrences], words.counts)
    )
    return (
        encoded_words.dictionary,
        word_ids[concat_ranges(words.offsets[passage_codes], np.diff(offsets))],
        index,
    )


def _compute_matching_statistics(
    index: FmIndex, word_ids: np.ndarray, offsets: np.ndarray, window: int
) -> tuple:
    """Return each window's passage index, end offset in ``word_ids`` and matching statistic."""
    sizes = np.diff(offsets)
    passage_ids = np.repeat(np.arange(len(sizes)), sizes - window + 1)
    ends = concat_ranges(offsets[:-1] + window, sizes - window + 1)
    lengths = ends - offsets[passage_ids]
    is_last = ends == offsets[1:][passage_ids]
    # If an entire passage occurs earlier, all of its matches extend back to its start.
    lengths[is_last] = suffix_lengths = index.matching_statistics(
        word_ids, offsets[1:], sizes
    )
    pending = np.flatnonzero((suffix_lengths < sizes)[passage_ids] & ~is_last)
    lengths[pending] = index.matching_statistics(
        word_ids, ends[pending], lengths[pending]
    )
    return passage_ids, ends, lengths


def _remove_marked_words(batches):
    for batch in split_batches(batches, "text"):
        words = WordSpans(batch["text"])
        marks, mark_starts = _flatten_marks(batch, words)
        is_removed = np.zeros(words.offsets[-1], bool)
        is_removed[concat_ranges(mark_starts, marks["words"].to_numpy())] = True
        starts, ends = find_true_runs(is_removed, words.offsets)
        offsets = np.searchsorted(starts, words.offsets)
        row_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))

        # Each removed byte range extends to the next word, or to the end of its text.
        byte_starts = words.starts[starts]
        word_starts = np.append(words.starts, len(words.data))
        byte_lengths = (
            np.minimum(word_starts[ends], words.text_offsets[row_indices + 1])
            - byte_starts
        )
        remaining_bytes = np.delete(
            words.data, concat_ranges(byte_starts, byte_lengths)
        )
        removed_ranges = [
            starts - words.offsets[row_indices],
            ends - words.offsets[row_indices],
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[offsets]),
                "text": from_bytes(
                    remaining_bytes,
                    words.text_offsets - lengths_to_offsets(byte_lengths)[offsets],
                    pa.string(),
                ),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(removed_ranges, ["start", "end"]),
                    offsets,
                ),
            }
        )
