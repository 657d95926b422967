"""Near-duplicate text detection using MinHash LSH on trigrams, followed by exact verification.

Each bucket entry carries a 64-bit *sketch* of its text, in which every trigram flips one bit. The
Hamming distance between two sketches is a lower bound on the number of differing trigrams. That
prunes most pairs inside the task that holds the bucket, so few dissimilar pairs are ever shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.text import jaccard, trigrams
from filmlake.operators.batches import coalesce_batches
from filmlake.operators.joins import lookup_join, salted_join
from filmlake.sources.scratch import materialize, materialize_and_measure

# With 32 bands of 8 hashes, a pair of similarity 0.8 is missed with probability 0.003, and a pair
# of similarity 0.3 is compared with probability 0.002.
JACCARD_THRESHOLD = Fraction(4, 5)
BANDS, HASHES_PER_BAND = 32, 8

# Approximate number of texts a task hashes or screens, and the number of batches it does so in.
_TEXTS_PER_TASK, _PARTS_PER_TASK = 100_000, 4
# Sample one in this many texts up front to detect hot buckets that are too large for one task.
_PROBE_EVERY = 128


def find_similar_texts(
    texts: DataFrame, crowded_above: int = 64, seed: int = 0
) -> DataFrame:
    """Return ``a, b, similarity`` with ``a < b`` for distinct texts of Jaccard similarity >= 0.8.

    There are no false positives; about 0.3% of the pairs at the threshold are missed. A bucket is
    crowded if it is too large for one task, or if sketch filtering leaves an average of more than
    ``crowded_above`` candidates per text. Crowded buckets are split further without losing pairs.
    """
    distinct_texts = texts.select("text").filter(F.length("text") >= 3).distinct()
    indexed_texts, text_metrics = materialize_and_measure(
        distinct_texts.select(F.monotonically_increasing_id().alias("no"), "text"),
        texts=F.count("*"),
    )
    screened, screen_metrics = materialize_and_measure(
        _screen_lsh_buckets(indexed_texts, text_metrics["texts"], crowded_above, seed),
        crowded=F.count("band"),
    )
    candidates = screened.filter(F.isnull("band")).select("no", "partner")
    if screen_metrics["crowded"]:
        crowded = screened.filter(F.isnotnull("band")).select("no", "band")
        candidates = candidates.union(
            _find_candidates_by_rare_trigram(crowded, indexed_texts)
        )

    ordered_ids = [
        F.least("no", "partner").alias("one"),
        F.greatest("no", "partner").alias("other"),
    ]
    pairs = candidates.select(*ordered_ids).distinct()
    text_cols = ["one_text", "other_text"]
    for side in ("one", "other"):
        pairs = lookup_join(pairs, indexed_texts.toDF(side, f"{side}_text"), side)
    return pairs.select(
        F.least(*text_cols).alias("a"),
        F.greatest(*text_cols).alias("b"),
        jaccard(*map(trigrams, text_cols)).alias("similarity"),
    ).filter(F.col("similarity") >= float(JACCARD_THRESHOLD))


def _screen_lsh_buckets(
    indexed_texts: DataFrame, texts: int, crowded_above: int, seed: int
) -> DataFrame:
    """Return text ids (``no``) with a candidate ``partner`` or the ``band`` of a crowded bucket."""
    num_cores = indexed_texts.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, ceil(texts / _TEXTS_PER_TASK))
    num_shards = num_tasks * _PARTS_PER_TASK
    batch_size = _TEXTS_PER_TASK // _PARTS_PER_TASK
    gram_hashes = F.transform(trigrams("text"), lambda gram: F.xxhash64(gram)).alias(
        "grams"
    )

    def compute_band_keys(batches):
        for table in coalesce_batches(batches, batch_size):
            yield pa.record_batch(
                {"band": _build_band_entries(table, num_shards, seed)[:, 0]}
            )

    sample = indexed_texts.filter(F.pmod(F.xxhash64("text"), _PROBE_EVERY) == 0).select(
        "no", gram_hashes
    )
    band_counts = (
        sample.mapInArrow(compute_band_keys, "band long").groupBy("band").count()
    )
    hot_bands = np.array(
        [
            band
            for band, _ in band_counts.filter(
                band_counts["count"] > crowded_above
            ).collect()
        ],
        "i8",
    )

    def shard_entries(batches):
        for table in coalesce_batches(batches, batch_size):
            entries = _build_band_entries(table, num_shards, seed)
            is_hot = np.isin(entries[:, 0], hot_bands)
            yield _serialize_entries(entries[~is_hot], part=0)
            # Entries of a hot bucket are only passed through, so they need not be co-located.
            yield _serialize_entries(entries[is_hot], part=table["no"][0].as_py() + 1)

    def screen_shard(key, serialized):
        byte_planes = [
            np.frombuffer(blob, "u1").reshape(32, -1)
            for blob in serialized["rows"].to_pylist()
        ]
        entries = np.ascontiguousarray(np.hstack(byte_planes).T).view("i8")
        pairs, crowded = np.empty((2, 0), "i8"), entries
        if not key[1].as_py():
            pairs, crowded = _find_sketch_candidates(entries, crowded_above)
        is_pair = np.arange(pairs.shape[1] + len(crowded)) < pairs.shape[1]
        text_ids, partner_or_band = np.hstack([pairs, crowded[:, [1, 0]].T])
        partner, band = (
            pa.array(partner_or_band.copy(), mask=mask) for mask in (~is_pair, is_pair)
        )
        return pa.table({"no": text_ids.copy(), "partner": partner, "band": band})

    return (
        indexed_texts.repartition(num_tasks, "no")
        .select("no", gram_hashes)
        .mapInArrow(shard_entries, "shard long, part long, rows binary")
        .repartition(num_tasks, "shard", "part")
        .groupBy("shard", "part")
        .applyInArrow(screen_shard, "no long, partner long, band long")
    )


def _build_band_entries(texts: pa.Table, num_shards: int, seed: int) -> np.ndarray:
    """Return one row of ``band, no, size, sketch`` per text and band.

    A band key is the sum of the band's MinHash values, with its upper 32 bits reduced to a shard
    id.
    """
    odd_factors = (
        np.random.default_rng(seed).integers(0, 2**64, (BANDS, HASHES_PER_BAND), "u8")
        | 1
    )
    grams = texts["grams"].combine_chunks()
    hashes = grams.flatten().to_numpy().view("u8")
    offsets = grams.offsets.to_numpy()
    starts = offsets[:-1] - offsets[0]
    minhash_sums = np.zeros((BANDS, len(starts)), "u8")
    for (band, _), factor in np.ndenumerate(odd_factors):
        minhash_sums[band] += np.minimum.reduceat(hashes * factor, starts)
    band_keys = (((minhash_sums >> 32) % num_shards) << 32) | (
        minhash_sums & 0xFFFFFFFF
    )
    sketches = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> 58), starts).view(
        "i8"
    )
    text_fields = np.column_stack([texts["no"].to_numpy(), np.diff(offsets), sketches])
    return np.column_stack(
        [band_keys.T.ravel().view("i8"), text_fields.repeat(BANDS, axis=0)]
    )


def _serialize_entries(entries: np.ndarray, part: int) -> pa.RecordBatch:
    """Serialize entries to one row per shard, transposing their bytes to improve compression."""
    entries = entries[np.argsort(entries[:, 0] >> 32, kind="stable")]
    shards, starts = np.unique(entries[:, 0] >> 32, return_index=True)
    blobs = [chunk.view("u1").T.tobytes() for chunk in np.split(entries, starts)[1:]]
    columns = [shards, np.full_like(shards, part), pa.array(blobs, pa.binary())]
    return pa.record_batch(columns, names=["shard", "part", "rows"])


def _find_sketch_candidates(
    entries: np.ndarray, crowded_above: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that pass the sketch filter, and the entries of crowded buckets.

    ``entries`` must hold complete buckets. No pairs are returned for a crowded bucket.
    """
    entries = entries[np.argsort(entries[:, 0])]
    bucket_ids = np.cumsum(np.diff(entries[:, 0], prepend=-1) != 0) - 1
    bucket_sizes = np.bincount(bucket_ids)
    colliding = np.flatnonzero(bucket_sizes[bucket_ids] > 1)
    # Sort the largest buckets first, so those with entries ``gap`` positions apart form a prefix.
    order = colliding[np.argsort(-bucket_sizes[bucket_ids[colliding]], kind="stable")]
    entries = entries[order]
    bucket_ids = bucket_ids[order]
    _, text_ids, sizes, sketches = entries.T.copy()
    sketches, (numerator, denominator) = (
        sketches.view("u8"),
        JACCARD_THRESHOLD.as_integer_ratio(),
    )
    max_hamming = np.minimum(sizes * (denominator - numerator) // numerator, 64).astype(
        "u1"
    )

    pair_budget = bucket_sizes * crowded_above // 2
    pair_chunks = [np.empty((2, 0), "i8")]
    prefix_ends = np.searchsorted(
        -bucket_sizes[bucket_ids], -np.arange(1, bucket_sizes.max())
    )
    for gap, end in enumerate(prefix_ends, 1):
        hamming = np.bitwise_count(sketches[: end - gap] ^ sketches[gap:end])
        idx = np.flatnonzero(hamming <= max_hamming[gap:end])
        idx = idx[
            (bucket_ids[idx] == bucket_ids[idx + gap])
            & (text_ids[idx] != text_ids[idx + gap])
            & (pair_budget[bucket_ids[idx]] >= 0)
        ]
        min_diff = np.maximum(hamming[idx], np.abs(sizes[idx] - sizes[idx + gap]))
        idx = idx[
            min_diff * (denominator + numerator)
            <= (sizes[idx] + sizes[idx + gap]) * (denominator - numerator)
        ]
        np.subtract.at(pair_budget, bucket_ids[idx], 1)
        pair_chunks.append(np.stack([idx, idx + gap]))
    pairs = np.hstack(pair_chunks)
    is_crowded = pair_budget[bucket_ids] < 0
    return text_ids[pairs[:, ~is_crowded[pairs[0]]]], entries[is_crowded]


def _join_candidate_pairs(
    shorter: DataFrame, longer: DataFrame, on: list[str]
) -> DataFrame:
    """Return ``shorter, longer`` pairs that share a bucket and pass the Jaccard length filter."""

    def prepare_side(df: DataFrame, name: str) -> DataFrame:
        renames = {"no": name, "size": f"{name}_size"}
        return df.select(*on, "crowd", *renames).withColumnsRenamed(renames)

    return (
        salted_join(
            prepare_side(longer, "longer"),
            prepare_side(shorter, "shorter"),
            on,
            "crowd",
            "longer",
        )
        .filter(F.struct("shorter_size", "shorter") < F.struct("longer_size", "longer"))
        .filter(
            F.col("shorter_size")
            >= _ceil_fraction(JACCARD_THRESHOLD, F.col("longer_size"))
        )
        .select("shorter", "longer")
    )


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    return F.ceil(size * share.numerator / share.denominator)


def _find_candidates_by_rare_trigram(
    crowded: DataFrame, indexed_texts: DataFrame
) -> DataFrame:
    """Find candidate pairs in crowded buckets by prefix filtering on the rarest trigrams.

    Texts with a long common substring crowd a bucket, but similar ones also share a rare trigram:
    a pair at the threshold shares so many trigrams that the rarest shared one ranks early in both.
    """
    texts = indexed_texts.join(crowded.select("no").distinct(), "no", "left_semi")
    texts = texts.withColumn("grams", trigrams("text")).withColumn(
        "size", F.size("grams")
    )
    grams = texts.select("no", "size", F.explode("grams").alias("gram"))
    rank = F.row_number().over(Window.partitionBy("no").orderBy("count", "gram"))
    remaining = F.col("size") - F.col("rank") + 1
    prefix_grams = (
        lookup_join(grams, grams.groupBy("gram").count(), "gram")
        .withColumn("rank", rank)
        .filter(remaining >= _ceil_fraction(JACCARD_THRESHOLD, F.col("size")))
        .drop("count")
    )
    entries = materialize(crowded.join(prefix_grams, "no"))
    bucket_sizes = entries.groupBy("band", "gram").agg(F.count("*").alias("crowd"))
    longer = lookup_join(
        entries, bucket_sizes.filter(F.col("crowd") > 1), ["band", "gram"]
    )
    shorter = longer.filter(
        remaining
        >= _ceil_fraction(
            2 * JACCARD_THRESHOLD / (1 + JACCARD_THRESHOLD), F.col("size")
        )
    )
    return _join_candidate_pairs(shorter, longer, ["band", "gram"])
