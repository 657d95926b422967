"""Near-duplicate detection with min-max hashing, verifying every edge on the full shingle sets.

1. Each permutation yields both the minimum and the maximum of a set, halving the hash evaluations
   per signature. Documents with identical sets are deduplicated, and signatures are banded into
   LSH buckets.
2. Each bucket member is compared only with the bucket's leader. This takes linear work and connects
   nearly all of even the largest near-duplicate group.
3. A bucket whose followers still span several connected components may contain a missed edge.
   Members with too little overlap with other components cannot have one and are pruned, which
   removes documents that merely quote a common passage.
4. Prefix filtering (``prefix_tree``) reduces the rest to candidate pairs, each verified once. Dense
   groups that it cannot split are compared in tiles of bounded size, which return spanning edges.

The result has the same connectivity as an all-pairs comparison of every bucket; nothing is capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from filmlake.llm.arrays import split_batches, to_list_array
from filmlake.llm.corpus import store, materialize_and_count, select_texts
from filmlake.llm.prefix_tree import narrow_groups, shingle_token
from filmlake.llm.selection import filter_documents_by_id
from filmlake.llm.shingles import (
    band_buckets,
    compute_min_max_signatures,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from filmlake.operators.graphs import connected_components, find_local_components
from filmlake.operators.joins import lookup_join

TILE_DOCUMENTS, TILE_SHINGLES = 1000, 250_000
# A group too small to fill this many tiles uses smaller tiles, so it still spans several tasks.
_MAX_LIGHT_TILES = 8
# A document is inside or outside its bucket leader's component, and is either ``common`` or not
# (see ``_find_cross_component_candidates``). An edge needs an outside document and a common one.
# For each kind, this lists the kinds it must be compared with:
# 0 = outside and not common, 1 = outside and common, 2 = inside and not common, 3 = inside and common.
_COMPARISON_TARGETS = [[1, 3], [0, 1, 2, 3], [1], [0, 1]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    band_values: int = 5
    #: Upper bound on the probability that a pair exactly at the threshold shares no bucket.
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    @property
    def bands(self) -> int:
        """Number of LSH bands; always even, so that half hold minima and half hold maxima."""
        log_miss_per_band = math.log1p(-(self.threshold**self.band_values))
        return 2 * math.ceil(math.log(self.miss_probability) / log_miss_per_band / 2)

    def reached(self, intersection, union):
        """Test ``intersection / union >= threshold`` in integer arithmetic, on columns or arrays."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        return intersection * denominator >= union * numerator


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if the Jaccard similarity of their distinct word shingles, after ASCII
    lowercasing, meets the threshold. Shingles are compared by 64-bit hash. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and only that document is marked ``kept``.

    Texts are never truncated. A text shorter than a shingle counts as one shingle, and a null text
    or one without words matches nothing. Rows with a null ``doc_id`` are dropped, rows are
    deduplicated by ``doc_id``, other columns are ignored, and empty input returns no rows.
    """
    texts = select_texts(docs)
    signatures = store(_compute_signatures(texts, config))
    agg_exprs = [
        F.min(name).alias(name) for name in ("doc_id", "n_shingles", "buckets")
    ]
    distinct_docs = store(
        signatures.filter(F.isnotnull("digest")).groupBy("digest").agg(*agg_exprs)
    )

    followers = store(_get_bucket_followers(distinct_docs))
    candidate_ids = followers.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    sets = store(
        _build_shingle_sets(filter_documents_by_id(texts, candidate_ids), config)
    )
    labels = store(
        connected_components(_link_to_bucket_leaders(followers, sets, config))
    )

    unresolved, unresolved_count = materialize_and_count(
        _find_unresolved_followers(followers, labels)
    )
    groups = _add_component_id(
        distinct_docs.select("digest", "doc_id"), labels, "doc_id"
    )
    if unresolved_count:
        candidates = store(_find_cross_component_candidates(unresolved, sets, config))
        pairs, dense_groups = narrow_groups(candidates, config.reached)
        dense_docs = dense_groups.toDF("circle", "doc_id").join(
            candidates.drop("groups", "tokens"), "doc_id"
        )
        edges = _verify_pairs(pairs, sets, config).union(
            _find_links_in_tiles(store(dense_docs), config)
        )
        merged_labels = connected_components(edges)
        groups = _add_component_id(
            groups.withColumnRenamed("component", "part"), merged_labels, "part"
        )

    groups = store(groups)
    component_ids = groups.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    digest_components = lookup_join(groups, component_ids, "component").select(
        "digest", "component_id"
    )
    component = F.coalesce("component_id", "doc_id")
    return lookup_join(signatures, digest_components, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, digest and LSH buckets; the last two are null if it is empty."""
    bands = config.bands

    def compute_batch_signatures(batches):
        for batch in split_batches(batches, "text"):
            hashes, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
            sizes = np.diff(offsets)
            starts = offsets[:-1][sizes > 0]
            signatures = compute_min_max_signatures(
                hashes, starts, bands * config.band_values // 2
            )
            bucket_keys = band_buckets(signatures, bands).ravel()
            digests = [
                xxh3_128_digest(doc_hashes)
                for doc_hashes in np.split(hashes, starts)[1:]
            ]
            row_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()).take(row_indices),
                    "buckets": to_list_array(
                        bucket_keys, np.arange(len(starts) + 1) * bands
                    ).take(row_indices),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_batch_shingles(batches):
        for batch in split_batches(batches, "text"):
            hashes, offsets = compute_shingle_sets(batch["text"], config.shingle_words)
            shingles = to_list_array(hashes.view(np.int64), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(compute_batch_shingles, "doc_id long, shingles array<long>")


def _get_bucket_followers(signed: DataFrame) -> DataFrame:
    """Return the members of each bucket except its ``leader``, the one with the smallest id."""
    members = signed.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"),
        F.min_by("n_shingles", "doc_id").alias("leader_shingles"),
        (F.count("*") > 1).alias("shared"),
    )
    joined = lookup_join(
        members, leaders.filter("shared").drop("shared").hint("merge"), "bucket"
    )
    return joined.filter(F.col("doc_id") != F.col("leader"))


def _link_to_bucket_leaders(
    followers: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    size_cols = ["n_shingles", "leader_shingles"]
    candidates = followers.filter(
        config.reached(F.least(*size_cols), F.greatest(*size_cols))
    )
    pairs = candidates.select("doc_id", F.col("leader").alias("other")).distinct()
    return _verify_pairs(
        pairs.selectExpr("*", "doc_id AS src", "other AS dst"), sets, config
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``src, dst`` for the ``doc_id, other`` pairs whose full sets meet the threshold."""
    intersection_size = F.array(
        F.size(F.array_intersect("shingles", "others")).cast("long")
    )
    union_size = F.size("shingles") - F.col("common") + F.size("others")
    return (
        lookup_join(pairs.join(sets, "doc_id"), sets.toDF("other", "others"), "other")
        # Exploding a one-element array stops Spark from recomputing the intersection at each use.
        .withColumn("common", F.explode(intersection_size))
        .filter(config.reached(F.col("common"), union_size))
        .select("src", "dst")
    )


def _add_component_id(
    df: DataFrame, labels: DataFrame, node_col: str, name: str = "component"
) -> DataFrame:
    """Add the component id of ``node_col``, defaulting to the node's own id if it has no edges."""
    joined = lookup_join(df, labels.toDF(node_col, name), node_col, "left")
    return joined.withColumn(name, F.coalesce(name, node_col))


def _spans_multiple_components() -> Column:
    """Return an aggregate expression that is true if the rows span more than one component."""
    return (F.min("component") != F.max("component")).alias("mixed")


def _find_unresolved_followers(followers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return followers in buckets that may have missed edges, with leader components as ``groups``.

    Merging buckets by their leader's component means that a large near-duplicate group is compared
    once rather than once per band.
    """
    labeled = store(_add_component_id(followers, labels, "doc_id"))
    mixed_buckets = (
        labeled.groupBy("bucket", "leader")
        .agg(_spans_multiple_components())
        .filter("mixed")
    )
    leader_components = _add_component_id(
        mixed_buckets, labels, "leader", "circle"
    ).select("bucket", "circle")
    members = lookup_join(labeled, leader_components, "bucket")
    return members.groupBy("doc_id", "component", "n_shingles").agg(
        F.collect_set("circle").alias("groups")
    )


def _find_cross_component_candidates(
    unresolved: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return unresolved documents that can still match, with their cross-component shingles.

    Only these ``shared`` shingles can be in a cross-component intersection; a document's unshared
    shingles only enlarge the union. A document is ``common`` if it could match one with as many
    unshared shingles as its own. In any matching pair, the one with fewer is therefore common.
    """
    shingles = sets.join(unresolved, "doc_id").select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        _spans_multiple_components(), shingle_token().alias("token")
    )
    shared_by_doc = lookup_join(
        shingles, shingle_stats.filter("mixed"), "shingle"
    ).groupBy("doc_id")
    agg_exprs = [
        F.collect_list("shingle").alias("shared"),
        F.collect_list("token").alias("tokens"),
    ]
    shared_size = F.size("shared").cast("long")
    total_size = F.col("n_shingles")
    return (
        unresolved.join(shared_by_doc.agg(*agg_exprs), "doc_id")
        .filter(config.reached(shared_size, total_size))
        .withColumn("common", config.reached(shared_size, 2 * total_size - shared_size))
    )


def _find_links_in_tiles(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find edges between components by comparing tile pairs within each dense group (``circle``)."""

    def compare_tiles(key, table):
        left, right = (table.filter(pc.equal(table["tile"], tile)) for tile in key[-2:])
        intersections = compute_intersection_sizes(
            left["shared"].combine_chunks(), right["shared"].combine_chunks()
        )
        size_sums = (
            left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy()
        )
        left_idx, right_idx = np.nonzero(
            config.reached(intersections, size_sums - intersections)
        )
        component_ids = np.unique(table["component"].to_numpy())
        src, dst = (
            np.searchsorted(component_ids, side["component"].to_numpy())
            for side in (left, right)
        )
        roots = component_ids[
            find_local_components(src[left_idx], dst[right_idx], len(component_ids))
        ]
        return pa.table(
            {
                "src": component_ids[component_ids != roots],
                "dst": roots[component_ids != roots],
            }
        )

    tile_pairs = _meetings(candidates).withColumns(
        {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    )
    # Assign a group's tile pairs to tasks round-robin; hash partitioning would put several in one.
    num_tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    high = F.col("high")
    pair_index = F.hash("circle") + F.shiftright(high * (high + 1), 1) + F.col("low")
    return (
        tile_pairs.withColumn("task", F.pmod(pair_index, F.lit(num_tasks)).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "circle", "low", "high")
        .applyInArrow(compare_tiles, "src long, dst long")
    )


def _meetings(candidates: DataFrame) -> DataFrame:
    """Assign each candidate a ``tile`` and replicate it for every ``other`` tile to compare with."""
    num_kinds = len(_COMPARISON_TARGETS)
    kind = F.col("kind")
    is_inside = F.col("circle") == F.col("component")
    members = candidates.withColumn(
        "kind", 2 * is_inside.cast("int") + F.col("common").cast("int")
    )
    tile_fraction = F.greatest(
        F.size("shared") / TILE_SHINGLES, F.lit(1 / TILE_DOCUMENTS)
    )
    loads = [
        F.sum(F.when(kind == k, tile_fraction).otherwise(0)) for k in range(num_kinds)
    ]
    tile_counts = [
        F.ceil(F.greatest(load, F.least(load, F.lit(1)) * _MAX_LIGHT_TILES))
        for load in loads
    ]
    group_stats = members.groupBy("circle").agg(
        F.array(*tile_counts).alias("tiles"), _spans_multiple_components()
    )
    num_own_tiles = F.col("tiles")[kind]
    num_target_tiles = F.col("tiles")[F.col("met")]

    def get_tile_offset(tile_kind: Column) -> Column:
        return sum(
            F.when(tile_kind > k, F.col("tiles")[k]).otherwise(0)
            for k in range(num_kinds - 1)
        )

    return (
        lookup_join(members, group_stats.filter("mixed"), "circle")
        .withColumn("met", F.explode(F.lit(_COMPARISON_TARGETS)[kind]))
        .filter(num_target_tiles > 0)
        .withColumn("number", F.explode(F.sequence(F.lit(0), num_target_tiles - 1)))
        .select(
            "circle",
            "component",
            "n_shingles",
            "shared",
            (get_tile_offset(kind) + F.pmod(F.xxhash64("doc_id"), num_own_tiles)).alias(
                "tile"
            ),
            (get_tile_offset(F.col("met")) + F.col("number")).alias("other"),
        )
    )
