"""Recursive prefix filtering of document groups into candidate pairs, with no false negatives.

Shingles that occur in exactly the same documents are merged into one weighted token, and each
document's tokens are ordered from rare to frequent. Two matching documents have a first common
token, and the threshold limits how much unmatched weight can precede it. A large group is therefore
split on that token: each member joins one subgroup per token that could be the first common one. A
subgroup that is still large is split on the second common token, and so on.

Templated documents separate well, since each level requires agreement on one more filled-in value.
Near duplicates of a single text do not, so a split that would not halve a group's pairs is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.llm.corpus import store, materialize_with_metrics
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all

#: Pairs are enumerated only within groups of at most this many documents.
LEAF_DOCUMENTS = 16
_MIN_SPLIT_SIZE = 5
ThresholdPredicate = Callable[[Column, Column], Column]


class PrefixFilterResult(NamedTuple):
    """The distinct ``doc_id, other`` pairs to verify, and ``group, doc_id`` for the dense groups.

    ``src`` and ``dst`` are the components that a pair would connect.
    """

    pairs: DataFrame
    dense: DataFrame


def shingle_token() -> Column:
    """Return an aggregate that hashes a shingle's document ids, ordered by log document frequency."""
    log_frequency = F.floor(F.log2(F.count("*")))
    return F.shiftleft(log_frequency, 57) + F.shiftrightunsigned(
        F.bit_xor(F.xxhash64("doc_id")), 7
    )


def narrow_groups(
    candidates: DataFrame, meets_threshold: ThresholdPredicate
) -> PrefixFilterResult:
    """Recursively split the ``groups`` of rows with ``doc_id, component, n_shingles, tokens``.

    ``tokens`` has one entry per shingle shared with another component. ``meets_threshold`` takes
    the intersection and union sizes and returns whether the pair is a match.
    """
    # ``matched`` is the weight of the tokens on a group's path; ``left`` is the weight after them.
    members = candidates.select(
        F.explode("groups").alias("group"),
        "doc_id",
        "component",
        "n_shingles",
        F.lit(0).cast("long").alias("matched"),
        F.size("tokens").cast("long").alias("left"),
    )
    needs_split = F.col("members") >= _MIN_SPLIT_SIZE
    is_leaf = F.col("members") <= LEAF_DOCUMENTS
    # All input groups share one root, so documents in several of them are compared only once.
    # The first split may even add pairs, as a group's members may already share a rare token.
    final_groups = []
    weighted_tokens = None
    path = F.lit(0)
    max_pair_ratio = 2.0
    while True:
        members, metrics = materialize_with_metrics(
            _filter_linkable_members(members, meets_threshold),
            crowded=F.count_if(needs_split),
        )
        final_groups.append(members.filter(~needs_split))
        if not metrics["crowded"]:
            break
        large_groups = members.filter(needs_split)
        if weighted_tokens is None:
            weighted_tokens = store(
                _build_weighted_tokens(
                    candidates.join(large_groups, "doc_id", "left_semi")
                )
            )
        children = store(
            _split_groups(large_groups, weighted_tokens, path, meets_threshold)
        )
        unsplittable = store(_find_unsplittable_parents(children, max_pair_ratio))
        final_groups.append(
            lookup_join(large_groups, unsplittable.toDF("group"), "group", "left_semi")
        )
        members = lookup_join(children, unsplittable, "parent", "left_anti").drop(
            "parent", "members"
        )
        members = members.distinct()
        path = F.col("group")
        max_pair_ratio = 0.5
    groups = union_all(final_groups)
    dense_groups = groups.filter(~is_leaf).select("group", "doc_id")
    return PrefixFilterResult(
        _generate_leaf_pairs(groups.filter(is_leaf), meets_threshold), dense_groups
    )


def _may_link(max_overlap: Column, meets_threshold: ThresholdPredicate) -> Column:
    """Test whether ``max_overlap`` could meet the threshold with the group's best-case partner."""
    min_partner_extra = F.greatest(
        "fewest_lost", F.col("fewest_shingles") - max_overlap
    )
    return meets_threshold(max_overlap, F.col("n_shingles") + min_partner_extra)


def _filter_linkable_members(
    members: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    """Keep members that could match another component in their group, and add group statistics."""
    max_overlap = F.col("matched") + F.col("left")
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("n_shingles").alias("fewest_shingles"),
        F.min(F.col("n_shingles") - max_overlap).alias("fewest_lost"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    return lookup_join(members, group_stats.filter("mixed"), "group").filter(
        _may_link(max_overlap, meets_threshold)
    )


def _build_weighted_tokens(candidates: DataFrame) -> DataFrame:
    """Return each document's tokens with their ``weight`` and inclusive suffix weight (``rest``).

    A final zero-weight sentinel token represents having no further token in common.
    """
    by_token = candidates.select("doc_id", F.explode("tokens").alias("token")).groupBy(
        "doc_id", "token"
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("doc_id").orderBy(F.desc("token"))
    )
    sentinels = candidates.select("doc_id", F.lit(-1), F.lit(0), F.lit(0))
    return (
        by_token.agg(F.count("*").alias("weight"))
        .withColumn("rest", suffix_weight)
        .union(sentinels)
    )


def _split_groups(
    members: DataFrame,
    weighted_tokens: DataFrame,
    path: Column,
    meets_threshold: ThresholdPredicate,
) -> DataFrame:
    matched, suffix_weight, weight = map(F.col, ("matched", "rest", "weight"))
    return (
        members.join(weighted_tokens, "doc_id")
        .filter(
            (suffix_weight <= F.col("left"))
            & _may_link(matched + suffix_weight, meets_threshold)
        )
        .select(
            F.col("group").alias("parent"),
            "members",
            F.xxhash64(path, "token").alias("group"),
            "doc_id",
            "component",
            "n_shingles",
            (matched + weight).alias("matched"),
            (suffix_weight - weight).alias("left"),
        )
    )


def _find_unsplittable_parents(children: DataFrame, max_pair_ratio: float) -> DataFrame:
    """Return each ``parent`` whose children have more than ``max_pair_ratio`` times its pair count."""

    def count_pairs(size_col: str) -> Column:
        return F.col(size_col).cast("double") * (F.col(size_col) - 1)

    child_sizes = children.groupBy("parent", "members", "group").count()
    pair_counts = child_sizes.groupBy("parent", "members").agg(
        F.sum(count_pairs("count")).alias("pairs")
    )
    return pair_counts.filter(
        F.col("pairs") > max_pair_ratio * count_pairs("members")
    ).select("parent")


def _generate_leaf_pairs(
    leaves: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    max_overlap = (F.col("matched") + F.col("left")).alias("reach")
    member = F.struct("doc_id", "component", "n_shingles", max_overlap)
    max_pair_overlap = F.least("a.reach", "b.reach")
    return (
        leaves.groupBy("group")
        .agg(F.collect_list(member).alias("members"))
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .filter("a.doc_id > b.doc_id AND a.component != b.component")
        .filter(
            meets_threshold(
                max_pair_overlap,
                F.col("a.n_shingles") + F.col("b.n_shingles") - max_pair_overlap,
            )
        )
        .select("a.doc_id", "b.doc_id", "a.component", "b.component")
        .toDF("doc_id", "other", "src", "dst")
        .distinct()
    )
