"""Connected components and shortest distances, in few iterations even along long chains."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.operators.batches import coalesce_batches
from filmlake.operators.joins import bloom_prefilter, lookup_join
from filmlake.operators.reshape import union_all
from filmlake.sources.scratch import materialize, materialize_and_measure

# Number of edges that a task holds in memory at once.
MAX_IN_MEMORY_EDGES = 500_000
# Search frontiers are compacted into one table after this many iterations.
_MAX_RETAINED_FRONTIERS = 8


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges that connect each group's members to its smallest member."""
    hubs = memberships.groupBy("group").agg(F.min("member").alias("dst"))
    edges = lookup_join(memberships, hubs, "group").select(
        F.col("member").alias("src"), "dst"
    )
    return edges.filter(F.col("src") != F.col("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of the ``src, dst`` edges.

    A component is labeled with one of its nodes. In each iteration, every node merges into the
    lowest-hash node reachable within one task's edges, which includes its neighbors. That removes
    a constant fraction of the nodes, so the iteration count is logarithmic in the graph size
    regardless of chain length (randomized contraction; Boegeholz, Brand and Todor, 2020).
    """
    edges = materialize(edges.select("src", "dst"))
    merges = []
    for iteration in count():
        merges.append(materialize(_find_min_hash_neighbors(edges, iteration)))
        edges, metrics = materialize_and_measure(
            _contract_edges(edges, merges[-1]), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    labels = merges.pop()
    for merge in reversed(merges):
        later_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("later")
        )
        joined = lookup_join(merge, later_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def summarize_components(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``member, name, members, groups``, describing the component of each member.

    ``name`` is the component's smallest member; ``members`` and ``groups`` are its counts.
    ``labels`` must keep every group within one component. An unlabeled member forms a singleton
    component, and null groups are not counted.
    """
    # Counting each group at its smallest member makes the counts additive.
    min_members = (
        memberships.dropna().groupBy("group").agg(F.min("member").alias("member"))
    )
    members = materialize(
        memberships.select("member")
        .unionByName(min_members, allowMissingColumns=True)
        .groupBy("member")
        .agg(F.count("group").alias("groups"))
        .join(labels.toDF("member", "component"), "member", "left")
        .withColumn("component", F.coalesce("component", "member"))
    )
    totals = members.groupBy("component").agg(
        F.min("member").alias("name"),
        F.count("*").alias("members"),
        F.sum("groups").alias("groups"),
    )
    return lookup_join(members.drop("groups"), totals, "component").drop("component")


def find_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node connected to each of ``0 .. num_nodes - 1`` by in-memory edges."""
    parents = np.arange(num_nodes)
    while (is_unmerged := parents[src] != parents[dst]).any():
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
    return parents


def _find_min_hash_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    def merge_locally(batches):
        for table in coalesce_batches(batches, MAX_IN_MEMORY_EDGES):
            endpoints = pa.concat_arrays(
                table["src"].chunks + table["dst"].chunks
            ).dictionary_encode()
            indices = endpoints.indices.to_numpy()
            ranks = np.empty(len(endpoints.dictionary), np.int64)
            ranks[indices] = np.concatenate([table["src_rank"], table["dst_rank"]])
            by_rank = np.argsort(ranks)
            positions = np.argsort(by_rank)
            roots = by_rank[
                find_local_components(*positions[indices].reshape(2, -1), len(ranks))[
                    positions
                ]
            ]
            columns = [
                endpoints.dictionary,
                endpoints.dictionary.take(roots),
                ranks[roots],
            ]
            yield pa.record_batch(columns, names=["node", "low", "rank"])

    ranked = edges.withColumns(
        {
            f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("src", "dst")
        }
    )
    node_type = edges.schema["src"].dataType
    schema = (
        StructType().add("node", node_type).add("low", node_type).add("rank", "long")
    )
    candidates = ranked.mapInArrow(merge_locally, schema)
    return candidates.groupBy("node").agg(F.min_by("low", "rank").alias("component"))


def _contract_edges(edges: DataFrame, merge: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = lookup_join(edges, merge.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = ["new_src", "new_dst"]
    cross_edges = edges.filter(F.col("new_src") != F.col("new_dst"))
    return cross_edges.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    ).distinct()


def find_nearest_seeds(memberships: DataFrame) -> DataFrame:
    """Return ``member, steps, seed`` with the nearest seed of each member that can reach one.

    Input rows are distinct ``group, member, seed``, where ``seed`` is the member itself for seeds
    and otherwise null. Members of a group are one step apart, and ties go to the smallest seed.

    The search traverses groups without expanding them to pairs, and an iteration writes only the
    members whose result improves. Each iteration also doubles the length of the shortcuts along
    chains (pointer jumping), so the iteration count is logarithmic in the chain length. Only rows
    adjacent to the frontier are shuffled, so extra iterations do not reshuffle the whole graph.
    """
    graph, graph_metrics = materialize_and_measure(
        memberships.select("group", "member", "seed"), total=F.count("*")
    )
    non_seeds = graph.filter(F.isnull("seed")).drop("seed")
    seeds = graph.filter(F.isnotnull("seed")).select(
        "member", F.lit(0).alias("steps"), "seed"
    )
    frontier = materialize(seeds.distinct())
    visited = [frontier]
    shortcuts = []
    longest_shortcuts = _find_chain_edges(non_seeds)
    while True:
        candidates = _expand_via_groups(frontier, graph.drop("seed"), non_seeds)
        if shortcuts:
            candidates = candidates.unionByName(
                _expand_via_shortcuts(frontier, union_all(shortcuts))
            )
        frontier, frontier_metrics = materialize_and_measure(
            _improvements(candidates, union_all(visited)), members=F.count("*")
        )
        if not frontier_metrics["members"]:
            return _select_nearest(union_all(visited), "member")
        visited.append(frontier)
        if len(visited) > _MAX_RETAINED_FRONTIERS:
            visited = [materialize(_select_nearest(union_all(visited), "member"))]
        # A shortcut longer than the graph size could only go around a cycle.
        if (
            longest_shortcuts is not None
            and (length := 2 << len(shortcuts)) < graph_metrics["total"]
        ):
            longest_shortcuts, shortcut_metrics = materialize_and_measure(
                _build_shortcut_edges(longest_shortcuts), links=F.count("*")
            )
            shortcuts.append(longest_shortcuts.withColumn("length", F.lit(length)))
            longest_shortcuts = longest_shortcuts if shortcut_metrics["links"] else None


def _select_nearest(offers: DataFrame, key: str, *tiebreakers: str) -> DataFrame:
    best = F.min(F.struct("steps", "seed", *tiebreakers)).alias("best")
    return offers.groupBy(key).agg(best).select(key, "best.*")


def _expand_via_groups(
    frontier: DataFrame, memberships: DataFrame, targets: DataFrame
) -> DataFrame:
    frontier_memberships = lookup_join(
        bloom_prefilter(memberships, frontier, "member"), frontier, "member"
    )
    reached_groups = materialize(_select_nearest(frontier_memberships, "group"))
    new_distance = (F.col("steps") + 1).alias("steps")
    neighbors = lookup_join(
        bloom_prefilter(targets, reached_groups, "group"), reached_groups, "group"
    )
    return neighbors.select("member", new_distance, "seed")


def _expand_via_shortcuts(frontier: DataFrame, shortcuts: DataFrame) -> DataFrame:
    outgoing = frontier.withColumnRenamed("member", "src").join(shortcuts, "src")
    new_distance = (F.col("steps") + F.col("length")).alias("steps")
    return outgoing.select(F.col("dst").alias("member"), new_distance, "seed")


def _improvements(offers: DataFrame, known: DataFrame) -> DataFrame:
    offers = materialize(_select_nearest(offers, "member"))
    known = bloom_prefilter(known, offers, "member")
    combined = offers.withColumn("new", F.lit(True)).unionByName(
        known.withColumn("new", F.lit(False))
    )
    return _select_nearest(combined, "member", "new").filter("new").drop("new")


def _find_chain_edges(memberships: DataFrame) -> DataFrame:
    """Return ``src, dst`` edges across groups where exactly two members link to other groups."""
    for key in ("group", "member"):
        memberships = lookup_join(
            memberships,
            memberships.groupBy(key).count().filter("count > 1"),
            key,
            "left_semi",
        )
    return _build_shortcut_edges(
        memberships.select("group", "member").toDF("src", "dst")
    )


def _build_shortcut_edges(links: DataFrame) -> DataFrame:
    """Return bidirectional edges between the two ``dst`` of every ``src`` with out-degree two."""
    neighbors = links.groupBy("src").agg(
        F.min("dst").alias("a"), F.max("dst").alias("b"), F.count("*").alias("ends")
    )
    both_directions = [
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in ("ab", "ba")
    ]
    return (
        neighbors.filter("ends = 2")
        .select(F.inline(F.array(*both_directions)))
        .distinct()
    )
