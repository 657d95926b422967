"""Brute-force reference implementations used to verify the Spark algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def group_by_key(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def shared_groups(memberships) -> dict[tuple, list]:
    groups_by_pair = defaultdict(list)
    for group, members in sorted(group_by_key(memberships).items()):
        for pair in combinations(sorted(members), 2):
            groups_by_pair[pair].append(group)
    return dict(groups_by_pair)


def components(node_sets) -> list[set]:
    result = []
    for nodes in map(set, node_sets):
        overlapping = [other for other in result if other & nodes]
        result = [other for other in result if not other & nodes] + [
            nodes.union(*overlapping)
        ]
    return result


def nearest_seeds(memberships, seeds) -> dict:
    nearest = {member: (0, member) for _, member in memberships if member in seeds}
    edges = [edge for pair in shared_groups(memberships) for edge in (pair, pair[::-1])]
    while True:
        previous = dict(nearest)
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
        if nearest == previous:
            return nearest


def compute_edge_weights(memberships) -> dict[object, Counter]:
    weights = {member: Counter() for _, member in memberships}
    for (a, b), groups in shared_groups(memberships).items():
        weights[a][b] = weights[b][a] = len(groups)
    return weights


def page_rank(weights, iterations: int) -> dict:
    scores = dict.fromkeys(weights, 1.0)
    for _ in range(iterations):
        contributions = Counter()
        for node, neighbors in weights.items():
            out_weights = neighbors or Counter(list(weights))
            for neighbor, weight in out_weights.items():
                contributions[neighbor] += scores[node] * weight / out_weights.total()
        scores = {node: 0.15 + 0.85 * contributions[node] for node in weights}
    return scores


def modularity(weights, community) -> float:
    total = sum(neighbors.total() for neighbors in weights.values())
    internal_weight, volumes = 0, Counter()
    for node, neighbors in weights.items():
        volumes[community[node]] += neighbors.total()
        internal_weight += sum(
            w for other, w in neighbors.items() if community[other] == community[node]
        )
    return internal_weight / total - sum(
        (volume / total) ** 2 for volume in volumes.values()
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def find_similar_pairs(texts) -> set[tuple]:
    trigrams = {
        t: {t[i : i + 3] for i in range(len(t) - 2)}
        for t in sorted(texts)
        if len(t) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


def fit_ridge(matrix, targets, penalties):
    return np.linalg.solve(matrix.T @ matrix + np.diag(penalties), matrix.T @ targets)


def area_under_curve(positives, negatives) -> float:
    score_diffs = np.subtract.outer(positives, negatives)
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)
