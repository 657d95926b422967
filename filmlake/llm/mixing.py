"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a tree of domains, languages and sources, and each node splits
its allocation among its children by weight. A child's shortfall is redistributed to its siblings,
and propagates to the parent only if they cannot cover it. Each leaf then contributes a prefix of
its token stream, which consists of its documents in a new seeded shuffle order for every epoch.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.llm.corpus import ensure_unique_ids
from filmlake.operators.ordered import (
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)

log = logging.getLogger(__name__)

#: Fallback category for nulls and for any language or source not listed in the recipe.
OTHER = "other"
Leaf = tuple[str, str, str]
_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureRecipe:
    """Relative sampling weights among sibling nodes. They do not need to be normalized.

    ``sources`` lists each domain's sources. Anything without a weight, either directly or through
    ``OTHER``, is excluded from the mixture, so the recipe bounds the tree size for any input data.
    """

    domains: Mapping[str, float]
    languages: Mapping[str, float]
    sources: Mapping[str, Mapping[str, float]]

    def __post_init__(self) -> None:
        if len(self.domain_of) < sum(map(len, self.sources.values())):
            raise ValueError("a source can belong to one domain only")
        levels = (self.domains, self.languages, *self.sources.values())
        if not all(
            0 <= weight < math.inf for level in levels for weight in level.values()
        ):
            raise ValueError("weights must be finite and not negative")

    @property
    def domain_of(self) -> dict[str, str]:
        return {
            source: domain
            for domain, sources in self.sources.items()
            for source in sources
        }

    def weight(self, path: tuple[str, ...]) -> Fraction:
        """Return the weight of the node at ``path``, a prefix of ``(domain, lang, source)``."""
        sibling_weights = (self.domains, self.languages, self.sources.get(path[0], {}))[
            len(path) - 1
        ]
        return Fraction(str(sibling_weights.get(path[-1], 0)))


def allocate_tokens(
    recipe: MixtureRecipe, capacities: Mapping[Leaf, int], budget: int
) -> dict[Leaf, int]:
    """Allocate tokens to leaves. The total equals ``budget`` unless the tree has less capacity."""

    def allocate_subtree(
        depth: int, leaves: Mapping[Leaf, int], budget: int
    ) -> dict[Leaf, int]:
        if depth == len(_LEVELS):
            return dict.fromkeys(leaves, budget)
        children: dict[tuple, dict[Leaf, int]] = defaultdict(dict)
        for leaf in sorted(leaves):
            children[leaf[: depth + 1]][leaf] = leaves[leaf]
        child_capacities = {
            child: sum(subtree.values()) for child, subtree in children.items()
        }
        allocations = {}
        total_weight = sum(map(recipe.weight, children))
        # Visit the most constrained child first, so its shortfall is spread over all the others.
        for child in sorted(
            children, key=lambda child: child_capacities[child] / recipe.weight(child)
        ):
            child_budget = min(
                child_capacities[child],
                math.ceil(budget * recipe.weight(child) / total_weight),
            )
            allocations |= allocate_subtree(depth + 1, children[child], child_budget)
            budget = budget - child_budget
            total_weight = total_weight - recipe.weight(child)
        return allocations

    def has_weight(leaf: Leaf) -> bool:
        return all(map(recipe.weight, accumulate((name,) for name in leaf)))

    return allocate_subtree(
        0,
        {leaf: capacity for leaf, capacity in capacities.items() if has_weight(leaf)},
        budget,
    )


class LeafAllocation(NamedTuple):
    """Token counts for a leaf: weighted ``target``, ``supply`` per epoch, allocated ``budget``."""

    target: int
    supply: int
    budget: int


def compute_leaf_allocations(
    recipe: MixtureRecipe, supplies: Mapping[Leaf, int], budget: int, max_epochs: float
) -> dict[Leaf, LeafAllocation]:
    """Return each leaf's budget, along with its target if all given leaves had unlimited supply."""
    targets = allocate_tokens(recipe, dict.fromkeys(supplies, budget), budget)
    budgets = allocate_tokens(
        recipe, {leaf: int(max_epochs * n) for leaf, n in supplies.items()}, budget
    )
    return {
        leaf: LeafAllocation(targets[leaf], supplies[leaf], budgets[leaf])
        for leaf in sorted(budgets)
    }


def sample_mixture(
    docs: DataFrame,
    recipe: MixtureRecipe,
    budget: int,
    max_epochs: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget`` tokens from rows of ``doc_id, lang, source, n_tokens``.

    Returns one row per sampled document and epoch, with its leaf, zero-based ``epoch``, the
    ``position`` of its first token in the leaf's stream, ``n_tokens`` and ``tokens_taken``. The last
    two differ only for a document truncated by the leaf's budget. No leaf exceeds ``max_epochs``.
    Every ``LeafAllocation`` is logged, at warning level if any leaf falls short of its target.

    Rows without a ``doc_id`` or without tokens are dropped, rows are deduplicated by id, and other
    columns are ignored. Empty input gives an empty result. The order depends only on ``seed`` and
    the ids, and sorting is distributed across tasks even within a single large leaf.
    """
    valid_docs = (
        ensure_unique_ids(docs, "doc_id", "n_tokens", "lang", "source")
        .filter(F.col("n_tokens") > 0)
        .withColumn("lang", _map_unknown_to_other("lang", recipe.languages))
        .withColumn("source", _map_unknown_to_other("source", recipe.domain_of))
    )
    domain_by_source = recipe.domain_of
    supplies = {
        (domain_by_source[source], lang, source): tokens
        for lang, source, tokens in valid_docs.groupBy("lang", "source")
        .sum("n_tokens")
        .collect()
        if source in domain_by_source
    }
    allocations = compute_leaf_allocations(recipe, supplies, budget, max_epochs)
    num_shortfalls = sum(
        max_epochs * alloc.supply < alloc.target for alloc in allocations.values()
    )
    summary = "".join(
        f"\n{'/'.join(leaf)}: {alloc}" for leaf, alloc in allocations.items()
    )
    log.log(
        logging.WARNING if num_shortfalls else logging.INFO,
        "%d leaves run short%s",
        num_shortfalls,
        summary,
    )
    plan = {
        level: [leaf[depth] for leaf in allocations]
        for depth, level in enumerate(_LEVELS)
    }
    plan["budget"] = [alloc.budget for alloc in allocations.values()]
    plan["epochs"] = [
        -(-alloc.budget // alloc.supply) for alloc in allocations.values()
    ]
    schema = "domain string, lang string, source string, budget long, epochs int"
    leaf_budgets = docs.sparkSession.createDataFrame(pa.table(plan), schema).filter(
        "budget > 0"
    )
    doc_epochs = (
        valid_docs.join(F.broadcast(leaf_budgets), ["lang", "source"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed).cast("long"), "epoch", "doc_id"))
    )
    partition_cols = ["lang", "source"]
    order_cols = ["epoch", "draw", "doc_id"]
    streams = apply_sliced_windows(
        slice_by_range(doc_epochs, partition_cols, order_cols),
        partition_cols,
        order_cols,
        position=sum_preceding(F.col("n_tokens")),
    )
    tokens_taken = F.least("n_tokens", F.col("budget") - F.col("position"))
    return streams.filter(tokens_taken > 0).select(
        "doc_id",
        *_LEVELS,
        "epoch",
        "position",
        "n_tokens",
        tokens_taken.alias("tokens_taken"),
    )


def _map_unknown_to_other(column: str, known_values: Mapping[str, object]) -> Column:
    return F.when(F.col(column).isin(*known_values), F.col(column)).otherwise(OTHER)
