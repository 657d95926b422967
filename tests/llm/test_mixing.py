"""Test token budget allocation over the domain/language/source hierarchy, and mixture sampling."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmlake.llm.jobs import mix_sources, read_table
from filmlake.llm.mixing import OTHER, MixtureRecipe, allocate_tokens, sample_mixture
from tests.llm.support import create_df, encode_text, add_dirty_data
from tests.support import collect_sorted_rows

RECIPE = MixtureRecipe(
    domains={"web": 3, "books": 1},
    languages={"en": 2, "de": 1, OTHER: 1, "xx": 0},
    sources={"web": {"crawl": 1, "forum": 1}, "books": {"novels": 1, OTHER: 1}},
)
LEAVES = [("web", "en", "crawl"), ("web", "en", "forum"), ("web", "de", "crawl")]
LEAVES += [("books", "en", "novels")]
SCHEMA = "doc_id long, lang string, source string, n_tokens long"


@pytest.mark.parametrize(
    ("capacities", "shares"),
    [
        ([999, 999, 999, 999], [100, 100, 100, 100]),
        ([999, 40, 999, 999], [160, 40, 100, 100]),
        ([60, 40, 999, 999], [60, 40, 200, 100]),
        ([60, 40, 50, 999], [60, 40, 50, 250]),
        ([60, 40, 50, 0], [60, 40, 50, 0]),
    ],
    ids=["enough", "short source", "short language", "short domain", "short corpus"],
)
def test_redistributes_shortfall_to_siblings_first(capacities, shares):
    assert allocate_tokens(RECIPE, dict(zip(LEAVES, capacities)), 400) == dict(
        zip(LEAVES, shares)
    )


def test_integer_allocations_sum_to_budget():
    rng = random.Random(1)
    for _ in range(500):
        capacities, budget = {
            leaf: rng.randrange(30) for leaf in LEAVES
        }, rng.randrange(90)
        shares = allocate_tokens(
            RECIPE, capacities | {("web", "xx", "crawl"): 99}, budget
        )
        assert sum(shares.values()) == min(budget, sum(capacities.values()))
        assert all(0 <= shares[leaf] <= capacities[leaf] for leaf in shares)


def reference_token_allocation(capacities, budget):
    """Allocate token by token, picking the most under-allocated child with capacity at each level."""
    allocated = Counter()
    for _ in range(min(budget, sum(capacities.values()))):
        path = ()
        for depth in (1, 2, 3):
            available_leaves = [
                leaf for leaf in capacities if allocated[leaf] < capacities[leaf]
            ]
            children = [
                leaf[:depth] for leaf in available_leaves if leaf[: depth - 1] == path
            ]
            path = min(
                children,
                key=lambda child: (allocated[child] + 0.5) / RECIPE.weight(child),
            )
            allocated[path] += 1
    return {leaf: allocated[leaf] for leaf in capacities}


def test_allocation_matches_reference_within_rounding():
    rng = random.Random(2)
    for _ in range(40):
        capacities = {leaf: rng.randrange(400) for leaf in LEAVES}
        budget = rng.randrange(1000)
        expected = reference_token_allocation(capacities, budget)
        assert allocate_tokens(RECIPE, capacities, budget) == pytest.approx(
            expected, abs=2
        )


def test_sampling_matches_sequential_scan_and_logs_shortfalls(spark, caplog):
    rows = [(n, "en", "crawl" if n > 3 else "forum", 1 + n % 9) for n in range(100)]
    docs_df = create_df(spark, rows, SCHEMA)
    expected = []
    epochs_df = docs_df.withColumn("epoch", F.explode(F.lit([0, 1, 2])))
    sort_key = F.xxhash64(F.lit(5).cast("long"), "epoch", "doc_id")
    keyed_df = epochs_df.select("epoch", sort_key, *docs_df.columns)
    budgets = {"crawl": 570, "forum": 30}
    tokens_taken = Counter()
    for epoch, _, doc_id, lang, source, tokens in collect_sorted_rows(keyed_df):
        if used := min(tokens, budgets[source] - tokens_taken[source]):
            expected.append(
                (doc_id, "web", lang, source, epoch, tokens_taken[source], tokens, used)
            )
            tokens_taken[source] += used
    assert collect_sorted_rows(
        sample_mixture(docs_df, RECIPE, 600, max_epochs=3, seed=5)
    ) == sorted(expected)
    assert "web/en/forum: Share(target=300, supply=10, budget=30)" in caplog.text


def test_rejects_invalid_recipes():
    with pytest.raises(ValueError, match="one domain"):
        MixtureRecipe({}, {}, {"a": {"s": 1}, "b": {"s": 1}})
    with pytest.raises(ValueError, match="negative"):
        MixtureRecipe({"a": -1}, {}, {})


def test_samples_prefix_of_shuffled_epochs_per_leaf(spark, many_partitions):
    rows = [(n, "en", "crawl", 1 + n % 50) for n in range(400)]
    rows += [(n, "en", "forum", 10) for n in range(400, 420)] + [
        (420, None, None, 10**9)
    ]
    rows += [
        (421, "xx", "crawl", 5),
        (422, "en", "crawl", None),
        (423, "en", "crawl", 0),
    ]
    docs_df = create_df(spark, rows, SCHEMA)
    sampled_rows = collect_sorted_rows(
        sample_mixture(docs_df, RECIPE, 4000, max_epochs=2.5)
    )

    tokens_taken = Counter()
    doc_order = defaultdict(list)
    for doc_id, *leaf, epoch, position, tokens, used in sorted(
        sampled_rows, key=lambda row: row[5]
    ):
        assert (
            position == tokens_taken[tuple(leaf)]
            and 0 < used <= tokens == rows[doc_id][3]
        )
        tokens_taken[tuple(leaf)] += used
        doc_order[leaf[2], epoch].append(doc_id)
    assert tokens_taken == {
        LEAVES[0]: 2500,
        LEAVES[1]: 500,
        ("books", OTHER, OTHER): 1000,
    }
    assert (
        sorted(doc_order["forum", 0])
        == sorted(doc_order["forum", 1])
        == list(range(400, 420))
    )
    assert (
        doc_order["forum", 0] != doc_order["forum", 1]
        and len(doc_order["forum", 2]) == 10
    )

    shuffled_df = add_dirty_data(docs_df, "epoch", "domain", "budget").repartition(5)
    assert (
        collect_sorted_rows(sample_mixture(shuffled_df, RECIPE, 4000, max_epochs=2.5))
        == sampled_rows
    )
    assert (
        collect_sorted_rows(
            sample_mixture(docs_df, RECIPE, 4000, max_epochs=2.5, seed=1)
        )
        != sampled_rows
    )


def test_returns_no_rows_for_empty_input(spark):
    assert sample_mixture(create_df(spark, [], SCHEMA), RECIPE, 100).isEmpty()


def test_job_applies_weights_from_recipe_file(spark, tiny, tmp_path):
    sources = {"a": {"src0": 1}, "b": {OTHER: 1}}
    recipe = {"domains": {"a": 1, "b": 4}, "languages": {OTHER: 1}, "sources": sources}
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    mixture_df = mix_sources(
        spark, tiny, 0.5, 50, recipe_file=str(tmp_path / "recipe.json")
    )
    total_tokens = sum(
        len(encode_text(text))
        for (text,) in collect_sorted_rows(read_table(spark, tiny).select("text"))
    )
    tokens_by_domain = dict(
        collect_sorted_rows(mixture_df.groupBy("domain").sum("tokens_taken"))
    )
    assert tokens_by_domain == pytest.approx(
        {"a": 0.1 * total_tokens, "b": 0.4 * total_tokens}, abs=1.5
    )
