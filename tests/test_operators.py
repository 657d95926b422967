"""Test the generic operators against brute-force implementations on small random datasets."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmlake.operators import graphs, joins, overlap
from filmlake.operators.dedup import keep_first, keep_last
from filmlake.operators.edit_distance import edit_distance_join
from filmlake.operators.graphs import connected_components, find_nearest_seeds
from filmlake.operators.itemsets import find_frequent_itemsets
from filmlake.operators.minhash import find_similar_texts
from filmlake.operators.ordered import (
    SLICE_COLUMN,
    last_preceding,
    next_value,
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)
from filmlake.operators.overlap import count_distinct_partners, find_shared_groups
from filmlake.operators.ridge import solve_ridge
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def draw():
    return random.Random(7)


def test_dedup_preserves_entire_row_including_nulls(spark):
    rows = [
        ("k", 1, None, 1.0),
        ("k", 2, "b", 2.0),
        ("k", 3, "c", None),
        (None, 4, "d", 4.0),
    ]
    df = spark.createDataFrame(rows, "key string, no int, text string, number double")
    assert_same_rows(keep_first(df, ["key"], "no"), [rows[0], rows[3]])
    assert_same_rows(keep_last(df, ["key"], "no"), rows[2:])


def test_lookup_join_matches_across_integer_types_and_never_on_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    lookup_rows = [(1, "a"), (None, "b"), (2**40, "c")]
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, found string")
    expected = [(1, "a"), (2, None), (None, None)]
    assert_same_rows(joins.lookup_join(df, lookup_df, "key", "left"), expected)


def test_sliced_windows_match_native_windows(spark, draw):
    rows = [
        (draw.choice("aaaaaabcd"), i, draw.choice([i] + [None] * 30))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, no int, value int")
    sliced_df = slice_by_range(df, ["key"], ["no"])
    assert sliced_df.filter("key = 'a'").select(SLICE_COLUMN).distinct().count() >= 3

    value = F.col("value")
    measures = {
        "a": sum_preceding(value),
        "b": last_preceding(value),
        "c": next_value(F.col("no")),
    }
    window = Window.partitionBy("key").orderBy("no")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.last(value, True).over(preceding_window),
        F.lead("no").over(window),
    )
    assert_same_rows(
        apply_sliced_windows(sliced_df, ["key"], ["no"], **measures).drop(SLICE_COLUMN),
        expected_df,
    )


def test_shared_groups_and_partner_counts(spark, draw, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(overlap, "NARROW", 3)
    rows = {
        (draw.choice([0, 1, draw.randrange(40)]), draw.randrange(50))
        for _ in range(220)
    }
    df = spark.createDataFrame(sorted(rows), "group int, member int")
    expected = brute_force.shared_groups(rows)

    actual = defaultdict(list)
    for a, b, group in collect_sorted_rows(find_shared_groups(df)):
        actual[a, b].append(group)
    assert all(groups == expected[pair] for pair, groups in actual.items())
    assert {pair for pair, groups in expected.items() if len(groups) > 1} <= set(actual)

    partner_counts = Counter(member for pair in expected for member in pair)
    assert_same_rows(
        count_distinct_partners(df), list({(m, partner_counts[m]) for _, m in rows})
    )


def test_single_large_group_yields_no_pairs(spark):
    members_df = spark.range(20_000).select(F.col("id").alias("member"))
    df = members_df.select(
        F.explode(F.array(F.lit(-1), "member")).alias("group"), "member"
    )
    assert find_shared_groups(df).isEmpty()
    assert collect_sorted_rows(
        count_distinct_partners(df).select("partners").distinct()
    ) == [(19_999,)]


def test_partner_count_avoids_pair_explosion_for_two_large_groups(spark, monkeypatch):
    original, captured_dfs = overlap._meetings, []
    monkeypatch.setattr(
        overlap,
        "_meetings",
        lambda *args: captured_dfs.append(original(*args)) or captured_dfs[-1],
    )
    members_df = spark.range(20_000).select(F.col("id").alias("member"))
    groups = F.array(F.lit(-1), F.lit(-2), F.floor(F.col("member") / 2))
    df = members_df.select(F.explode(groups).alias("group"), "member")
    assert collect_sorted_rows(
        count_distinct_partners(df).select("partners").distinct()
    ) == [(19_999,)]
    assert captured_dfs[0].count() == 1


@pytest.mark.parametrize("partitions", [1, 8])
def test_connected_components(spark, draw, partitions):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(200)]
    edges = chain + [
        (str(draw.randrange(120)), str(draw.randrange(120))) for _ in range(70)
    ]
    edges_df = spark.createDataFrame(edges, "src string, dst string").repartition(
        partitions
    )
    actual = brute_force.group_by_key(
        (c, n) for n, c in collect_sorted_rows(connected_components(edges_df))
    )
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_find_nearest_seeds_converges_quickly_on_long_chains(spark, draw, monkeypatch):
    rows = {(draw.randrange(45), f"m{draw.randrange(80)}") for _ in range(130)}
    rows |= {(100 + n, f"c{n + offset}") for n in range(150) for offset in (0, 1)}
    # Add leaf nodes and a shortcut to the chain, plus a cycle with nodes equidistant from two seeds.
    rows |= {(100 + n, f"end{n}") for n in range(0, 150, 7)} | {
        (300, "c3"),
        (300, "c12"),
    }
    rows |= {(400 + n, f"r{(n + offset) % 22}") for n in range(22) for offset in (0, 1)}
    original, calls = graphs._improvements, []
    monkeypatch.setattr(
        graphs, "_improvements", lambda *args: calls.append(1) or original(*args)
    )
    seeds = {"c0", "r0", "r10", *(f"m{n}" for n in range(12))}
    df = spark.createDataFrame(
        [
            (group, member, member if member in seeds else None)
            for group, member in rows
        ],
        "group int, member string, seed string",
    )
    expected = [
        (m, *nearest) for m, nearest in brute_force.nearest_seeds(rows, seeds).items()
    ]
    assert_same_rows(find_nearest_seeds(df), expected)
    assert len(calls) < 20


@pytest.mark.parametrize("crowded_above", [3, 1000])
def test_edit_distance_join_finds_all_matches(spark, draw, crowded_above):
    def generate_rows():
        short_texts = [
            "".join(draw.choices("ab ", k=draw.randrange(9))) for _ in range(130)
        ]
        numbered_texts = [f"part {draw.randrange(2000)} x" for _ in range(50)]
        return sorted(
            {(draw.randrange(2), text) for text in short_texts + numbered_texts}
        )

    left, right = generate_rows(), generate_rows()
    expected = [
        (year, a, b, distance)
        for (year, a), (other_year, b) in product(left, right)
        if year == other_year and (distance := brute_force.edit_distance(a, b)) <= 2
    ]
    dfs = [
        spark.createDataFrame(rows, "year int, text string") for rows in (left, right)
    ]
    assert_same_rows(edit_distance_join(*dfs, ["year"], crowded_above), expected)


@pytest.mark.parametrize("crowded_above", [1, 1000])
def test_find_similar_texts_has_no_false_positives_and_high_recall(
    spark, draw, crowded_above
):
    prefixes = [
        "".join(draw.choices("abcdefgh ", k=draw.randrange(3, 45))) for _ in range(25)
    ]
    texts = [f"{draw.choice(prefixes)}{draw.randrange(300)}" for _ in range(300)]
    texts += ["", "ab", "aaaa", "aaa"]
    expected = brute_force.find_similar_pairs(texts)
    df = spark.createDataFrame([(text,) for text in [*texts, None]], "text string")
    actual = collect_sorted_rows(find_similar_texts(df, crowded_above))
    assert (
        set(actual) <= expected
        and len(actual) == len(set(actual)) >= 0.97 * len(expected) > 100
    )


def test_frequent_itemsets(spark, draw):
    baskets = {
        basket: sorted(draw.sample("abcdefg", draw.randrange(1, 7)))
        for basket in range(60)
    }
    baskets_by_itemset = defaultdict(list)
    for basket, items in baskets.items():
        for size in range(1, len(items) + 1):
            for subset in combinations(items, size):
                baskets_by_itemset[subset].append(basket)
    rows = [
        (basket, item, basket) for basket, items in baskets.items() for item in items
    ]
    df = spark.createDataFrame(rows, "basket int, item string, value int")
    actual_df = find_frequent_itemsets(df, min_baskets=9)
    expected = [
        (list(items), len(b), sum(b))
        for items, b in baskets_by_itemset.items()
        if len(b) >= 9
    ]
    assert_same_rows(actual_df.select("items.item", "baskets", "total"), expected)


@pytest.mark.parametrize("max_direct_terms", [0, 100])
def test_direct_and_iterative_ridge_solvers_match_reference(spark, max_direct_terms):
    rng = np.random.default_rng(0)
    matrix = rng.integers(0, 3, (30, 6)).astype(float)
    targets = rng.random(30)
    penalties = np.arange(6.0)
    design_rows = [
        (int(i), f"t{j}", float(matrix[i, j])) for i, j in zip(*matrix.nonzero())
    ]
    term_stats = np.array(
        [penalties, (matrix**2).sum(0), matrix.T @ targets]
    ).T.tolist()
    solution_df = solve_ridge(
        spark.createDataFrame(design_rows, "example int, term string, value double"),
        spark.createDataFrame(
            [(f"t{j}", *values) for j, values in enumerate(term_stats)],
            "term string, penalty double, squares double, moment double",
        ),
        max_direct_terms,
    )
    actual = [
        coefficient
        for _, coefficient in collect_sorted_rows(
            solution_df.select("term", "coefficient")
        )
    ]
    assert actual == pytest.approx(
        brute_force.fit_ridge(matrix, targets, penalties), abs=1e-7
    )
