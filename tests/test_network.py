"""Test the graph jobs against brute-force computations over all studio pairs."""

import random

import pytest
from pyspark.sql import functions as F

from filmlake import network
from filmlake.network.communities import (
    evaluate_assignment,
    select_best_moves,
    initialize_labels,
)
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, reference_sql_rows


def read_credits(data_dir):
    return reference_sql_rows(data_dir, "kept_studios", "id", "studio")


def test_connected_components(spark, folder_with):
    chain_credits = [(i, f"C{i + offset:03}") for i in range(200) for offset in (0, 1)]
    other_credits = [(500, " a"), (500, "a"), (500, "B"), (501, "B "), (502, "A")]
    invalid_credits = [(502, " "), (501, " "), (503, None), (None, "A"), (None, "B")]
    result_df = network.studio_networks(
        spark, folder_with(raw_studios=chain_credits + other_credits + invalid_credits)
    )
    expected = [(f"C{i:03}", "C000", 201, 200) for i in range(201)]
    assert_same_rows(
        result_df, [*expected, ("a", "B", 2, 2), ("B", "B", 2, 2), ("A", "A", 1, 1)]
    )


def test_distance_to_major(spark, awkward):
    credits = read_credits(awkward)
    films_by_studio = brute_force.group_by_key(
        (studio, film_id) for film_id, studio in credits
    )
    nearest_majors = brute_force.nearest_seeds(
        credits, {s for s in films_by_studio if len(films_by_studio[s]) >= 20}
    )
    assert 0 < len(nearest_majors) < len(films_by_studio)
    expected = [
        (s, len(films_by_studio[s]), *nearest_majors.get(s, (None, None)))
        for s in films_by_studio
    ]
    assert_same_rows(network.studio_distance_to_major(spark, awkward), expected)


def test_influence_matches_reference_pagerank(spark, awkward):
    weights = brute_force.compute_edge_weights(read_credits(awkward))
    assert not all(weights.values()), "the data should have a studio without partners"
    scores = brute_force.page_rank(weights, 20)
    expected = [
        (studio, len(neighbors), scores[studio])
        for studio, neighbors in weights.items()
    ]
    assert_same_rows(network.studio_influence(spark, awkward), expected)


def test_communities_meet_modularity_threshold(spark, sample):
    rows = collect_sorted_rows(network.studio_communities(spark, sample))
    community_by_studio = {studio: name for studio, _, name, _ in rows}
    assert (
        brute_force.modularity(
            brute_force.compute_edge_weights(read_credits(sample)), community_by_studio
        )
        > 0.45
    )


def test_communities_have_correct_names_and_sizes_and_stay_within_components(
    spark, awkward, many_partitions
):
    credits = read_credits(awkward)
    rows = collect_sorted_rows(
        network.studio_communities(spark, awkward, tolerance=0.1)
    )
    members = brute_force.group_by_key((name, studio) for studio, _, name, _ in rows)
    films_by_studio = brute_force.group_by_key(
        (studio, film_id) for film_id, studio in credits
    )
    assert rows == sorted(
        (s, len(films_by_studio[s]), min(m), len(m))
        for m in members.values()
        for s in m
    )
    assert len(rows) == len(films_by_studio)
    components = brute_force.components(brute_force.group_by_key(credits).values())
    assert all(
        any(community <= component for component in components)
        for community in members.values()
    )


def compute_best_moves(spark, credits):
    """Label each studio by the first digit of its name; return the assignment and best moves."""
    credits_df = spark.createDataFrame(
        sorted(credits), "id long, studio string"
    ).coalesce(1)
    label = F.substring("studio", 1, 1).cast("long")
    assignment = evaluate_assignment(
        credits_df, initialize_labels(credits_df).withColumn("label", label)
    )
    return assignment, dict(
        collect_sorted_rows(select_best_moves(assignment).select("studio", "label"))
    )


def test_studio_can_move_to_community_ranked_third_in_each_film(spark):
    credits = {
        (film_id, studio) for film_id in range(4) for studio in ("0 mover", "9 steady")
    }
    credits |= {
        (film_id, f"{2 * film_id + offset} {suffix}")
        for film_id in range(4)
        for offset in (1, 2)
        for suffix in "ab"
    }
    assert compute_best_moves(spark, credits)[1]["0 mover"] == 9


def test_each_move_maximizes_modularity(spark):
    rng = random.Random(3)
    studios = [f"{rng.randrange(10)} {n}" for n in range(40)]
    credits = {
        (rng.choice([0, rng.randrange(25)]), rng.choice(studios)) for _ in range(110)
    }
    assignment, moves = compute_best_moves(spark, credits)
    weights = brute_force.compute_edge_weights(credits)
    labels = {s: int(s[0]) for s in moves}
    assert assignment.modularity == pytest.approx(
        brute_force.modularity(weights, labels)
    )
    for studio, selected_label in moves.items():
        candidate_labels = {labels[node] for node in (studio, *weights[studio])}
        modularity_by_label = {
            label: brute_force.modularity(weights, labels | {studio: label})
            for label in candidate_labels
        }
        assert modularity_by_label[selected_label] == pytest.approx(
            max(modularity_by_label.values())
        )
