"""Test that jobs minimize shuffles of large tables. All names in the test data are fictional."""

import random

import pytest
from pyspark.sql import functions as F

from filmlake.catalog import JOBS
from filmlake.maintenance.documents import get_latest_external_ratings, upsert_ratings
from filmlake.network import communities
from filmlake.network.influence import page_rank
from filmlake.operators import graphs
from filmlake.plain_sql import has_plain_sql, load_plain_sql
from filmlake.session import settings
from filmlake.sources.collection import Collection
from filmlake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    timestamp_at,
    document,
    collect_sorted_rows,
    run_sql,
)
from tests.traffic import shuffled_rows

FILMS, CREDITS = 40, 1200


@pytest.fixture(autouse=True)
def no_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def credited(folder_with):
    """Return a source data directory in which almost all rows are studio credits."""
    return folder_with(
        raw_movies=[
            (film_id, f"Film {film_id}", 2000.0, 0.5) for film_id in range(FILMS)
        ],
        raw_studios=[
            (i % FILMS, f"Marrow Lane Pictures {i // 4}") for i in range(CREDITS)
        ],
    )


def measure_shuffled_rows_per_credit(spark, job_name, data_dir):
    """Run a job, check it against its reference SQL if any, and return shuffled rows per credit."""
    with shuffled_rows(spark) as shuffle_counts:
        actual = JOBS[job_name](spark, data_dir).toArrow()
    if has_plain_sql(job_name):
        assert_same_rows(actual, run_sql(data_dir, load_plain_sql(job_name)))
    return sum(shuffle_counts) / CREDITS


@pytest.mark.parametrize("one_way", [False, True])
def test_low_weight_studio_path_selects_same_moves_with_fewer_shuffled_rows(
    spark, monkeypatch, one_way
):
    rng = random.Random(5)
    pairs = {(rng.randrange(30), rng.randrange(60)) for _ in range(150)}
    credits_df = spark.createDataFrame(sorted(pairs), "id long, studio long").coalesce(
        1
    )
    studios_df = communities.initialize_labels(credits_df).withColumn(
        "label", F.col("studio") % 17
    )
    current = communities.evaluate_assignment(
        credits_df, studios_df, communities.Buckets("id", 3)
    )

    def measure_moves(assignment, weight_threshold):
        monkeypatch.setattr(communities, "LIGHT_WEIGHT", weight_threshold)
        with shuffled_rows(spark) as shuffle_counts:
            return collect_sorted_rows(
                communities.select_best_moves(assignment, one_way)
            ), sum(shuffle_counts)

    (actual, shuffled), (expected, baseline_shuffled) = measure_moves(
        current, 1000
    ), measure_moves(current._replace(bucketed=False), -1)
    assert actual == expected and shuffled < baseline_shuffled / 2


def test_extra_page_rank_iterations_do_not_reshuffle_credits(spark, credited):
    def count_shuffled_rows(iterations):
        with shuffled_rows(spark) as shuffle_counts:
            collect_sorted_rows(page_rank(credits_df, iterations, 0.85))
        return sum(shuffle_counts)

    credits_df = communities.read_credits(spark, credited)
    assert count_shuffled_rows(3) - count_shuffled_rows(1) < CREDITS / 10


def test_merged_tiers_do_not_shuffle_one_row_per_character(spark, credited):
    assert (
        measure_shuffled_rows_per_credit(spark, "studio_tiers_after_merging", credited)
        < 15
    )


def test_rating_upsert_shuffles_only_updated_documents(spark, folder_with):
    data_dir = folder_with(
        film_docs=[
            document(doc_id, match_key=f"film {doc_id}_2000")
            for doc_id in range(1, 1001)
        ],
        rating_feed=[
            (1, "imdb", "Film 7", 2000, 0.25, timestamp_at(1), timestamp_at(2))
        ],
    )
    collection = Collection(spark)
    collection.replace(read_input(spark, data_dir, "film_docs"))
    ratings_df = get_latest_external_ratings(read_input(spark, data_dir, "rating_feed"))
    with shuffled_rows(spark) as shuffle_counts:
        assert_same_rows(
            upsert_ratings(collection, ratings_df), [("film 7_2000", "refreshed")]
        )
    assert sum(shuffle_counts) < 100


def test_relinking_cleans_sources_once(spark, credited):
    assert measure_shuffled_rows_per_credit(spark, "relink_changed_films", credited) < 4


def test_shortest_path_search_shuffles_only_rows_near_frontier(spark):
    memberships_df = (
        spark.range(2000).select(F.floor(F.col("id") / 2), "id").toDF("group", "member")
    )
    frontier_df = (
        spark.range(1).select("id", F.lit(0), "id").toDF("member", "steps", "seed")
    )
    distances_df = memberships_df.select(
        "member", F.lit(5).alias("steps"), F.col("member").alias("seed")
    )
    with shuffled_rows(spark) as shuffle_counts:
        improved_df = graphs._improvements(
            graphs._expand_via_groups(frontier_df, memberships_df, memberships_df),
            distances_df,
        )
        assert_same_rows(improved_df, [(0, 1, 0), (1, 1, 0)])
    assert sum(shuffle_counts) < 100


def test_alias_resolution_does_not_shuffle_one_row_per_character(spark, credited):
    assert (
        measure_shuffled_rows_per_credit(spark, "studio_alias_resolution", credited) < 9
    )


def test_reconciliation_shuffles_credits_once_per_store_and_side(spark, credited):
    assert measure_shuffled_rows_per_credit(spark, "reconcile_stores", credited) < 6


def test_lenient_load_shuffles_credits_only_by_film_and_by_studio(spark, credited):
    assert (
        measure_shuffled_rows_per_credit(spark, "load_documents_lenient", credited)
        < 2.5
    )


@pytest.mark.parametrize(
    "gather", [None, lambda df, key: df.repartition(8, key)], ids=["hot", "big"]
)
@pytest.mark.parametrize(
    "job", ["load_documents_lenient", "reconcile_stores", "table_counts"]
)
def test_large_input_and_hot_key_plans_return_same_rows(
    spark, awkward, monkeypatch, job, gather
):
    for module in ("cleaning", "linking"):
        monkeypatch.setattr(f"filmlake.plans.{module}.gathering", lambda _: gather)
    assert_same_rows(JOBS[job](spark, awkward), run_sql(awkward, load_plain_sql(job)))


def test_parity_shuffles_credits_once_for_cleaning_and_once_for_linking(
    spark, credited
):
    assert measure_shuffled_rows_per_credit(spark, "analysis_parity", credited) < 8


def test_parity_uses_colocated_join_for_cleaned_credits_and_films(spark, credited):
    assert measure_shuffled_rows_per_credit(spark, "analysis_parity", credited) < 3.5


def test_parity_returns_same_rows_when_hot_key_exceeds_bucket_capacity(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr("filmlake.sources.buckets.Buckets.headroom", lambda *_: -1)
    actual_df = JOBS["analysis_parity"](spark, awkward)
    assert_same_rows(actual_df, run_sql(awkward, load_plain_sql("analysis_parity")))
