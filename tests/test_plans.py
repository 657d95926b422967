"""Test that the physical plans are suitable for large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from filmlake import analysis
from filmlake.catalog import JOBS
from filmlake.operators.joins import lookup_join
from filmlake.plans.linking import clean_and_link
from filmlake.session import settings
from filmlake.sources.inputs import read_sources
from tests.support import get_executed_plan

# Lower the thresholds so that Spark treats a few thousand rows as a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").count().filter("count = 1")
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key", how)
        totals_df = joined_df.groupBy("key").agg(
            F.sum(F.hash(*joined_df.columns)).alias("total")
        )
        assert "skew=true" in get_executed_plan(totals_df.agg(F.max("total")))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny):
    assert "GreaterThanOrEqual(year,1998)" in get_executed_plan(
        analysis.yearly_ratings(spark, tiny)
    )
    plan = get_executed_plan(analysis.doc_genre_mood_ratings(spark, tiny))
    assert "EqualTo(source_flags.has_letterboxd,true)" in plan
    assert not re.search("studios|imdb_movies|title", plan.split("ReadSchema")[1])


def test_top_films_applies_window_group_limit_before_shuffle(spark, tiny):
    plan = get_executed_plan(analysis.top_films_per_year(spark, tiny))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("job", ["csv_scan", "match_keys", "unnest_document_genres"])
def test_map_only_jobs_do_not_shuffle(spark, tiny, job):
    assert not re.search(
        r"\bExchange|Python", get_executed_plan(JOBS[job](spark, tiny))
    )


@pytest.mark.parametrize("job", ["build_structs", "studio_tier_ratings", "rating_cube"])
def test_jobs_avoid_broadcasts_and_windows_on_large_data(spark, tiny, job):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS[job](spark, tiny))
    assert not re.search("Broadcast|Cartesian|Python|Window", plan)


def count_shuffles(spark, build_df):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        plan = build_df()._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"- Exchange", plan))


def test_main_jobs_have_bounded_shuffle_count(spark, tiny):
    linking_shuffles = count_shuffles(
        spark, lambda: clean_and_link(read_sources(spark, tiny))
    )
    tier_shuffles = count_shuffles(
        spark, lambda: analysis.studio_tier_ratings(spark, tiny)
    )
    assert linking_shuffles <= 15 and tier_shuffles <= 12, (
        linking_shuffles,
        tier_shuffles,
    )
