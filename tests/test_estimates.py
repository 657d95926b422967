"""Test that sketch and bootstrap estimates stay within their error bounds of the exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.types import StructType

from filmlake import analysis
from filmlake.analysis.significance import bootstrap_means
from filmlake.schemas import INPUT_SCHEMAS
from tests.brute_force import group_by_key
from tests.support import collect_sorted_rows, run_sql, reference_sql_rows


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_studio_counts(spark, data_dir):
    credits = reference_sql_rows(data_dir, "rated_credits", "release_year", "studio")
    studios_by_year = dict(group_by_key(credits))
    actual = collect_sorted_rows(analysis.approx_studio_counts(spark, data_dir))
    assert {year: count for year, count, *_ in actual} == Counter(
        year for year, _ in credits
    )
    for year, _, one_year_count, five_year_count in actual:
        recent_studios = set().union(
            *(studios_by_year.get(year - offset, ()) for offset in range(5))
        )
        assert (one_year_count, five_year_count) == pytest.approx(
            (len(studios_by_year[year]), len(recent_studios)), rel=0.03
        )


def test_approx_source_overlap(spark, data_dir):
    keys_by_source = group_by_key(
        row
        for row in reference_sql_rows(data_dir, "match_keys", "source", "match_key")
        if row[1]
    )
    actual = collect_sorted_rows(analysis.approx_source_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [
        ("imdb", "rt"),
        ("movies", "imdb"),
        ("movies", "rt"),
    ]
    for left, right, *approx_counts in actual:
        exact_counts = [
            len(keys_by_source[left]),
            len(keys_by_source[right]),
            len(keys_by_source[left] & keys_by_source[right]),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_approx_rating_quantiles(spark, data_dir):
    ratings_by_genre = defaultdict(list)
    for genre, rating in reference_sql_rows(
        data_dir, "rated_genres", "genre", "scaled_rating"
    ):
        ratings_by_genre[genre].append(rating)
    actual = collect_sorted_rows(analysis.approx_rating_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(ratings_by_genre)
    for genre, percentile, film_count, rating in actual:
        values = np.array(ratings_by_genre[genre])
        assert film_count == len(values) and rating in values
        assert (
            100 * (values < rating).mean() - 1
            <= percentile
            <= 100 * (values <= rating).mean() + 1
        )


def test_approx_frequent_studios(spark, data_dir):
    names = collect_sorted_rows(
        run_sql(data_dir, "SELECT studio FROM raw_studios WHERE studio IS NOT NULL")
    )
    exact_counts = Counter(name.strip() for (name,) in names if name.strip())
    actual = collect_sorted_rows(analysis.approx_frequent_studios(spark, data_dir))
    frequent_studios = {
        name
        for name in exact_counts
        if 200 * exact_counts[name] >= exact_counts.total()
    }
    assert frequent_studios <= {name for name, *_ in actual}
    for name, approx_count, total in actual:
        assert total == exact_counts.total() <= 250 * exact_counts[name]
        assert abs(approx_count - exact_counts[name]) <= total / 1000


def test_sketches_stay_accurate_at_high_cardinality(spark, tmp_path):
    def write_source(source, start, end, *columns):
        df = spark.range(start, end).selectExpr("id AS row_no", *columns)
        df.to(StructType.fromDDL(INPUT_SCHEMAS[source])).write.parquet(
            f"{tmp_path}/{source}.parquet"
        )

    write_source(
        "raw_movies",
        0,
        120_000,
        "id",
        "'t' || id AS name",
        "2000d date",
        "1d scaled_rating",
    )
    write_source("raw_imdb", 60_000, 160_000, "'T' || id AS name", "2000 AS year")
    write_source("raw_rt", 0, 0)
    studio_expr = "CASE WHEN id % 200 = 0 THEN 'Just in' WHEN id % 252 = 1 THEN 'Out' ELSE 'S' || id END"
    write_source("raw_studios", 0, 120_000, "id", f"{studio_expr} AS studio")

    overlap_rows = collect_sorted_rows(analysis.approx_source_overlap(spark, tmp_path))
    overlaps = {row[:2]: row[2:] for row in overlap_rows}
    assert overlaps["movies", "imdb"] == pytest.approx(
        (120_000, 100_000, 60_000), rel=0.03
    )
    assert overlaps["movies", "rt"][1:] == (0, 0)
    (studio_counts,) = collect_sorted_rows(
        analysis.approx_studio_counts(spark, tmp_path)
    )
    assert studio_counts == pytest.approx((2000, 120_000, 118_925, 118_925), rel=0.03)
    frequent_studios = collect_sorted_rows(
        analysis.approx_frequent_studios(spark, tmp_path)
    )
    assert frequent_studios == [("Just in", pytest.approx(600, abs=120), 120_000)]


def test_bootstrap_matches_numpy_resampling_regardless_of_partitioning(
    spark, many_partitions
):
    rng = np.random.default_rng(0)
    groups = {
        "smooth": rng.random(40),
        "outlier": np.append(rng.random(29), 9.0),
        "two values": np.repeat([0.0, 1.0], [900, 100]),
        "constant": np.full(35, 0.1),
        "single": np.array([0.7]),
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, rating double")
    actual = collect_sorted_rows(bootstrap_means(df, ["name"], 1000, 0))
    for name, film_count, mean, ci_low, ci_high in actual:
        resampled_means = rng.choice(groups[name], (5000, film_count)).mean(axis=1)
        bounds = np.percentile(resampled_means, [0.5, 6, 94, 99.5]) + [
            -1e-12,
            1e-12,
            -1e-12,
            1e-12,
        ]
        assert mean == pytest.approx(groups[name].mean())
        assert bounds[0] <= ci_low <= bounds[1] and bounds[2] <= ci_high <= bounds[3]
    repartitioned_rows = collect_sorted_rows(
        bootstrap_means(df.repartition(3), ["name"], 1000, 0)
    )
    assert [row[-2:] for row in repartitioned_rows] == [row[-2:] for row in actual]


def test_yearly_confidence_intervals_contain_yearly_means(spark, awkward):
    means_by_year = {
        year: rest
        for year, *rest in collect_sorted_rows(analysis.yearly_ratings(spark, awkward))
    }
    actual = collect_sorted_rows(analysis.bootstrap_yearly_intervals(spark, awkward))
    expected = [
        mean for source_means in means_by_year.values() for mean in source_means
    ]
    assert [row[3] for row in actual] == pytest.approx(expected)
    assert all(ci_low <= mean <= ci_high for *_, mean, ci_low, ci_high in actual)
