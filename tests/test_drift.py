"""Tests for delivery drift against a pure-Python reference. All inline CSV data is synthetic."""

import math
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq

from filmlake.quality import delivery_drift
from filmlake.schemas import ROLE_TYPES, SOURCES
from tests.plain_csv import parse_number, parse_source_records
from tests.support import assert_same_rows, collect_sorted_rows

NUMBERS = {"year", "rating", "genre_score"}
TEXTS = {"genre", "studio"}


def present(role, values):
    if role in TEXTS:
        return [value.strip() for value in values if value and value.strip()]
    numbers = [
        parse_number(value) if isinstance(value, str) else value for value in values
    ]
    return sorted(
        value for value in numbers if value is not None and math.isfinite(value)
    )


def distribution_distance(role, a, b):
    if role in NUMBERS:
        return max(
            abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b))
            for x in a + b
        )
    counts_a, counts_b = Counter(a), Counter(b)
    return (
        sum(
            abs(counts_a[category] / len(a) - counts_b[category] / len(b))
            for category in counts_a | counts_b
        )
        / 2
    )


def reference_drift(data_dir):
    files = pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist()
    rows = []
    for delivery in {file["delivery"] for file in files}:
        for source, spec in SOURCES.items():
            contents = [
                f["content"]
                for f in files
                if (f["delivery"], f["source"]) == (delivery, source)
            ]
            records = [
                dict(zip(ROLE_TYPES, values))
                for content in contents
                for _, status, *values in parse_source_records(source, content)
                if status in ("complete", "incomplete")
            ]
            baseline = pq.read_table(f"{data_dir}/raw_{source}.parquet").to_pydict()
            for role in (NUMBERS | TEXTS) & set(spec.roles):
                samples = [
                    [record[role] for record in records],
                    baseline[spec.roles[role]],
                ]
                values = [present(role, sample) for sample in samples]
                missing_rates = [
                    1 - len(v) / len(s) if s else None for v, s in zip(values, samples)
                ]
                distance = distribution_distance(role, *values) if all(values) else None
                rows.append(
                    (delivery, source, role, len(records), *missing_rates, distance)
                )
    return rows


def test_sample_delivery_drift_matches_reference(spark, sample, many_partitions):
    assert_same_rows(delivery_drift(spark, sample), reference_drift(sample))


def test_drift_with_rescaled_ratings_missing_columns_and_empty_inputs(
    spark, folder_with
):
    files = [
        ("", "movies", "scaled_rating,id\n50,1\n75,2\ninf,3\n1,2,3"),
        ("", "studios", "studio\n A \nA\nb\nB"),
        ("", "genres", "genre_score\n-0.0"),
        ("", "rt", "year\n2000"),
        ("none", "other", "id\n1"),
    ]
    data_dir = folder_with(
        csv_files=[
            (file_no, *metadata, "f", content)
            for file_no, (*metadata, content) in enumerate(files)
        ],
        raw_movies=[(1, "A", 2000.5, 0.5), (2, "B", None, math.nan)],
        raw_studios=[(1, "A"), (1, "B\xa0"), (1, " "), (1, None)],
        raw_genres=[(1, 0.0, "War")],
    )
    actual = collect_sorted_rows(delivery_drift(spark, data_dir))
    assert len(actual) == 30 and {
        ("", "movies", "rating", 3, 1 / 3, 0.5, 1.0),
        ("", "movies", "year", 3, 1.0, 0.5, None),
        ("", "studios", "studio", 4, 0.0, 0.5, 0.25),
        ("", "genres", "genre_score", 1, 0.0, 0.0, 0.0),
        ("", "rt", "year", 1, 0.0, None, None),
        ("none", "movies", "rating", 0, None, 0.5, None),
    } < set(actual)
