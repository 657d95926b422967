"""Measure distribution drift between each delivery and the existing sources.

Both sides are first aggregated to counts per distinct value. Both distance metrics can then be
evaluated at just the values present in a delivery, so the baseline is never replicated per delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.numbers import finite_or_null, parse_number
from filmlake.functions.text import trimmed
from filmlake.operators.ordered import (
    apply_sliced_windows,
    slice_by_range,
    sum_preceding,
)
from filmlake.operators.reshape import union_all
from filmlake.schemas import SOURCES, Tables
from filmlake.sources.delivered_files import (
    COMPLETE,
    INCOMPLETE,
    Deliveries,
    open_deliveries,
    read_source_records,
)
from filmlake.sources.inputs import read_sources
from filmlake.sources.scratch import materialize

_NUMBERS = ("year", "rating", "genre_score")
_TEXTS = ("genre", "studio")
_MEASURES_BY_SOURCE = {
    name: [role for role in (*_NUMBERS, *_TEXTS) if role in spec.roles]
    for name, spec in SOURCES.items()
}
_MEASURE_KEYS = ["source", "measure"]
_GROUP_KEYS = ["delivery", *_MEASURE_KEYS]
_SIDE_KEYS = ["is_baseline", *_GROUP_KEYS]


def delivery_drift(
    spark: SparkSession, data_dir: str, delivery: str | None = None
) -> DataFrame:
    """Compare each CSV delivery with the raw sources to detect rescaled or missing columns.

    Returns one row per delivery, source and measure: year, rating, genre score, genre or studio.
    Neither side is cleaned, but malformed records and unreadable files are excluded. Blank text
    and anything that is not a finite number count as missing. ``distance`` ranges from 0 to 1 and
    compares the non-missing values, using the Kolmogorov-Smirnov statistic for numbers and total
    variation distance for trimmed text. A metric is null if there are no rows to compute it from.
    """
    return measure_drift(
        open_deliveries(spark, data_dir, delivery), read_sources(spark, data_dir)
    )


def measure_drift(deliveries: Deliveries, baseline: Tables) -> DataFrame:
    """Compute the ``delivery_drift`` report for the given deliveries and five baseline sources."""
    records = read_source_records(deliveries.files)
    parsed_numbers = {role: parse_number(trimmed(role)) for role in _NUMBERS}
    is_usable = F.col("status").isin(COMPLETE, INCOMPLETE)
    values_by_source = [
        F.when(is_usable & (F.col("source") == name), _extract_measure_values(name))
        for name in SOURCES
    ]
    value_dfs = [
        records.withColumns(parsed_numbers).select(
            F.lit(False), "delivery", F.inline(F.coalesce(*values_by_source))
        ),
        *[
            df.select(
                F.lit(True),
                F.lit(""),
                F.inline(_extract_measure_values(name, SOURCES[name].roles)),
            )
            for name, df in baseline.items()
        ],
    ]
    values = union_all(df.toDF(*_SIDE_KEYS, "number", "text") for df in value_dfs)
    counts = materialize(
        values.groupBy(*values.columns).agg(F.count("*").alias("equal"))
    )

    non_null_count = F.when(
        F.isnotnull("number") | F.isnotnull("text"), F.col("equal")
    ).otherwise(0)
    totals = counts.groupBy(*_SIDE_KEYS).agg(
        F.sum("equal").alias("rows"), F.sum(non_null_count).alias("present")
    )
    delivery_totals, baseline_totals = _split_deliveries_and_baseline(
        totals, "rows", "present"
    )
    measures = [
        F.struct(F.lit(name), F.lit(role))
        for name in SOURCES
        for role in _MEASURES_BY_SOURCE[name]
    ]
    groups = materialize(
        deliveries.labels.select(
            "delivery", F.inline(F.array(*measures)).alias(*_MEASURE_KEYS)
        )
        .join(delivery_totals, _GROUP_KEYS, "left")
        .join(baseline_totals, _MEASURE_KEYS, "left")
    )

    def missing_share(prefix: str) -> Column:
        return (F.col(f"{prefix}rows") - F.col(f"{prefix}present")) / F.col(
            f"{prefix}rows"
        )

    comparable_groups = groups.filter(
        (F.col("present") > 0) & (F.col("baseline_present") > 0)
    )
    distances = _compute_ks_statistics(counts, comparable_groups).union(
        _compute_total_variation(counts, comparable_groups)
    )
    return groups.join(distances, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        F.zeroifnull("rows").alias("records"),
        missing_share("").alias("missing_share"),
        missing_share("baseline_").alias("baseline_missing_share"),
        "distance",
    )


def _extract_measure_values(
    source: str, columns_by_role: dict[str, str] | None = None
) -> Column:
    """Build an array of ``source, measure, number, text`` structs. Columns default to role names."""

    def build_measure_struct(role: str) -> Column:
        column = (columns_by_role or {}).get(role, role)
        number = (
            finite_or_null(column) if role in _NUMBERS else F.lit(None).cast("double")
        )
        text = trimmed(column) if role in _TEXTS else F.lit(None).cast("string")
        return F.struct(
            F.lit(source), F.lit(role), number.alias("number"), text.alias("text")
        )

    return F.array(*map(build_measure_struct, _MEASURES_BY_SOURCE[source]))


def _split_deliveries_and_baseline(
    df: DataFrame, *metric_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split into delivery and baseline rows, prefixing the baseline's metrics with ``baseline_``."""
    renames = {name: f"baseline_{name}" for name in metric_columns}
    baseline_df = (
        df.filter("is_baseline")
        .drop("is_baseline", "delivery")
        .withColumnsRenamed(renames)
    )
    return df.filter("NOT is_baseline").drop("is_baseline"), baseline_df


def _excess_share(*count_columns: str) -> Column:
    """Return the delivery's share minus the baseline's share for the summed count columns."""
    delivery_share, baseline_share = (
        sum(F.zeroifnull(prefix + name) for name in count_columns)
        / F.col(f"{prefix}present")
        for prefix in ("", "baseline_")
    )
    return delivery_share - baseline_share


def _compute_total_variation(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the total variation distance for text measures.

    Shares sum to 1 on both sides, so the positive differences add up to half the L1 distance.
    """
    delivery_df, baseline_df = _split_deliveries_and_baseline(
        counts.filter(F.isnotnull("text")).drop("number"), "equal"
    )
    joined_df = delivery_df.join(baseline_df, [*_MEASURE_KEYS, "text"], "left").join(
        groups, _GROUP_KEYS
    )
    total_variation = F.sum(F.greatest(_excess_share("equal"), F.lit(0.0)))
    return joined_df.groupBy(*_GROUP_KEYS).agg(
        F.least(total_variation, F.lit(1.0)).alias("distance")
    )


def _compute_ks_statistics(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for numeric measures.

    A delivery's empirical CDF is flat between its values, so the gap peaks at or just below one.
    """
    numeric_counts = counts.filter(F.isnotnull("number")).drop("text")
    # Add every delivered value to the baseline with a zero count, so its CDF is evaluated there.
    padding_columns = {
        "is_baseline": F.lit(True),
        "delivery": F.lit(""),
        "equal": F.lit(0),
    }
    padded_counts = numeric_counts.union(
        numeric_counts.filter("NOT is_baseline").withColumns(padding_columns)
    )
    histogram = padded_counts.groupBy(*_SIDE_KEYS, "number").agg(
        F.sum("equal").alias("equal")
    )
    sliced_df = slice_by_range(histogram, _SIDE_KEYS, ["number"])
    cumulative_df = apply_sliced_windows(
        sliced_df, _SIDE_KEYS, ["number"], below=sum_preceding(F.col("equal"))
    )
    delivery_df, baseline_df = _split_deliveries_and_baseline(
        cumulative_df.select(*histogram.columns, "below"), "equal", "below"
    )
    joined_df = delivery_df.join(baseline_df, [*_MEASURE_KEYS, "number"]).join(
        groups, _GROUP_KEYS
    )
    cdf_gap = F.greatest(
        F.abs(_excess_share("below")), F.abs(_excess_share("below", "equal"))
    )
    return joined_df.groupBy(*_GROUP_KEYS).agg(F.max(cdf_gap).alias("distance"))
