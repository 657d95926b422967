"""Helpers for building small test datasets, running reference SQL and comparing results."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmlake.plain_sql import load_plain_sql
from filmlake.schemas import INPUT_SCHEMAS


def sample_data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def document(doc_id: int, **overrides) -> dict:
    """Build a valid base document with the given field overrides."""
    flags = {
        "has_letterboxd": True,
        "has_imdb_movies": False,
        "has_rotten_tomatoes": False,
    }
    defaults = {
        "doc_id": doc_id,
        "letterboxd_id": doc_id,
        "title": "Salt & Pepper",
        "release_year": 2000,
        "match_key": "salt and pepper_2000",
        "ratings": {"letterboxd": {"scaled_rating": None}},
        "genre_summary": {"category": "neutral"},
        "studios": [],
        "source_flags": flags,
    }
    return defaults | overrides


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write every input table as Parquet, leaving unspecified tables empty.

    Rows are dicts or tuples. Tuples omit ``row_no``, which is set to their 1-based position.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = tables.pop(name, [])
        if schema.names[0] == "row_no":
            rows = [
                row if isinstance(row, dict) else (row_no, *row)
                for row_no, row in enumerate(rows, 1)
            ]
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        # Use tables: with a view, DuckDB trusts Parquet statistics and may wrongly rule out NaNs.
        for name in (name for name in INPUT_SCHEMAS if name in query):
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def reference_sql_rows(data_dir: str, query_name: str, *columns: str) -> list[tuple]:
    """Run a named reference SQL query and return the selected columns as sorted rows."""
    return collect_sorted_rows(
        run_sql(data_dir, load_plain_sql(query_name)).select(columns)
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, converting structs to tuples too."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 0, value is None
    return 1, round(value, 9) if isinstance(value, float) else value


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, within floating-point tolerance.

    Column names must also match when ``expected`` is an Arrow table.
    """
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    expected_rows = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_partitions_read(df: DataFrame) -> int:
    """Run the query and sum the partition directories read, as reported by its scan metrics."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec" and node.metrics().contains(
            "numPartitions"
        ):
            total += node.metrics().apply("numPartitions").value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type == "ReusedExchangeExec":
            stack.append(node.child())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total
