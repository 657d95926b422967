"""Test matrix-vector products on a packed design matrix, and the ridge solver that uses them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.operators import sparse
from filmlake.operators.ridge import solve_iteratively
from tests import brute_force
from tests.support import get_executed_plan, collect_sorted_rows


def to_sparse_design_df(spark, matrix):
    entries = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    return spark.createDataFrame(
        entries, "example int, term int, value double"
    ).coalesce(1)


def test_matrix_product_shuffles_only_vector_values_even_with_dense_row(
    spark, monkeypatch
):
    monkeypatch.setattr(sparse, "ENTRIES_PER_BLOCK", 48)
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 25)) * (rng.random((30, 25)) < 0.1)
    matrix[0], matrix[:, 0], matrix[:, 1] = 2, 3, 0
    terms_df = spark.range(25).select(
        F.col("id").cast("int").alias("term"), F.sqrt("id").alias("x")
    )
    packed = sparse.PackedDesign(to_sparse_design_df(spark, matrix), terms_df, ["x"])

    original_store, plans = packed._store, []
    monkeypatch.setattr(
        packed,
        "_store",
        lambda df: plans.append(get_executed_plan(df)) or original_store(df),
    )
    state = packed.step(
        None, lambda block: block["x"], lambda _, product: {"y": product}, ["y"]
    )
    actual = [
        y
        for _, _, y in collect_sorted_rows(
            packed.terms_with("y", state, lambda block: block["y"])
        )
    ]
    assert actual == pytest.approx(matrix.T @ matrix @ np.sqrt(np.arange(25)))
    assert plans[0].count("Exchange") == 2


def test_single_example_terms_converge_immediately(spark):
    matrix = np.zeros((4, 10))
    matrix[[0, 1, 1, 2, 2, 2, 3, 3, 3, 3], np.arange(10)] = np.arange(1, 11)
    targets = np.array([0.3, -0.2, 0.9, 0.5])
    penalties = np.arange(2.0, 12.0)
    term_stats = np.array(
        [penalties, (matrix**2).sum(0), matrix.T @ targets]
    ).T.tolist()
    terms_df = spark.createDataFrame(
        [(term, *values) for term, values in enumerate(term_stats)],
        "term int, penalty double, squares double, moment double",
    )
    solution_df = solve_iteratively(
        to_sparse_design_df(spark, matrix), terms_df, max_iterations=1
    )
    actual = [coefficient for *_, coefficient in collect_sorted_rows(solution_df)]
    assert actual == pytest.approx(
        brute_force.fit_ridge(matrix, targets, penalties), abs=1e-12
    )
