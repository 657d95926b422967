"""Ridge regression on a sparse design matrix stored as ``example, term, value`` rows.

Both solvers take ``terms`` with the columns ``term``, ``penalty`` (the weight of its squared
coefficient), ``squares`` (the sum of its squared values) and ``moment`` (the sum of its values
times the targets). They return these rows, other columns included, with a ``coefficient``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.operators.sparse import PackedDesign, Vectors
from filmlake.sources.scratch import materialize, materialize_and_measure

MAX_DIRECT_TERMS = 200

_CG_VECTORS = ["coefficient", "residual", "direction", "image"]
# These sums give the next residual's norm in advance, so each iteration needs only one write.
_CG_SCALARS = ["norm", "curvature", "mixed", "image_norm"]


def solve_ridge(
    design: DataFrame, terms: DataFrame, max_direct_terms: int = MAX_DIRECT_TERMS
) -> DataFrame:
    """Solve the normal equations directly if there are few terms, and iteratively otherwise."""
    terms, metrics = materialize_and_measure(terms, terms=F.count("*"))
    if 0 < metrics["terms"] <= max_direct_terms:
        return _solve_directly(design, terms)
    return solve_iteratively(design, terms)


def _solve_directly(design: DataFrame, terms: DataFrame) -> DataFrame:
    gram_entries = (
        design.groupBy("example")
        .agg(F.collect_list(F.struct("term", "value")).alias("entries"))
        .select("entries", F.explode("entries").alias("a"))
        .select("a", F.explode("entries").alias("b"))
        .groupBy("a.term", "b.term")
        .agg(F.sum(F.col("a.value") * F.col("b.value")))
    )
    names, penalties, moments = zip(
        *terms.select("term", "penalty", "moment").collect()
    )
    term_index = {name: position for position, name in enumerate(names)}
    gram = np.diag(np.array(penalties, float))
    for a, b, total in gram_entries.collect():
        gram[term_index[a], term_index[b]] += total
    solution = np.linalg.solve(gram, moments).tolist()
    coefficients = F.map_from_arrays(F.lit(list(names)), F.lit(solution))
    return terms.withColumn("coefficient", coefficients[F.col("term")])


def solve_iteratively(
    design: DataFrame,
    terms: DataFrame,
    tolerance: float = 1e-7,
    max_iterations: int = 1000,
) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, collecting only scalars to the driver.

    Singleton terms (penalized terms that occur in one example) are eliminated up front and
    recovered exactly from that example's fitted value by back-substitution. In the reduced system
    they only down-weight their example, which makes for fewer and cheaper iterations.
    Iteration stops when no single-coordinate update would exceed ``tolerance``.
    """
    value, penalty, moment, damping = map(
        F.col, ("value", "penalty", "moment", "damping")
    )
    single_entry = F.when(F.count("*") == 1, F.struct(F.min("example"), F.min(value)))
    entry_type = design.select("example", "value").schema.toNullable()
    term_usage = design.groupBy("term").agg(
        single_entry.cast(entry_type).alias("_entry")
    )
    indexed_terms = materialize(
        terms.join(term_usage, "term").withColumn(
            "_no", F.monotonically_increasing_id()
        )
    )
    is_singleton = F.isnotnull("_entry") & (penalty > 0)
    singletons = indexed_terms.filter(is_singleton)
    shared_terms = indexed_terms.filter(~is_singleton)

    # For each example, fitted value = damping * (offset + contribution of the shared terms).
    examples = materialize(
        singletons.select("_entry.*", penalty, moment)
        .groupBy("example")
        .agg(
            (1 / (1 + F.sum(value * value / penalty))).alias("damping"),
            F.sum(value * moment / penalty).alias("offset"),
        )
    )
    entries = lookup_join(design, shared_terms.select("term", "_no"), "term")
    entries = entries.select("example", F.col("_no").alias("term"), value)
    entries = materialize(lookup_join(entries, examples, "example", "left"))
    weight = F.coalesce(damping, F.lit(1.0))
    term_sums = entries.groupBy("term").agg(
        F.sum(weight * value * value).alias("squares"),
        F.sum(weight * value * F.zeroifnull("offset")).alias("explained"),
    )
    reduced_terms = term_sums.join(
        shared_terms.select(F.col("_no").alias("term"), penalty, moment), "term"
    ).select(
        "term",
        penalty,
        (F.col("squares") + penalty).alias("diagonal"),
        (moment - F.col("explained")).alias("moment"),
    )
    weighted_design = entries.withColumn("value", F.sqrt(weight) * value)
    packed = PackedDesign(
        weighted_design, reduced_terms, ["penalty", "diagonal", "moment"]
    )
    solution = materialize(
        _descend(packed, tolerance, max_iterations).select("term", "coefficient")
    )

    contributions = lookup_join(entries.filter(damping.isNotNull()), solution, "term")
    fitted_values = (
        contributions.select(
            "example", (damping * value * F.col("coefficient")).alias("part")
        )
        .union(examples.select("example", damping * F.col("offset")))
        .groupBy(F.col("example").alias("_example"))
        .agg(F.sum("part").alias("_fit"))
    )
    singleton_fits = lookup_join(
        singletons.withColumn("_example", F.col("_entry.example")),
        fitted_values,
        "_example",
    )
    singleton_coef = ((moment - F.col("_entry.value") * F.col("_fit")) / penalty).alias(
        "coefficient"
    )
    solved_terms = shared_terms.join(solution.toDF("_no", "coefficient"), "_no")
    return solved_terms.select(*terms.columns, "coefficient").union(
        singleton_fits.select(*terms.columns, singleton_coef)
    )


def _descend(design: PackedDesign, tolerance: float, max_iterations: int) -> DataFrame:
    state, update = None, _init_cg_state
    for _ in range(max_iterations):
        state = design.step(
            state,
            lambda block, update=update: update(block)["direction"],
            lambda block, product, update=update: _with_matvec_product(
                block | update(block), product
            ),
            _CG_VECTORS,
            ["largest", *_CG_SCALARS],
        )
        totals = state.agg(F.max("largest"), *map(F.sum, _CG_SCALARS)).first()
        max_delta, norm, curvature, cross_term, matvec_norm = totals
        if not norm:
            return design.terms_with(
                "coefficient", state, lambda block: block["coefficient"]
            )
        step = norm / curvature
        next_norm = norm - 2 * step * cross_term + step**2 * matvec_norm
        update = partial(_update_cg_state, step=step, turn=next_norm / norm)
        if max_delta <= tolerance:
            return design.terms_with(
                "coefficient", state, lambda block: update(block)["coefficient"]
            )
    raise RuntimeError(
        f"ridge regression did not converge in {max_iterations} iterations"
    )


def _init_cg_state(block: Vectors) -> dict:
    residual = block["moment"]
    direction = residual / block["diagonal"]
    return {
        "coefficient": np.zeros_like(residual),
        "residual": residual,
        "direction": direction,
    }


def _update_cg_state(block: Vectors, step: float, turn: float) -> dict:
    residual = block["residual"] - step * block["image"]
    return {
        "coefficient": block["coefficient"] + step * block["direction"],
        "residual": residual,
        "direction": residual / block["diagonal"] + turn * block["direction"],
    }


def _with_matvec_product(block: dict, product: np.ndarray) -> dict:
    matvec = product + block["penalty"] * block["direction"]
    preconditioned_residual = block["residual"] / block["diagonal"]
    return block | {
        "image": matvec,
        "largest": np.abs(preconditioned_residual).max(),
        "norm": (block["residual"] * preconditioned_residual).sum(),
        "curvature": (block["direction"] * matvec).sum(),
        "mixed": (matvec * preconditioned_residual).sum(),
        "image_norm": (matvec * matvec / block["diagonal"]).sum(),
    }
