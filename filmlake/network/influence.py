"""Weighted studio PageRank, computed on the bipartite film-studio graph to avoid studio pairs."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.network.structure import (
    compute_weighted_degrees,
    index_studios,
    read_credits,
)
from filmlake.operators.overlap import count_distinct_partners
from filmlake.operators.sparse import PackedDesign, Vectors
from filmlake.sources.scratch import materialize_and_measure


def _get_scores(studios: Vectors) -> np.ndarray:
    return studios.get("score", np.ones_like(studios["gives"]))


def _compute_contributions(studios: Vectors) -> np.ndarray:
    """Return each studio's contribution per film: its score divided by its weighted degree."""
    return _get_scores(studios) * studios["gives"]


def _update_scores(
    studios: Vectors, taken: np.ndarray, base: float, damping: float
) -> dict:
    """Update each studio's score from the contributions to its films, excluding its own."""
    return {
        "score": base
        + damping * (taken - studios["films"] * _compute_contributions(studios))
    }


def page_rank(credits: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return PageRank as ``studio, influence``, weighting edges by the number of shared films."""
    studios, metrics = materialize_and_measure(
        compute_weighted_degrees(credits),
        alone=F.avg((F.col("weight") == 0).cast("int")),
    )
    inverse_degree = F.zeroifnull(F.try_divide(F.lit(1.0), "weight"))
    incidence_matrix = PackedDesign(
        credits.select("id", "studio", F.lit(1.0)).toDF("example", "term", "value"),
        studios.select("studio", "films", inverse_degree).toDF(
            "term", "films", "gives"
        ),
        fixed=["films", "gives"],
    )

    # Dangling nodes (studios without partners) all have this score and redistribute it uniformly,
    # so it is also the base score of every other studio.
    base, state = 1.0, None
    for _ in range(iterations):
        base = 1 - damping + damping * (metrics["alone"] or 0) * base
        update = partial(_update_scores, base=base, damping=damping)
        state = incidence_matrix.step(state, _compute_contributions, update, ["score"])
    scores = incidence_matrix.terms_with("influence", state, _get_scores)
    return scores.select(F.col("term").alias("studio"), "influence")


def studio_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score studios by their centrality in the co-production network rather than by their size.

    The scores are weighted PageRank with a mean of 1. ``partners`` counts distinct co-producers.
    """
    credits, studio_names = index_studios(read_credits(spark, data_dir))
    partner_counts = count_distinct_partners(credits.toDF("group", "member")).toDF(
        "studio", "partners"
    )
    scored = partner_counts.join(
        page_rank(credits, iterations, damping), "studio"
    ).join(studio_names, "studio")
    return scored.select(F.col("name").alias("studio"), "partners", "influence")
