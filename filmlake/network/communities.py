"""Studio community detection using label propagation driven by modularity gain."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.network.structure import index_studios, read_credits
from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all
from filmlake.operators.sizing import has_hot_key, sized_tasks, estimate_num_partitions
from filmlake.sources.buckets import Buckets
from filmlake.sources.scratch import (
    materialize,
    materialize_and_measure,
    materialize_bucketed,
)

# Studios up to this weighted degree have few enough neighbouring communities to enumerate them all.
LIGHT_WEIGHT = 128

_STUDIO_COLUMNS = ["studio", "films", "weight", "widest"]
_CANDIDATE_COLUMNS = [*_STUDIO_COLUMNS, "stays", "option", "option_volume"]


class CommunityAssignment(NamedTuple):
    """Studios with a community ``label``, and the tables and metrics derived from the labels."""

    studios: DataFrame
    #: Credits with their studio's statistics and its community's ``volume`` (total degree).
    credits: DataFrame
    #: ``id, option, option_volume, links``: the studio count per film and community.
    present: DataFrame
    total_weight: float
    modularity: float
    #: Whether the credits are bucketed by film, which allows joins without a shuffle.
    bucketed: bool

    def by_film(
        self, df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        if self.bucketed:
            return df.join(lookup.hint("merge"), "id", how)
        return lookup_join(df, lookup, "id", how)


def initialize_labels(credits: DataFrame) -> DataFrame:
    """Compute studio statistics and label each studio with its ``widest`` film (most studios)."""
    partner_counts = credits.groupBy("id").agg((F.count("*") - 1.0).alias("partners"))
    return (
        lookup_join(credits, partner_counts, "id")
        .groupBy("studio")
        .agg(
            F.count("*").alias("films"),
            F.sum("partners").alias("weight"),
            F.max(F.struct("partners", "id"))["id"].alias("widest"),
        )
        .withColumn("label", F.col("widest"))
    )


def evaluate_assignment(
    credits: DataFrame, studios: DataFrame, buckets: Buckets | None = None
) -> CommunityAssignment:
    """Materialize the labelled studios and compute their modularity.

    Pass ``buckets`` only if no film is a hot key.
    """
    studios = materialize(studios)
    volume = F.col("volume")
    volumes, metrics = materialize_and_measure(
        studios.groupBy("label").agg(F.sum("weight").alias("volume")),
        weight=F.sum(volume),
        squares=F.sum(volume * volume),
    )
    labelled_credits = lookup_join(
        credits, lookup_join(studios, volumes, "label"), "studio"
    )
    if buckets:
        labelled_credits = materialize_bucketed(
            buckets.align(labelled_credits), buckets
        )
    else:
        labelled_credits = materialize(labelled_credits)
    studio_counts = labelled_credits.groupBy("id", "label", "volume").count()
    film_communities = studio_counts.toDF("id", "option", "option_volume", "links")
    film_communities = film_communities if buckets else materialize(film_communities)
    internal_weight = film_communities.agg(
        F.sum(F.col("links") * (F.col("links") - 1.0))
    ).first()[0]
    total_weight = metrics["weight"] or 0.0
    modularity = (
        total_weight
        and internal_weight / total_weight - metrics["squares"] / total_weight**2
    )
    return CommunityAssignment(
        studios,
        labelled_credits,
        film_communities,
        total_weight,
        modularity,
        bool(buckets),
    )


def select_best_moves(now: CommunityAssignment, one_way: bool = False) -> DataFrame:
    """Give each studio the label with the highest modularity gain, assuming no other studio moves.

    Gains count the edges from all shared films. A community adjacent to a studio only through its
    widest film can be the best move only if it is the smallest with that studio count in the film.
    Candidates from that film are therefore pruned to the two smallest per count, at least one of
    which is not the studio's current community.
    With ``one_way``, a studio may only move to a community that is larger than its own.
    """
    volume_window = Window.partitionBy("id", "links").orderBy(
        "option_volume", F.desc("option")
    )
    ranked_candidates = now.present.withColumn(
        "place", F.row_number().over(volume_window)
    )
    is_larger = F.struct("option_volume", "option") >= F.struct("volume", "label")
    allowed = is_larger if one_way else F.lit(True)

    is_current = F.col("stays")
    weight = F.col("weight")
    volume_without_studio = F.col("option_volume") - F.when(
        is_current, weight
    ).otherwise(0)
    gain = F.col("links") - weight * volume_without_studio / now.total_weight
    # Exclude self-loops: a studio is counted once in each of its own films.
    gain -= F.when(is_current, F.col("films")).otherwise(0)
    best_label = F.max(F.struct(gain, is_current, "option"))["option"].alias("label")
    candidate_dfs = [
        count_links(now, ranked_candidates, allowed)
        for count_links in (_count_light_studio_links, _count_heavy_studio_links)
    ]
    return union_all(
        df.groupBy(*_STUDIO_COLUMNS).agg(best_label) for df in candidate_dfs
    )


def _count_light_studio_links(
    now: CommunityAssignment, offers: DataFrame, allowed: Column
) -> DataFrame:
    """Count ``links`` per low-degree studio and candidate community in one shuffle by studio."""
    is_current = F.col("option") == F.col("label")
    is_candidate = (F.col("id") != F.col("widest")) | (F.col("place") <= 2) | is_current
    return (
        now.by_film(now.credits.filter(F.col("weight") <= LIGHT_WEIGHT), offers)
        .filter(allowed & (is_candidate | (F.col("films") > 1)))
        .withColumns({"stays": is_current, "offered": is_candidate})
        .repartition("studio")
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.sum("links").alias("links"), F.bool_or("offered").alias("offered"))
        .filter("offered")
    )


def _count_heavy_studio_links(
    now: CommunityAssignment, offers: DataFrame, allowed: Column
) -> DataFrame:
    """Count ``links`` per high-degree studio and candidate community.

    Each studio's work is spread across tasks, and its widest film is never fully expanded.
    """
    credits = now.credits.filter(F.col("weight") > LIGHT_WEIGHT)
    is_widest = F.col("id") == F.col("widest")
    label = F.col("label")
    widest_credits = credits.filter(is_widest)
    zero_links = {"links": F.lit(0)}
    candidate_dfs = [
        now.by_film(credits.filter(~is_widest), now.present),
        now.by_film(
            widest_credits, offers.filter("place <= 2").drop("place")
        ).withColumns(zero_links),
        widest_credits.withColumns(
            {"option": label, "option_volume": F.col("volume"), **zero_links}
        ),
    ]
    candidates = (
        union_all(candidate_dfs)
        .filter(allowed)
        .withColumn("stays", F.col("option") == label)
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(F.sum("links").alias("links"))
    )
    widest_communities = now.by_film(
        now.present, widest_credits.select("id").distinct(), "left_semi"
    )
    widest_links = widest_communities.select("id", "option", "links").toDF(
        "widest", "option", "more_links"
    )
    joined = lookup_join(candidates, widest_links, ["widest", "option"], "left")
    return joined.withColumn("links", F.col("links") + F.zeroifnull("more_links"))


def find_communities(credits: DataFrame, tolerance: float) -> DataFrame:
    """Return ``studio, films, label`` once two passes improve modularity by at most ``tolerance``.

    Updates are synchronous, so every other pass only allows moves to larger communities. Pairs of
    studios would otherwise keep swapping labels. A pass that lowers modularity is discarded.
    """
    buckets = None
    if not has_hot_key([(credits, F.col("id"))]):
        buckets = Buckets(
            "id", estimate_num_partitions(credits.sparkSession, credits.count())
        )
    with sized_tasks(credits):
        best = evaluate_assignment(credits, initialize_labels(credits), buckets)
        while best.total_weight:
            previous_modularity = best.modularity
            for one_way in (True, False):
                proposed = evaluate_assignment(
                    credits, select_best_moves(best, one_way), buckets
                )
                best = proposed if proposed.modularity > best.modularity else best
            if best.modularity - previous_modularity <= tolerance:
                break
    return best.studios.select("studio", "films", "label")


def studio_communities(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Detect communities of studios that mostly co-produce with each other.

    Each community is named after its lexicographically first studio. The result is deterministic.
    """
    credits, studio_names = index_studios(read_credits(spark, data_dir))
    assignments = find_communities(credits, tolerance).join(studio_names, "studio")
    studios = materialize(
        assignments.select(F.col("name").alias("studio"), "films", "label")
    )
    communities = studios.groupBy("label").agg(
        F.min("studio").alias("community"), F.count("*").alias("community_size")
    )
    return lookup_join(studios, communities, "label").drop("label")
