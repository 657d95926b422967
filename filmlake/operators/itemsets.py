"""Frequent itemset mining with a sum over matching baskets, which ``FPGrowth`` does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join
from filmlake.operators.reshape import union_all
from filmlake.sources.scratch import materialize, materialize_and_measure


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the itemsets that occur in at least ``min_baskets`` baskets.

    ``basket_items`` holds distinct rows of ``basket, item``, each with its basket's ``value``. The
    result has the sorted ``items`` as ``(item, baskets)`` structs, the number of ``baskets`` that
    contain all of them, and the ``total`` of those baskets' values.

    Infrequent items are pruned and identical baskets merged first. Itemsets are then extended by
    one item per iteration, and only frequent itemsets are extended further.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    sorted_items = F.sort_array(F.collect_list(F.struct("item", "baskets")))
    prefixes = materialize(
        lookup_join(
            basket_items, item_counts.filter(F.col("baskets") >= min_baskets), "item"
        )
        .groupBy("basket", "value")
        .agg(sorted_items.alias("later"))
        .groupBy("later")
        .agg(F.count("*").alias("baskets"), F.sum("value").alias("total"))
        .withColumn("items", F.slice("later", 1, 0))
    )
    levels = []
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("later").alias("index", "next")
        ).select(
            F.array_append("items", F.col("next")).alias("items"),
            F.slice("later", F.col("index") + 2, F.size("later")).alias("later"),
            "baskets",
            "total",
        )
        totals = candidates.groupBy("items").agg(
            *[F.sum(c).alias(c) for c in ("baskets", "total")]
        )
        frequent, metrics = materialize_and_measure(
            totals.filter(F.col("baskets") >= min_baskets), sets=F.count("*")
        )
        levels.append(frequent)
        # A frequent set of k + 1 items has k + 1 frequent subsets of k items.
        if metrics["sets"] <= len(levels):
            return union_all(levels)
        prefixes = lookup_join(
            candidates, frequent.select("items"), "items", "left_semi"
        )
