"""Co-occurrence of members in groups, computed without a full self-join of large groups.

Inputs are distinct rows of ``group, member``. Each member's largest group is excluded from the
join. Two members that share two or more groups still co-occur in one of their other groups, and a
single lookup checks the excluded one. So one huge group yields no pairs at all, and members of two
huge groups are paired only if they belong in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.joins import lookup_join, salted_join
from filmlake.operators.reshape import union_with_label
from filmlake.sources.scratch import materialize

# Groups up to this size are self-joined directly, which takes linear work.
NARROW = 16


def _with_group_sizes(memberships: DataFrame, *member_cols: str) -> DataFrame:
    """Add the group size as ``width``, and each member's largest group as a ``widest`` struct."""
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("width"))
    with_sizes = lookup_join(memberships, group_sizes, "group")
    largest_groups = with_sizes.groupBy(*member_cols).agg(
        F.max(F.struct("width", "group")).alias("widest")
    )
    return materialize(lookup_join(with_sizes, largest_groups, member_cols))


def _exclude_largest_group(with_sizes: DataFrame, name: str) -> DataFrame:
    remaining = with_sizes.filter(F.col("group") != F.col("widest.group"))
    return remaining.select(
        "group",
        "width",
        F.col("member").alias(name),
        F.col("widest").alias(f"{name}_widest"),
    )


def _meetings(left: DataFrame, right: DataFrame) -> DataFrame:
    return salted_join(left, right, ["group"], size="width", spread_by="a")


def _add_shared_largest_groups(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    # Of the two excluded groups, only the smaller can contain both members.
    smaller_group = F.least("a_widest", "b_widest")["group"].alias("group")
    shared_largest = pairs.select("a", "b", smaller_group).distinct()
    for side, name in ((left, "a"), (right, "b")):
        members = side.select(F.col("member").alias(name), "group")
        shared_largest = lookup_join(
            shared_largest, members, [name, "group"], "left_semi"
        )
    return pairs.select("a", "b", "group").unionByName(shared_largest)


def find_shared_groups(memberships: DataFrame) -> DataFrame:
    """Return ``a, b, group`` with ``a < b`` for all shared groups of pairs sharing at least two.

    Some pairs that share only one group are returned as well.
    """
    with_sizes = _with_group_sizes(memberships, "member")
    pairs = _meetings(
        _exclude_largest_group(with_sizes, "a"), _exclude_largest_group(with_sizes, "b")
    )
    return _add_shared_largest_groups(
        pairs.filter(F.col("a") < F.col("b")), with_sizes, with_sizes
    )


def find_shared_groups_between(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like ``find_shared_groups``, but pair ``a`` from ``left`` with ``b`` from ``right``."""
    with_sizes = _with_group_sizes(
        union_with_label({"a": left, "b": right}, "side"), "member", "side"
    )
    left, right = (with_sizes.filter(F.col("side") == side) for side in "ab")
    pairs = _meetings(
        _exclude_largest_group(left, "a"), _exclude_largest_group(right, "b")
    )
    return _add_shared_largest_groups(pairs, left, right)


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Return ``member, partners``: the exact number of other members sharing a group with each.

    Members with the same set of large groups have the same signature (``kind``) and the same
    partners in those groups, so these are counted once per signature. A signature's largest group
    is counted from its size alone. Only partners from small groups are enumerated.
    """
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("width"))
    with_sizes = materialize(lookup_join(memberships, group_sizes, "group"))
    is_large = F.col("width") > NARROW
    # Two 64-bit hashes fingerprint a set of groups without collecting it.
    hashes = [
        F.bit_xor(F.when(is_large, F.xxhash64(F.lit(seed), "group")))
        for seed in range(2)
    ]
    members = materialize(
        with_sizes.groupBy("member").agg(
            F.concat_ws(" ", *hashes).alias("kind"),
            F.max(F.when(is_large, F.struct("width", "group"))).alias("widest"),
        )
    )
    with_signatures = lookup_join(with_sizes, members, "member")
    signatures = materialize(
        with_signatures.filter(is_large)
        .groupBy("group", "width", "kind", "widest")
        .count()
    )
    partner_signatures = signatures.select(
        "group", "width", F.col("kind").alias("b"), "count"
    )

    def drop_largest_group_partners(pairs: DataFrame) -> DataFrame:
        return lookup_join(
            pairs, partner_signatures.select("b", "group"), ["b", "group"], "left_anti"
        )

    signature_pairs = _meetings(
        _exclude_largest_group(signatures.withColumnRenamed("kind", "member"), "a"),
        partner_signatures,
    )
    outside_largest = materialize(
        drop_largest_group_partners(
            signature_pairs.select("a", "b", "count", "a_widest.group").distinct()
        )
    )

    small_groups = with_signatures.filter(~is_large)
    small_group_pairs = (
        small_groups.join(
            small_groups.select("group", "member", "kind").toDF(
                "group", "partner", "b"
            ),
            "group",
        )
        .filter(F.col("member") != F.col("partner"))
        .select("member", "partner", F.col("kind").alias("a"), "b", "widest.group")
    )
    small_only_pairs = lookup_join(
        drop_largest_group_partners(small_group_pairs.distinct()),
        outside_largest,
        ["a", "b"],
        "left_anti",
    )
    signature_totals = outside_largest.groupBy(F.col("a").alias("kind")).agg(
        F.sum("count").alias("beyond")
    )
    large_group_partners = F.zeroifnull(F.col("widest.width") - 1) + F.zeroifnull(
        "beyond"
    )
    counts = lookup_join(members, signature_totals, "kind", "left").select(
        "member", large_group_partners.alias("some")
    )
    counts = counts.union(small_only_pairs.select("member", F.lit(1)))
    return counts.groupBy("member").agg(F.sum("some").alias("partners"))
