"""Group owners with identical sets, without pairwise comparison."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelink.operators.skew import lookup_join
from tastelink.scratch import materialize


def group_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return each `owner` with its set size `n`, `group_id` and group size `copies`.

    `group_id` is the minimum owner with an identical set. Sets are grouped by an order-independent
    128-bit fingerprint, then verified member by member. On a hash collision, the grouping is
    retried with a new seed.
    """
    for seed in itertools.count():
        groups = materialize(_group_by_fingerprint(sets, seed))
        if _groups_are_exact(sets, groups):
            return groups


def group_representatives(groups: DataFrame) -> DataFrame:
    """Return the minimum `owner` of each group, with its set size `n` and group size `copies`."""
    return groups.where(F.col("owner") == F.col("group_id")).select(
        "owner", "n", "copies"
    )


def _fingerprint(seed: int) -> Column:
    return F.bit_xor(F.xxhash64(F.lit(seed), "member"))


def _group_by_fingerprint(sets: DataFrame, seed: int) -> DataFrame:
    fingerprints = sets.groupBy("owner").agg(
        F.count("*").alias("n"),
        _fingerprint(2 * seed).alias("high"),
        _fingerprint(2 * seed + 1).alias("low"),
    )
    groups = fingerprints.groupBy("high", F.col("low").alias("group_low")).agg(
        F.min("owner").alias("group_id"), F.count("*").alias("copies")
    )
    return (
        lookup_join(fingerprints, groups, "high")
        .where(F.col("low") == F.col("group_low"))
        .select("owner", "n", "group_id", "copies")
    )


def _groups_are_exact(sets: DataFrame, groups: DataFrame) -> bool:
    """Return whether all owners in each group have exactly the same members."""
    return (
        lookup_join(sets, groups.where(F.col("copies") > 1), "owner")
        .groupBy("group_id", "copies", "member")
        .count()
        .where(F.col("count") != F.col("copies"))
        .isEmpty()
    )
