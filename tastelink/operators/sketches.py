"""Fixed-size sketches of item audiences, for estimating intersections and unions.

A theta sketch keeps the smallest hashes of a set. It is exact up to its nominal size and merges
map-side, so a very popular item's sketch is no larger and no harder to build than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.operators.jaccard import SimilarityGraph
from tastelink.operators.overlap import ITEMS, join_both_sides, add_reversed_pairs
from tastelink.operators.skew import lookup_join

# 2^10 hashes put the standard error of a Jaccard estimate below 0.016.
OVERLAP_LOG_SIZE = 10
# 2^13 hashes put the relative standard error of a distinct count near 1.1%.
REACH_LOG_SIZE = 13


def audience_sketches(df: DataFrame, log_size: int = OVERLAP_LOG_SIZE) -> DataFrame:
    """Build a theta `sketch` of each item's users. Duplicate rows do not affect the result."""
    return df.groupBy("item_id").agg(
        F.theta_sketch_agg("user_id", log_size).alias("sketch")
    )


def estimate_jaccard(
    pairs: DataFrame, sketches: DataFrame, log_size: int = OVERLAP_LOG_SIZE
) -> DataFrame:
    """Compute a Jaccard `estimate` for each item pair for which both sketches exist.

    The estimate is the fraction of the union's sampled users that are in both audiences, so it is
    exactly 1 for identical audiences.
    """
    joined = join_both_sides(
        ITEMS.unnamed(pairs), sketches.withColumnRenamed("item_id", "owner")
    )
    union = F.theta_union("sketch_a", "sketch_b", log_size)
    intersection = F.theta_intersection(
        F.theta_intersection("sketch_a", "sketch_b"), union
    )
    estimate = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    return ITEMS.named(joined.select("a", "b", estimate.alias("estimate")))


def neighborhood_reach(
    graph: SimilarityGraph, log_size: int = REACH_LOG_SIZE
) -> DataFrame:
    """Return each owner's exact `n_neighbors` and estimated `reach`.

    Reach is the number of distinct members across the owner and its neighbours.
    """
    nodes = graph.groups.where(F.col("owner") == F.col("group_id"))
    sketches = graph.sets.groupBy("owner").agg(
        F.theta_sketch_agg("member", log_size).alias("sketch")
    )
    node_sketches = nodes.join(sketches, "owner").select(
        F.col("owner").alias("b"), "copies", "sketch"
    )
    edges = add_reversed_pairs(
        graph.links.select("a", "b").where(F.col("a") != F.col("b"))
    )
    per_group = (
        lookup_join(edges.union(nodes.select("owner", "owner")), node_sketches, "b")
        .groupBy(F.col("a").alias("group_id"))
        .agg(
            (F.sum("copies") - 1).alias("n_neighbors"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", log_size)).alias(
                "reach"
            ),
        )
    )
    per_owner = lookup_join(graph.groups, per_group, "group_id")
    return graph.axis.named(per_owner.select("owner", "n_neighbors", "reach"))
