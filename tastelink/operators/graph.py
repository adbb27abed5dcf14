"""Connected components and multi-hop neighborhoods in the set similarity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.operators.jaccard import SimilarityGraph
from tastelink.operators.overlap import to_adjacency_list, add_reversed_pairs
from tastelink.operators.skew import lookup_join, tiled_join
from tastelink.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked non-root `node` to its `root`, the minimum id in its component.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014). The edge list never grows, and a path graph converges in O(log n) steps.
    """
    edges = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    while True:
        edges = materialize(_small_star(materialize(_large_star(edges))))
        if _is_star_forest(edges):
            return edges


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbor, if smaller."""
    joined = lookup_join(
        edges, _min_neighbors(edges).toDF("root", "least"), "root", "left"
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum id among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = lookup_join(edges, _min_neighbors(edges), "node")
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    return (
        edges.unpivot([], ["node", "root"], "end", "id")
        .groupBy("id")
        .agg(
            (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("unsettled")
        )
        .where("unsettled")
        .isEmpty()
    )


def assign_clusters(graph: SimilarityGraph) -> DataFrame:
    """Return each owner's `cluster_id` (the minimum id in its component) and `cluster_size`."""
    roots = connected_components(graph.links).withColumnRenamed("node", "group_id")
    members = lookup_join(graph.groups, roots, "group_id", "left").select(
        "owner", F.coalesce("root", "group_id").alias("cluster_id")
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return graph.axis.named(lookup_join(members, sizes, "cluster_id"))


def reachable_neighbors(graph: SimilarityGraph, max_hops: int = 3) -> DataFrame:
    """Find every `neighbor_id` within `max_hops` edges of each owner.

    `hops` is the shortest path length. `strength` is the maximum product of Jaccard values along
    any path of at most `max_hops` edges. Paths are aggregated per pair after each hop. Traversal
    runs on groups of identical sets, since passing through a duplicate improves neither metric.
    """
    direct_paths = graph.links.selectExpr("a", "b", "1 AS hops", "jaccard AS strength")
    edges = add_reversed_pairs(graph.links.where(F.col("a") != F.col("b"))).select(
        F.col("a").alias("via"), "b", "jaccard"
    )
    paths = direct_paths
    for _ in range(max_hops - 1):
        outgoing_paths = add_reversed_pairs(paths).withColumnRenamed("b", "via")
        extended_paths = (
            tiled_join(outgoing_paths, edges, "via")
            .where(F.col("a") < F.col("b"))
            .select("a", "b", F.col("hops") + 1, F.col("strength") * F.col("jaccard"))
        )
        paths = materialize(
            direct_paths.union(extended_paths)
            .groupBy("a", "b")
            .agg(F.min("hops").alias("hops"), F.max("strength").alias("strength"))
        )
    return to_adjacency_list(graph.expand(paths), graph.axis)
