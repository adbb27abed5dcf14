"""Exact Jaccard similarity: pair scoring and a threshold-based all-pairs similarity join.

The join deduplicates identical sets, then applies prefix, length and position filters (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelink.config import SIMILARITY_THRESHOLD
from tastelink.functions.similarity import jaccard_from_counts
from tastelink.operators.copies import group_duplicate_sets, group_representatives
from tastelink.operators.overlap import (
    ITEMS,
    Axis,
    join_both_sides,
    count_shared_members,
    canonicalize_pairs,
    rename_for_side,
    set_sizes,
)
from tastelink.operators.skew import (
    cluster_by_key,
    lookup_join,
    tiled_join,
    with_row_number,
)
from tastelink.scratch import materialize

LARGEST_SORTED_SET = 200_000

CandidateSearch = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class SimilarityGraph:
    """A set similarity graph with one node per group of identical sets.

    A group of g duplicates represents g * (g - 1) / 2 pairs. Counts, clusters and unions are
    computed on the groups, and only `pairs` expands the duplicates.

    Attributes:
        sets: The (`owner`, `member`) rows that were compared.
        groups: `owner`, `n`, `group_id` and `copies` for every owner.
        links: Edges between similar groups `a` <= `b`, with `n_a`, `n_b`, `n_shared` and
            `jaccard`. A group with multiple owners has a self-loop.
    """

    axis: Axis
    sets: DataFrame
    groups: DataFrame
    links: DataFrame

    def where(self, condition: Column) -> SimilarityGraph:
        """Return a graph with only the links that satisfy `condition`."""
        return replace(self, links=self.links.where(condition))

    def pairs(self) -> DataFrame:
        """Return all similar owner pairs, smaller id first."""
        return self.axis.named(self.expand(self.links))

    def expand(self, links: DataFrame) -> DataFrame:
        """Expand group pairs into owner pairs, smaller id first."""
        owners = self.groups.select("group_id", "owner")
        with_owner_a = lookup_join(links, owners.toDF("a", "owner_a"), "a")
        pairs = (
            tiled_join(with_owner_a, owners.toDF("b", "owner_b"), "b")
            .where((F.col("a") != F.col("b")) | (F.col("owner_a") < F.col("owner_b")))
            .withColumns({"a": F.col("owner_a"), "b": F.col("owner_b")})
        )
        return canonicalize_pairs(pairs.select(*links.columns))

    def among(self, pairs: DataFrame) -> DataFrame:
        """Keep the given pairs that appear as-is in `pairs()`, using a semi join on group ids."""
        ordered = self.axis.unnamed(pairs).where("a < b")
        with_groups = join_both_sides(
            ordered, self.groups.select("owner", "group_id")
        ).selectExpr(
            "*",
            "least(group_id_a, group_id_b) AS low",
            "greatest(group_id_a, group_id_b) AS high",
        )
        links = self.links.selectExpr("a AS low", "b AS high")
        matched = lookup_join(with_groups, links, ["low", "high"], "left_semi")
        return self.axis.named(matched).select(*pairs.columns)

    def counted_links(self) -> DataFrame:
        """Return the links with group sizes `copies_a`, `copies_b` and pair count `n_pairs`."""
        copies_a = F.col("copies_a")
        copies_b = F.col("copies_b")
        within_group = F.shiftright(copies_a * (copies_a - 1), 1)
        n_pairs = F.when(F.col("a") == F.col("b"), within_group).otherwise(
            copies_a * copies_b
        )
        links = join_both_sides(self.links, self.groups.select("owner", "copies"))
        return links.withColumn("n_pairs", n_pairs)


def similarity_graph(
    interactions: DataFrame,
    axis: Axis = ITEMS,
    threshold: float = SIMILARITY_THRESHOLD,
    min_shared: int = 1,
    search: CandidateSearch | None = None,
) -> SimilarityGraph:
    """Link the sets that share at least `min_shared` members and meet the Jaccard `threshold`.

    `interactions` must be unique by user and item. `search` takes the sets and the (`owner`, `n`)
    rows to search, and returns distinct candidate pairs (`a`, `b`, `n_a`, `n_b`). The default has
    no false negatives. Every candidate is verified, so no search can introduce false positives.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    search = search or partial(
        prefix_candidates, threshold=threshold, min_shared=min_shared
    )
    # Cluster by owner so per-set aggregations shuffle one row per set instead of one per member.
    sets = materialize(
        cluster_by_key(axis.sets(interactions), "owner").sortWithinPartitions("owner")
    )
    groups = group_duplicate_sets(sets)
    nodes = group_representatives(groups).where(F.col("n") >= min_shared)

    sizes = nodes.select("owner", "n")
    group_pairs = count_shared_members(
        search(sets, sizes), lookup_join(sets, sizes, "owner")
    )
    group_pairs = group_pairs.where(F.col("n_shared") >= min_shared)
    self_loops = nodes.where(F.col("copies") > 1).select(
        "owner", "owner", "n", "n", "n"
    )
    links = filter_similar(_with_jaccard(group_pairs.union(self_loops)), threshold)
    return SimilarityGraph(axis, sets, groups, materialize(links))


def prefix_candidates(
    sets: DataFrame, owners: DataFrame, threshold: float, min_shared: int = 1
) -> DataFrame:
    """Find candidate pairs among `owners` that could meet the threshold; `a` is the smaller set.

    With members sorted by ascending frequency, two similar sets must have overlapping prefixes.
    Joining only on prefix members skips the frequent members that would otherwise produce a
    near-Cartesian product.
    """
    ordered = _order_members_by_frequency(sets, owners)
    overlap_ratio = threshold / (1 + threshold)

    def overlap_predicate(remaining: str, ratio: float, size: str) -> str:
        return f"{remaining} >= greatest({min_shared}, {size} * {ratio * (1 - 1e-12)}D)"

    prefixes_b = materialize(
        ordered.where(overlap_predicate("remaining", threshold, "n"))
    )
    prefixes_a = prefixes_b.where(
        overlap_predicate("remaining", overlap_ratio, "2 * n")
    )
    return (
        tiled_join(
            rename_for_side(prefixes_a, "a", "member"),
            rename_for_side(prefixes_b, "b", "member"),
            "member",
        )
        .where("n_a < n_b OR (n_a = n_b AND a < b)")
        .where(
            overlap_predicate(
                "least(remaining_a, remaining_b)", overlap_ratio, "(n_a + n_b)"
            )
        )
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )


def _order_members_by_frequency(sets: DataFrame, owners: DataFrame) -> DataFrame:
    """Return members with `remaining`, their inclusive suffix length in ascending frequency order.

    Sets too large to sort in one task are numbered across multiple tasks.
    """
    frequencies = sets.groupBy("member").agg(F.count("*").alias("frequency"))
    members = lookup_join(lookup_join(sets, owners, "owner"), frequencies, "member")
    order = ["frequency", "member"]
    is_large = F.col("n") > LARGEST_SORTED_SET
    position = F.row_number().over(Window.partitionBy("owner").orderBy(*order))
    numbered = members.where(~is_large).withColumn("position", position)
    if not owners.where(is_large).isEmpty():
        large_sets = materialize(members.where(is_large))
        numbered = numbered.unionByName(with_row_number(large_sets, ["owner"], order))
    return numbered.selectExpr("owner", "member", "n", "n - position + 1 AS remaining")


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    counts = F.col("n_shared"), F.col("n_a"), F.col("n_b")
    return pairs.withColumn("jaccard", jaccard_from_counts(*counts))


def filter_similar(
    pairs: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the pairs whose `jaccard` is at or above the threshold."""
    return pairs.where(F.col("jaccard") >= threshold)


def score_pairs(
    pairs: DataFrame, interactions: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Add `n_a`, `n_b`, `n_shared`, `jaccard` and `is_similar` to distinct `item_a` < `item_b`.

    Unknown items are treated as having an empty user set.
    """
    sets = ITEMS.sets(interactions)
    sizes = materialize(set_sizes(sets))
    sized_pairs = join_both_sides(ITEMS.unnamed(pairs), sizes, "left").fillna(
        0, ["n_a", "n_b"]
    )
    counts = count_shared_members(
        sized_pairs, lookup_join(sets, sizes, "owner")
    ).select("a", "b", "n_shared")
    scored = _with_jaccard(
        sized_pairs.join(counts, ["a", "b"], "left").fillna(0, ["n_shared"])
    )
    is_similar = F.coalesce(F.col("jaccard") >= threshold, F.lit(False))
    return ITEMS.named(scored.withColumn("is_similar", is_similar))
