"""Top-k nearest neighbors of each user or item, by rating correlation or Jaccard similarity."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.config import DEFAULT_TOP_N, TEXTBOOK, Settings
from tastelink.functions.similarity import jaccard_from_counts, rating_origin
from tastelink.functions.tiles import PairSums, top_k_per_group
from tastelink.operators.blockbusters import HotKeySplit
from tastelink.operators.correlation import (
    top_k_selector,
    top_k_neighbors,
    to_weighted_neighbors,
    attach_pair_weights,
)
from tastelink.operators.overlap import ITEMS, Axis, rename_for_side, set_sizes
from tastelink.operators.products import SparseProduct, multiply, with_anchors
from tastelink.operators.skew import lookup_join, filter_by_keys, tiled_join, top_k
from tastelink.scratch import drop_materialized, materialize


def best_neighbors(
    ratings: DataFrame, axis: Axis, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Return the `settings.k` most positively correlated neighbors of each user or item."""
    return neighbors_and_sets(ratings, axis, settings)[0]


def neighbors_and_sets(
    ratings: DataFrame, axis: Axis, settings: Settings = TEXTBOOK
) -> tuple[DataFrame, DataFrame]:
    """Return `best_neighbors` and the axis's sets, reusing any copy materialized by `member`."""
    sets = axis.sets(ratings, "rating")
    if hot_key_split := HotKeySplit.find(sets, rating_origin()):
        weights = (
            _positive_weights(hot_key_split.product(), axis, settings)
            .unionByName(_partners_by_pattern(hot_key_split, ratings, axis, settings))
            .groupBy(axis.owner, "neighbor_id", "n_shared")
            .agg(F.max("weight").alias("weight"))
        )
    else:
        sets = with_anchors(sets, rating_origin())
        weights = _positive_weights(multiply(sets, sets), axis, settings)
    ranked = top_k_neighbors(weights, [axis.owner], settings.k)
    neighbors = ranked.select(axis.owner, "rank", "neighbor_id", "weight", "n_shared")
    return neighbors, sets.select("owner", "member", "rating")


def _positive_weights(
    product: SparseProduct, axis: Axis, settings: Settings
) -> DataFrame:
    def compute_weights(batch: SparseProduct) -> DataFrame:
        sums = batch.pairs(top_k_selector(settings, signed=False), settings.min_overlap)
        return to_weighted_neighbors(sums, axis, settings).where("weight > 0")

    return product.in_passes(compute_weights)


def _partners_by_pattern(
    riders: HotKeySplit, ratings: DataFrame, axis: Axis, settings: Settings
) -> DataFrame:
    """Compute exact weights covering each owner's top neighbors among those sharing only hot keys.

    Owners with identical hot-key ratings form a `pattern`, identified by its largest owner id, and
    rank these neighbors identically. An owner is resolved once `k` of its pattern's candidates
    share only hot keys with it. The remaining owners are retried with a longer candidate list.
    """
    hot_ratings = riders.owners.withColumn("ratings", F.array(*riders.columns))
    hot_ratings = hot_ratings.where(
        F.size(F.array_compact("ratings")) >= settings.min_overlap
    )
    hot_ratings = hot_ratings.withColumn("key", F.xxhash64("ratings"))
    pattern_ids = hot_ratings.groupBy("key", "ratings").agg(
        F.max("owner").alias("pattern")
    )
    owners = materialize(lookup_join(hot_ratings, pattern_ids, ["key", "ratings"]))

    pending = owners.select(F.col("owner").alias(axis.owner), "pattern")
    results, length = [], 2 * settings.k
    while not (results and pending.isEmpty()):
        representatives = filter_by_keys(
            owners.where("owner = pattern"), "pattern", pending
        )
        top_owners = top_k(owners, ["pattern"], [F.desc("owner")], length + 1)
        product = multiply(
            riders.cells_of(representatives), riders.cells_of(top_owners)
        )
        weights = _positive_weights(product, axis, replace(settings, k=length))
        neighbors = materialize(
            top_k_neighbors(weights, [axis.owner], length).selectExpr(
                f"{axis.owner} AS pattern",
                "neighbor_id",
                "n_shared AS n_riders",
                "rank",
            )
        )
        # Add each pattern's representative, which is excluded from its own neighbor list.
        candidates = lookup_join(pending, neighbors, "pattern").unionByName(
            pending.withColumn("neighbor_id", F.col("pattern")),
            allowMissingColumns=True,
        )
        results.append(
            materialize(attach_pair_weights(candidates, ratings, axis, settings))
        )
        hot_only_counts = (
            results[-1].where("n_shared = n_riders").groupBy(axis.owner).count()
        )
        pending = filter_by_keys(
            pending, "pattern", neighbors.where(F.col("rank") == length)
        )
        resolved = hot_only_counts.where(F.col("count") >= settings.k)
        pending = materialize(pending.join(resolved, axis.owner, "left_anti"))
        length = 4 * length
    weights = reduce(DataFrame.unionByName, results).where("weight > 0")
    return weights.select(axis.owner, "neighbor_id", "weight", "n_shared")


def top_k_jaccard_neighbors(
    interactions: DataFrame, k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each item's top `k` neighbors by exact Jaccard (no threshold); larger ids win ties.

    The product skips pairs that share only highly active users. For a given overlap, items with the
    smallest user sets score highest, so only `k` + 1 of them are needed as candidates.
    """
    sets = materialize(ITEMS.sets(interactions))
    # Store set sizes in the rating column so both sizes can be recovered from a pair's sums.
    sized_sets = lookup_join(
        sets, set_sizes(sets).selectExpr("owner", "double(n) AS rating"), "owner"
    )
    sized_sets = materialize(sized_sets)
    drop_materialized(sets)
    if hot_key_split := HotKeySplit.find(sized_sets, F.lit(0.0)):
        product = hot_key_split.product()
        hot_key_pairs = _smallest_by_pattern(hot_key_split, k + 1)
    else:
        entries = with_anchors(sized_sets)
        product = multiply(entries, entries)
        hot_key_pairs = _smallest_by_anchor(entries, k + 1)

    def select_top_pairs(batch: SparseProduct) -> DataFrame:
        sizes = (f"rint(sum_{side} / n_shared) AS n_{side}" for side in "ab")
        return batch.pairs(top_k_per_group(_jaccard_array, k)).selectExpr(
            *"ab", *sizes, "n_shared"
        )

    product_pairs = product.in_passes(select_top_pairs)
    jaccard = jaccard_from_counts(F.col("n_shared"), F.col("n_a"), F.col("n_b"))
    order = [jaccard.desc(), F.desc("b")]
    # A pair appears at most twice (once per source), so one shuffle can both deduplicate and rank.
    candidates = (
        top_k(
            product_pairs.union(hot_key_pairs.select(*product_pairs.columns)).where(
                "a <> b"
            ),
            ["a"],
            order,
            2 * k,
        )
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.max("n_shared").alias("n_shared"))
    )
    ranked = top_k(candidates, ["a"], order, k).withColumn("jaccard", jaccard)
    return ranked.selectExpr(
        "a AS item_id", "rank", "b AS neighbor_id", "n_shared", "jaccard"
    )


def _jaccard_array(sums: PairSums) -> np.ndarray:
    n_shared = sums["n_shared"]
    union_size = np.rint((sums["sum_a"] + sums["sum_b"]) / n_shared) - n_shared
    return np.where(sums["a"] != sums["b"], n_shared / union_size, np.nan)


def _smallest_by_anchor(entries: DataFrame, length: int) -> DataFrame:
    anchors = entries.where("member = anchor").selectExpr(
        "owner", "member", "rating AS n"
    )
    smallest = top_k(anchors, ["member"], [F.col("n"), F.desc("owner")], length)
    join_sides = rename_for_side(anchors, "a", "member"), rename_for_side(
        smallest, "b", "member"
    ).hint("merge")
    return lookup_join(*join_sides, "member").withColumn("n_shared", F.lit(1))


def _smallest_by_pattern(riders: HotKeySplit, length: int) -> DataFrame:
    """Pair items with the smallest sets overlapping their `pattern`, a bitmask of hot-key users."""
    bitmask = " + ".join(
        f"if({name} IS NULL, 0, {2**bit})" for bit, name in enumerate(riders.columns)
    )
    owners = riders.owners.selectExpr(
        "owner", f"coalesce({', '.join(riders.columns)}) AS n", f"{bitmask} AS pattern"
    ).where("pattern > 0")

    def explode_bits(df: DataFrame, side: str) -> DataFrame:
        bit = F.explode(F.lit(list(range(len(riders.columns))))).alias("bit")
        df = df.select("*", bit).where("bit_get(pattern, bit) = 1")
        return materialize(rename_for_side(df, side, "bit"))

    smallest = top_k(owners, ["pattern"], [F.col("n"), F.desc("owner")], length)
    candidates = (
        tiled_join(
            explode_bits(owners.select("pattern").distinct(), "a"),
            explode_bits(smallest, "b"),
            "bit",
        )
        .where("pattern_a & pattern_b & (shiftleft(1, bit) - 1) = 0")
        .withColumn("n_shared", F.expr("bit_count(pattern_a & pattern_b)"))
    )
    neighbors = top_k(
        candidates, ["pattern_a", "n_shared"], [F.col("n_b"), F.desc("b")], length
    )
    return lookup_join(rename_for_side(owners, "a"), neighbors, "pattern_a")
