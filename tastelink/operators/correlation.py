"""Rating correlations between users or between items."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.config import DEFAULT_TOP_N, Centering, Settings
from tastelink.functions.numbers import WEIGHT_DECIMALS, rounded_sort_key
from tastelink.functions.similarity import (
    correlation_array,
    moment_sums,
    rating_origin,
    with_correlations,
)
from tastelink.functions.tiles import PairSelector, PairSums, top_k_per_group
from tastelink.operators.overlap import (
    ITEMS,
    USERS,
    Axis,
    to_adjacency_list,
    join_both_sides,
    set_sizes,
    shared_members,
)
from tastelink.operators.products import multiply, with_anchors
from tastelink.operators.skew import lookup_join, top_k
from tastelink.scratch import materialize


def rating_similarity(
    ratings: DataFrame, axis: Axis, min_overlap: int = 2
) -> DataFrame:
    """Compute `n_shared`, `pearson`, `weight_ab` and `weight_ba` for all correlated pairs.

    The smaller id comes first, and `weight_ab` is the directed weight from that id to the other.
    """

    def select_unique_pairs(sums: PairSums) -> np.ndarray:
        return np.flatnonzero(sums["a"] < sums["b"])

    sets = with_anchors(axis.sets(ratings, "rating"), rating_origin())
    # Use one pass to avoid materializing the pairs, which can be larger than all replicated pages.
    sums = multiply(sets, sets).pairs(select_unique_pairs, min_overlap).where("a < b")
    return _similarity(sums, axis, min_overlap)


def user_similarity(ratings: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Compute pairwise user correlations over co-rated items."""
    return rating_similarity(ratings, USERS, min_overlap)


def item_similarity(ratings: DataFrame, min_overlap: int = 2) -> DataFrame:
    """Compute pairwise item correlations over the users who rated both items."""
    return rating_similarity(ratings, ITEMS, min_overlap)


def co_ratings(ratings: DataFrame, axis: Axis, pairs: DataFrame) -> DataFrame:
    """Return `rating_a` and `rating_b` for each shared member of each given pair.

    The set sizes `n_a` and `n_b` are computed unless `pairs` already contains them.
    """
    sets = axis.sets(ratings, "rating")
    sized_pairs = axis.unnamed(pairs)
    if "n_a" not in sized_pairs.columns:
        sized_pairs = join_both_sides(sized_pairs, set_sizes(sets))
    return axis.named(shared_members(materialize(sized_pairs), sets))


def pair_similarity(
    ratings: DataFrame, axis: Axis, pairs: DataFrame, min_overlap: int = 2
) -> DataFrame:
    """Compute `rating_similarity` for the given pairs only. The pairs must be distinct."""
    owner_stats = axis.sets(ratings, "rating").groupBy("owner")
    owner_stats = owner_stats.agg(
        F.count("*").alias("n"), rating_origin().alias("origin")
    )
    pairs_with_stats = join_both_sides(
        axis.unnamed(pairs).select("a", "b"), owner_stats
    )
    sums = (
        axis.unnamed(co_ratings(ratings, axis, pairs_with_stats))
        .groupBy("a", "b", F.expr("origin_a - origin_b AS origin_gap"))
        .agg(*moment_sums(F.expr("rating_a - origin_a"), F.expr("rating_b - origin_b")))
    )
    return _similarity(sums, axis, min_overlap)


def _similarity(sums: DataFrame, axis: Axis, min_overlap: int) -> DataFrame:
    return with_correlations(sums.where(f"n_shared >= {min_overlap}")).selectExpr(
        f"a AS {axis.a}",
        f"b AS {axis.b}",
        "n_shared",
        "pearson",
        "weight_a AS weight_ab",
        "weight_b AS weight_ba",
    )


def neighbor_weights(
    similarity: DataFrame, axis: Axis, centering: Centering = "own"
) -> DataFrame:
    """Convert correlated pairs to an adjacency list with an owner-to-neighbor `weight`."""
    col_a, col_b = (
        ("weight_ab", "weight_ba") if centering == "active" else ("pearson", "pearson")
    )
    weighted_pairs = similarity.selectExpr(
        "*", f"{col_a} AS weight_a", f"{col_b} AS weight_b"
    )
    weights = to_adjacency_list(weighted_pairs, axis).withColumnRenamed(
        "weight_a", "weight"
    )
    return weights.drop("pearson", "weight_ab", "weight_ba", "weight_b")


def to_weighted_neighbors(
    sums: DataFrame, axis: Axis, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Convert directed moment sums to an adjacency list with the `weight` from `a` to `b`."""
    eligible_pairs = sums.where(f"a <> b AND n_shared >= {settings.min_overlap}")
    weight_col = "weight_a" if settings.centering == "active" else "pearson"
    return with_correlations(eligible_pairs).selectExpr(
        f"a AS {axis.owner}",
        "b AS neighbor_id",
        f"{weight_col} AS weight",
        "n_shared",
        *extra_cols,
    )


def top_k_neighbors(
    neighbors: DataFrame, group_cols: list[str], k: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return each group's top `k` neighbors with `rank`, by descending signed weight, then id."""
    order = [
        rounded_sort_key(F.col("weight"), WEIGHT_DECIMALS).desc(),
        F.desc("neighbor_id"),
    ]
    return top_k(neighbors, group_cols, order, k)


def attach_pair_weights(
    candidates: DataFrame, ratings: DataFrame, axis: Axis, settings: Settings
) -> DataFrame:
    """Add `n_shared` and `weight` to the rows whose owner and `neighbor_id` are correlated.

    Only the pairs in `candidates` are compared, and each pair is computed once.
    """
    join_keys = [axis.owner, "neighbor_id"]
    candidates = materialize(candidates.where(f"{axis.owner} <> neighbor_id"))
    pairs = candidates.select(
        F.least(*join_keys).alias(axis.a), F.greatest(*join_keys).alias(axis.b)
    ).distinct()
    similarity = pair_similarity(ratings, axis, pairs, settings.min_overlap)
    return lookup_join(
        candidates, neighbor_weights(similarity, axis, settings.centering), join_keys
    )


def _weights_in_task(sums: PairSums, settings: Settings) -> np.ndarray:
    """Compute the `to_weighted_neighbors` weights in NumPy, with NaN for rows it would drop."""
    with np.errstate(all="ignore"):
        weights = correlation_array(sums, directed=settings.centering == "active")
    is_eligible = (sums["n_shared"] >= settings.min_overlap) & (sums["a"] != sums["b"])
    return np.where(is_eligible, weights, np.nan)


def correlated_selector(settings: Settings) -> PairSelector:
    """Build a task-local selector that keeps pairs with a defined weight."""
    return lambda sums: np.flatnonzero(~np.isnan(_weights_in_task(sums, settings)))


def top_k_selector(settings: Settings, signed: bool) -> PairSelector:
    """Build a task-local prefilter for `top_k_neighbors`; positive weights only unless `signed`."""

    def rank_key(sums: PairSums) -> np.ndarray:
        weights = _weights_in_task(sums, settings)
        return np.where(
            signed | (weights > 0), np.rint(weights * 10.0**WEIGHT_DECIMALS), np.nan
        )

    return top_k_per_group(rank_key, settings.k)
