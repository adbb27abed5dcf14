"""Top-N recommendations of unrated items, by collaborative filtering or popularity."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelink.config import DEFAULT_TOP_N, TEXTBOOK, Settings
from tastelink.functions.numbers import SCORE_DECIMALS, rounded_sort_key
from tastelink.functions.tiles import PairSums, top_k_per_group
from tastelink.operators.neighbor_lists import best_neighbors, neighbors_and_sets
from tastelink.operators.overlap import ITEMS, USERS
from tastelink.operators.products import SparseProduct, multiply, with_null_anchors
from tastelink.operators.ratings import PAIR, user_means
from tastelink.operators.skew import (
    lookup_join,
    filter_by_keys,
    tiled_join,
    top_k,
    with_row_number,
)
from tastelink.scratch import materialize

CHART_LENGTH = 100
LONG_HISTORY = 1000
POSITIONS_PER_BLOCK = 1000
# Sentinel for items a user has already rated: the NaN propagates to the score and excludes them.
VETO = "double('NaN') AS rating"


def recommend_item_cf(
    cells: DataFrame, settings: Settings = TEXTBOOK, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend nearest neighbours of a user's items, scored by the user's weighted ratings."""
    neighbors, by_user = neighbors_and_sets(cells, ITEMS, settings)
    entries = neighbors.selectExpr(
        "neighbor_id AS owner", "item_id AS member", "weight AS rating"
    )
    self_pairs = (
        cells.select("item_id").distinct().selectExpr("item_id", "item_id", VETO)
    )
    # An item has at most k + 1 entries (its neighbours and itself), so no count lookup is needed.
    visits = USERS.sets(
        ITEMS.named(by_user), "rating", f"{settings.k + 1}L AS n_entries"
    )
    return _rank_top_n(
        _compute_weighted_scores(visits, entries.union(self_pairs), "sum_b", n), n
    )


def recommend_user_cf(
    cells: DataFrame, settings: Settings = TEXTBOOK, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend items from a user's nearest neighbours, scored by their mean-centred ratings."""
    means = materialize(user_means(cells))
    neighbor_counts = means.selectExpr(
        "user_id AS neighbor_id", "n_ratings AS neighbor_ratings"
    )
    neighbors = lookup_join(best_neighbors(cells, USERS, settings), means, "user_id")
    neighbors = materialize(
        _with_candidate_depth(lookup_join(neighbors, neighbor_counts, "neighbor_id"), n)
    )

    histories = lookup_join(cells, means, "user_id").selectExpr(
        "user_id AS neighbor_id", "item_id", "rating - mean_rating AS rating"
    )
    heavy_neighbors = neighbors.where("depth IS NOT NULL")
    regular_neighbors = lookup_join(neighbors, heavy_neighbors, "user_id", "left_anti")
    visits = regular_neighbors.selectExpr(
        "user_id AS owner", "neighbor_id AS member", "weight AS rating"
    )
    self_pairs = regular_neighbors.where("rank = 1").selectExpr(
        "user_id", "user_id", VETO
    )
    entries = histories.toDF("member", "owner", "rating")
    deviations = _compute_weighted_scores(
        materialize(visits.union(self_pairs)), entries, "sum_a", n
    )
    if not heavy_neighbors.isEmpty():
        pruned_scores = _score_pruned_candidates(
            filter_by_keys(neighbors, "user_id", heavy_neighbors), histories
        )
        deviations = deviations.union(pruned_scores.join(cells, PAIR, "left_anti"))
    scores = lookup_join(deviations, means, "user_id")
    return _rank_top_n(
        scores.withColumn("score", F.col("mean_rating") + F.col("score")), n
    )


def _compute_weighted_scores(
    visits: DataFrame, entries: DataFrame, weights: str, n: int
) -> DataFrame:
    """Compute the weighted mean `score` for at least each user's top `n` items, excluding NaNs.

    `weights` is the name of the moment sum for the side that holds the weights.
    """

    def rank_key(sums: PairSums) -> np.ndarray:
        return np.rint(sums["sum_ab"] / sums[weights] * 10.0**SCORE_DECIMALS)

    def score_batch(batch: SparseProduct) -> DataFrame:
        return (
            batch.pairs(top_k_per_group(rank_key, n))
            .selectExpr("a", "b", f"sum_ab / {weights}", "n_shared")
            .toDF(*PAIR, "score", "n_sources")
            .where("NOT isnan(score)")
        )

    product = multiply(with_null_anchors(visits), with_null_anchors(entries))
    return product.in_passes(score_batch)


def _rank_top_n(scores: DataFrame, n: int) -> DataFrame:
    order_by = [
        rounded_sort_key(F.col("score"), SCORE_DECIMALS).desc(),
        F.desc("item_id"),
    ]
    ranked = top_k(scores, ["user_id"], order_by, n)
    return ranked.select("user_id", "rank", "item_id", "score", "n_sources")


def _with_candidate_depth(neighbors: DataFrame, n: int) -> DataFrame:
    """Add `depth`, the number of a neighbour's top-rated items to consider; null means all.

    Items rated by only one neighbour rank in the order of that neighbour's ratings. In the worst
    case, finding `n` of them means skipping every item rated by the user or the other neighbours.
    At most one neighbour per user has a history longer than this bound.
    """
    size = F.col("neighbor_ratings")
    depth = (
        n + F.col("n_ratings") + F.sum(size).over(Window.partitionBy("user_id")) - size
    )
    return neighbors.withColumn(
        "depth", F.when((size > depth) & (size > LONG_HISTORY), depth)
    )


def _score_pruned_candidates(neighbors: DataFrame, histories: DataFrame) -> DataFrame:
    """Score items for users with a heavy neighbour, without expanding its long rating history.

    Its ratings are looked up only for its top-rated items and the other neighbours' items.
    """
    other_ratings = materialize(
        tiled_join(neighbors.where("depth IS NULL"), histories, "neighbor_id")
    )
    heavy_neighbors = neighbors.where("depth IS NOT NULL")
    histories = filter_by_keys(histories, "neighbor_id", heavy_neighbors)
    order_by = [
        rounded_sort_key(F.col("rating"), SCORE_DECIMALS).desc(),
        F.desc("item_id"),
    ]
    top_rated = lookup_join(
        _explode_positions(heavy_neighbors.select("user_id", "neighbor_id", "depth")),
        with_row_number(histories, ["neighbor_id"], order_by),
        ["neighbor_id", "position"],
    )
    candidates = other_ratings.select(*PAIR).union(top_rated.select(*PAIR)).distinct()
    lookups = lookup_join(candidates, heavy_neighbors, "user_id")
    return (
        other_ratings.unionByName(
            lookup_join(lookups, histories, ["neighbor_id", "item_id"])
        )
        .groupBy(*PAIR)
        .agg(
            F.expr("sum(weight * rating) / sum(weight) AS score"),
            F.expr("count(*) AS n_sources"),
        )
    )


def recommend_popular(
    cells: DataFrame, users: DataFrame, n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Recommend to each user the `n` most-rated items that they have not rated.

    `users` must be distinct. The top `CHART_LENGTH` items cover nearly all users. Only those who
    have rated almost all of these fall back to the full item ranking.
    """
    counts = cells.groupBy("item_id").agg(F.count("*").alias("n_ratings"))
    order_by = [F.desc("n_ratings"), F.desc("item_id")]
    top_items = materialize(top_k(counts, [], order_by, CHART_LENGTH))
    top_items = top_items.selectExpr("item_id", "n_ratings", "bigint(rank) AS position")
    seen = lookup_join(cells, top_items, "item_id").groupBy("user_id")
    seen = seen.agg(F.collect_list("position").alias("seen"))
    unseen = f"array_except(sequence(1L, {CHART_LENGTH}), coalesce(seen, array()))"
    candidates = users.join(seen, "user_id", "left")
    candidates = materialize(
        candidates.selectExpr("user_id", f"slice({unseen}, 1, {n}) AS positions")
    )

    complete = candidates.where(F.size("positions") == n)
    complete = complete.selectExpr(
        "user_id", "posexplode(positions) AS (index, position)"
    )
    recs = lookup_join(complete, top_items, "position").withColumn(
        "rank", F.col("index") + 1
    )
    recs = recs.select("user_id", "rank", "item_id", "n_ratings")
    fallback_users = candidates.where(F.size("positions") < n).select("user_id")
    if not fallback_users.isEmpty():
        fallback_recs = _top_unrated_items(
            fallback_users, cells, with_row_number(counts, [], order_by), n
        )
        recs = recs.union(fallback_recs.select(*recs.columns))
    return recs


def _top_unrated_items(
    users: DataFrame, cells: DataFrame, ranking: DataFrame, n: int
) -> DataFrame:
    """Return each user's top `n` unrated items. With r ratings, they lie within the top r + `n`."""
    rated = filter_by_keys(cells, "user_id", users)
    depths = users.join(rated.groupBy("user_id").count(), "user_id", "left")
    depths = depths.select("user_id", (F.zeroifnull("count") + n).alias("depth"))
    candidates = lookup_join(_explode_positions(depths), ranking, "position")
    return top_k(
        candidates.join(rated, PAIR, "left_anti"), ["user_id"], [F.col("position")], n
    )


def _explode_positions(depths: DataFrame) -> DataFrame:
    """Explode each user's row into `position` 1 to `depth`, splitting long ranges across tasks.

    The result is materialized because Spark would otherwise estimate its size from the unexploded
    input and broadcast it.
    """
    block_starts = F.sequence(F.lit(1), F.col("depth"), F.lit(POSITIONS_PER_BLOCK))
    block_end = F.least(F.col("position") + (POSITIONS_PER_BLOCK - 1), F.col("depth"))
    return materialize(
        depths.withColumn("position", F.explode(block_starts))
        .repartition("user_id", "position")
        .withColumn("position", F.explode(F.sequence("position", block_end)))
    )
