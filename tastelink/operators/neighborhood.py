"""Rating prediction with user-based and item-based collaborative filtering.

Every predictor takes the training ratings and distinct requests, and returns one row per request:
`user_id`, `item_id`, `prediction`, `n_neighbors` and `is_fallback`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelink.config import TEXTBOOK, Settings
from tastelink.functions.numbers import WEIGHT_DECIMALS, clip, rounded_sort_key
from tastelink.operators.correlation import top_k_neighbors, attach_pair_weights
from tastelink.operators.jaccard import SimilarityGraph, similarity_graph
from tastelink.operators.minhash import lsh_graph
from tastelink.operators.overlap import (
    ITEMS,
    USERS,
    to_adjacency_list,
    find_common_neighbors,
)
from tastelink.operators.ratings import PAIR, user_means
from tastelink.operators.request_neighbors import (
    top_k_with_count,
    request_neighbors,
    top_k_request_neighbors,
)
from tastelink.operators.skew import lookup_join
from tastelink.scratch import materialize

# A signed weighted sum with an absolute value below this is treated as having cancelled out.
CANCELLATION_TOLERANCE = 1e-12


def fill_cold_start(
    requests: DataFrame,
    scores: DataFrame,
    means: DataFrame,
    settings: Settings = TEXTBOOK,
    trials: tuple[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Predict each request from its `score`, falling back to the user's mean and then to null.

    `requests` and `scores` are joined on all columns of `requests`. `trials` gives an extra key
    column of `scores` and its values; the result then has one row per request and value.
    """
    prediction = F.coalesce("score", "mean_rating")
    if settings.clip:
        prediction = clip(prediction, *settings.clip)
    keys = requests.columns
    with_means = lookup_join(requests, means, "user_id", "left")
    if trials:
        scored = _join_trials(with_means, scores, keys, *trials)
        keys = [*keys, trials[0]]
    else:
        scored = with_means.join(scores, keys, "left")
    return scored.select(
        *keys,
        prediction.alias("prediction"),
        F.zeroifnull("n_neighbors").alias("n_neighbors"),
        F.col("score").isNull().alias("is_fallback"),
    )


def _join_trials(
    requests: DataFrame,
    scores: DataFrame,
    keys: list[str],
    trial_col: str,
    values: Sequence[int],
) -> DataFrame:
    """Join the scores as one row per request, then explode to one row per request and trial."""
    outcomes = F.collect_list(F.struct(trial_col, F.struct("score", "n_neighbors")))
    score_maps = scores.groupBy(*keys).agg(
        F.map_from_entries(outcomes).alias("outcomes")
    )
    return (
        requests.join(score_maps, keys, "left")
        .withColumn(trial_col, F.explode(F.lit(list(values))))
        .withColumn("outcome", F.try_element_at("outcomes", F.col(trial_col)))
        .select(*requests.columns, trial_col, "outcome.*")
    )


def user_neighbors(
    requests: DataFrame,
    train: DataFrame,
    means: DataFrame,
    settings: Settings = TEXTBOOK,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """For each request, return the item's raters who are correlated with the user.

    Rows have the `weight`, and the neighbour's `rating`, `n_ratings` and `mean_rating`.
    `aggregate` is passed through to `request_neighbors`.
    """
    raters = materialize(lookup_join(train.select(*PAIR, "rating"), means, "user_id"))
    return request_neighbors(requests, raters, USERS, settings, aggregate)


def score_user_based(
    neighbors: DataFrame, means: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Compute the user's mean plus the weighted mean of the neighbours' mean-centred ratings."""
    deviation = "(rating - mean_rating)"
    if not settings.target_in_neighbor_mean:
        deviation = f"try_divide({deviation} * n_ratings, n_ratings - 1)"
    offsets = neighbors.groupBy(*PAIR).agg(
        F.expr(f"try_divide(sum(weight * {deviation}), sum(abs(weight))) AS shift"),
        F.expr("count(*) AS n_neighbors"),
    )
    scores = lookup_join(offsets, means, "user_id")
    return scores.selectExpr(*PAIR, "mean_rating + shift AS score", "n_neighbors")


def predict_user_cf(
    train: DataFrame, requests: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Predict from all raters of the item whose ratings are correlated with the user's."""
    means = materialize(user_means(train))
    score_neighbors = partial(score_user_based, means=means, settings=settings)
    scores = user_neighbors(requests, train, means, settings, score_neighbors)
    return fill_cold_start(requests, scores, means, settings)


def filter_usable_neighbors(
    neighbors: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Drop self-pairs, null weights and, unless weights are signed, non-positive weights."""
    weight_filter = (
        "weight IS NOT NULL" if settings.signed_item_weights else "weight > 0"
    )
    return neighbors.where(f"item_id <> neighbor_id AND {weight_filter}")


def item_neighbors(
    requests: DataFrame, train: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """For each request, return the user's items that have a usable `weight`, and their `rating`."""
    ratings = train.select(*PAIR, "rating")
    return filter_usable_neighbors(
        request_neighbors(requests, ratings, ITEMS, settings), settings
    )


def precomputed_item_neighbors(
    requests: DataFrame, train: DataFrame, weights: DataFrame
) -> DataFrame:
    """Like `item_neighbors`, using the precomputed adjacency list `weights`."""
    return find_common_neighbors(
        requests, train.withColumnRenamed("item_id", "neighbor_id"), weights
    )


def item_neighbors_lsh(
    requests: DataFrame,
    train: DataFrame,
    graph: SimilarityGraph,
    settings: Settings = TEXTBOOK,
) -> DataFrame:
    """Like `item_neighbors`, limited to the edges of a Jaccard `graph` and weighted by correlation.

    Requests and rating histories are joined on groups of items with identical user sets, so a group
    is never expanded into pairs, and only the item pairs that a request needs are correlated.
    """
    groups = graph.groups.selectExpr("owner AS item_id", "group_id")
    request_groups = lookup_join(requests, groups, "item_id")
    histories = lookup_join(train, groups, "item_id")
    matches = find_common_neighbors(
        request_groups.selectExpr(
            "user_id", "group_id AS item_id", "item_id AS requested"
        ),
        materialize(
            histories.selectExpr(
                "user_id", "group_id AS neighbor_id", "item_id AS rated", "rating"
            )
        ),
        to_adjacency_list(graph.links.select("a", "b", "jaccard"), ITEMS),
    )
    candidates = matches.selectExpr(
        "user_id", "requested AS item_id", "rated AS neighbor_id", "rating", "jaccard"
    )
    return filter_usable_neighbors(
        attach_pair_weights(candidates, train, ITEMS, settings), settings
    )


def rank_neighbors(
    neighbors: DataFrame, means: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Return the top `settings.k` item neighbours of each request, with their `rank`.

    If unknown weights count towards the top k, they are counted rather than emitted as rows. They
    rank as weight 1 under the requested item's id, so their count is added to all later ranks.
    Input that is already truncated must include `n_known`, the count before truncation.
    """
    if not settings.unknown_weights_take_places:
        return top_k_neighbors(neighbors, PAIR, settings.k)
    if "n_known" not in neighbors.columns:
        neighbors = top_k_with_count(neighbors, settings.k)
    top_k = top_k_neighbors(neighbors, PAIR, settings.k)
    is_max_weight = (
        rounded_sort_key(F.col("weight"), WEIGHT_DECIMALS) >= 10.0**WEIGHT_DECIMALS
    )
    outranks_unknown = is_max_weight & (F.col("neighbor_id") > F.col("item_id"))
    rank_offset = F.when(outranks_unknown, 0).otherwise(
        F.col("n_ratings") - F.col("n_known")
    )
    return (
        lookup_join(top_k, means.select("user_id", "n_ratings"), "user_id")
        .where(F.col("rank") + rank_offset <= settings.k)
        .withColumn("rank", (F.col("rank") + rank_offset).cast("int"))
        .drop("n_known", "n_ratings")
    )


def score_item_based(
    neighbors: DataFrame, settings: Settings = TEXTBOOK, *, keys: list[str] = PAIR
) -> DataFrame:
    """Compute the weighted mean of the user's ratings of neighbouring items, grouped by `keys`."""
    weighted_sum = F.sum(F.col("weight") * F.col("rating"))
    if settings.signed_item_weights:
        weighted_sum = F.when(
            F.abs(weighted_sum) >= CANCELLATION_TOLERANCE, F.abs(weighted_sum)
        )
    return neighbors.groupBy(*keys).agg(
        F.try_divide(weighted_sum, F.sum(F.abs("weight"))).alias("score"),
        F.count("*").alias("n_neighbors"),
    )


def top_k_item_neighbors(
    train: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return the `item_neighbors` in each request's top k, with their `rank`."""
    neighbors = top_k_request_neighbors(
        requests, train.select(*PAIR, "rating"), ITEMS, settings
    )
    return filter_usable_neighbors(
        rank_neighbors(neighbors, user_means(train), settings), settings
    )


def predict_item_cf(
    train: DataFrame, requests: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Predict from the user's `settings.k` items that correlate best with the requested one."""

    def score_neighbors(neighbors: DataFrame) -> DataFrame:
        return score_item_based(filter_usable_neighbors(neighbors, settings), settings)

    if settings.unknown_weights_take_places:
        scores = score_neighbors(top_k_item_neighbors(train, requests, settings))
    else:
        # The top k need no re-ranking here, so they are aggregated before any shuffle.
        ratings = train.select(*PAIR, "rating")
        scores = top_k_request_neighbors(
            requests, ratings, ITEMS, settings, score_neighbors
        )
    return fill_cold_start(requests, scores, user_means(train), settings)


def predict_from_weights(
    train: DataFrame,
    requests: DataFrame,
    weights: DataFrame,
    settings: Settings = TEXTBOOK,
) -> DataFrame:
    """Like `predict_item_cf`, using a model's precomputed `weights`."""
    means = user_means(train)
    top_k = rank_neighbors(
        precomputed_item_neighbors(requests, train, weights), means, settings
    )
    return fill_cold_start(requests, score_item_based(top_k, settings), means, settings)


def explain_item_cf(
    train: DataFrame, requests: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Return the neighbours used in each `predict_item_cf` prediction and their weight `share`."""
    top_k = top_k_item_neighbors(train, requests, settings)
    share = F.col("weight") / F.sum(F.abs("weight")).over(Window.partitionBy(*PAIR))
    return top_k.select(
        *PAIR, "rank", "neighbor_id", "weight", "rating", share.alias("share")
    )


def predict_item_cf_lsh(
    train: DataFrame, requests: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Predict from all the user's items that MinHash LSH matches with the requested one."""
    graph = lsh_graph(train, settings, min_shared=settings.min_overlap)
    return _predict_from_graph(train, requests, graph, settings)


def predict_item_cf_similar(
    train: DataFrame, requests: DataFrame, settings: Settings = TEXTBOOK
) -> DataFrame:
    """Like `predict_item_cf_lsh`, using the exact similarity graph."""
    graph = similarity_graph(
        train, ITEMS, settings.threshold, min_shared=settings.min_overlap
    )
    return _predict_from_graph(train, requests, graph, settings)


def _predict_from_graph(
    train: DataFrame, requests: DataFrame, graph: SimilarityGraph, settings: Settings
) -> DataFrame:
    scores = score_item_based(
        item_neighbors_lsh(requests, train, graph, settings), settings
    )
    return fill_cold_start(requests, scores, user_means(train), settings)
