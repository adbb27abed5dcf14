"""Neighbour search for prediction requests, along the user or item axis.

On the user axis, a request's neighbours are the users who rated its item and correlate with its
user. On the item axis, they are the items its user rated that correlate with its item. In both
cases they are the owners whose sets contain the request's member (its *holders*) and that have a
similarity weight with the request's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.config import Settings
from tastelink.functions.similarity import rating_origin
from tastelink.functions.tiles import everything
from tastelink.operators.correlation import (
    correlated_selector,
    top_k_selector,
    top_k_neighbors,
    to_weighted_neighbors,
    attach_pair_weights,
)
from tastelink.operators.overlap import Axis, find_common_neighbors
from tastelink.operators.products import (
    SparseProduct,
    multiply,
    extract_lookups,
    with_anchors,
)
from tastelink.operators.ratings import PAIR
from tastelink.operators.skew import tiled_join
from tastelink.scratch import materialize


def request_neighbors(
    requests: DataFrame,
    train: DataFrame,
    axis: Axis,
    settings: Settings,
    aggregate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return `weight`, `n_shared` and the neighbour's `rating` per request and `neighbor_id`.

    Extra columns in `train` must be constant per owner and are passed through with the neighbour's
    values. If given, `aggregate` reduces the rows of complete requests and its result is returned
    instead. This uses far less disk, because the work can then run in multiple passes.
    """
    product = request_product(requests, train, axis)
    output_cols = f"member AS {axis.member}", "rating", *product.carried

    def compute_tiled(batch: SparseProduct) -> DataFrame:
        return to_weighted_neighbors(
            batch.answers(everything), axis, settings, *output_cols
        )

    untiled = _untiled_neighbors(product, train, axis, settings)
    if aggregate is None:
        return reduce(DataFrame.unionByName, untiled, compute_tiled(product))
    aggregated = product.in_passes(lambda batch: aggregate(compute_tiled(batch)))
    return reduce(DataFrame.unionByName, map(aggregate, untiled), aggregated)


def top_k_request_neighbors(
    requests: DataFrame,
    train: DataFrame,
    axis: Axis,
    settings: Settings,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return at most `settings.k` neighbours per request: those that can rank in its top k.

    The rest are pruned in the task that finds them. When unknown weights count towards the top k,
    rows also include `n_known`, the request's neighbour count before pruning. See
    `request_neighbors` for the output columns and `aggregate`.
    """
    product = request_product(requests, train, axis)
    selector = top_k_selector(settings, settings.signed_item_weights)
    output_cols = f"member AS {axis.member}", "rating", *product.carried
    untiled = _untiled_neighbors(product, train, axis, settings)
    count_selector = None
    if settings.unknown_weights_take_places:
        count_selector, output_cols = correlated_selector(settings), (
            *output_cols,
            "n_counted AS n_known",
        )
        untiled = [top_k_with_count(df, settings.k) for df in untiled]
    else:
        untiled = [top_k_neighbors(df, PAIR, settings.k).drop("rank") for df in untiled]

    def compute_tiled(batch: SparseProduct) -> DataFrame:
        return aggregate(
            to_weighted_neighbors(
                batch.answers(selector, count_selector), axis, settings, *output_cols
            )
        )

    return reduce(
        DataFrame.unionByName, map(aggregate, untiled), product.in_passes(compute_tiled)
    )


def top_k_with_count(neighbors: DataFrame, k: int) -> DataFrame:
    """Return each request's top `k` neighbours, with its total neighbour count as `n_known`."""
    counts = neighbors.groupBy(*PAIR).agg(F.count("*").alias("n_known"))
    return top_k_neighbors(neighbors, PAIR, k).drop("rank").join(counts, PAIR)


def request_product(requests: DataFrame, train: DataFrame, axis: Axis) -> SparseProduct:
    """Multiply the rating matrix by its transpose along `axis`, for the owners in `requests`."""
    sets = axis.sets(train, *(name for name in train.columns if name not in PAIR))
    sets = with_anchors(sets, rating_origin())
    return multiply(sets, sets, axis.sets(requests))


def _untiled_neighbors(
    product: SparseProduct, train: DataFrame, axis: Axis, settings: Settings
) -> Iterator[DataFrame]:
    neighbor_cols = (
        "owner AS neighbor_id",
        f"member AS {axis.member}",
        "rating",
        *product.carried,
    )
    if product.direct_visits is not None:
        neighbor_ratings = product.entries.selectExpr(*neighbor_cols)
        candidates = tiled_join(
            axis.named(extract_lookups(product.direct_visits)),
            neighbor_ratings,
            axis.member,
        )
        yield attach_pair_weights(candidates, train, axis, settings)
    if product.heavy_visits is not None:
        neighbor_ratings = product.heavy_holders().selectExpr(*neighbor_cols)
        yield _heavy_neighbors(product, neighbor_ratings, axis, settings)


def _heavy_neighbors(
    product: SparseProduct, neighbor_ratings: DataFrame, axis: Axis, settings: Settings
) -> DataFrame:
    requests = materialize(axis.named(extract_lookups(product.heavy_visits)))
    neighbor_lists = {
        axis.owner: materialize(
            to_weighted_neighbors(product.heavy_pairs(), axis, settings)
        ),
        axis.member: materialize(neighbor_ratings),
    }
    return find_common_neighbors(
        requests, neighbor_lists["user_id"], neighbor_lists["item_id"]
    )
