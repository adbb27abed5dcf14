"""Test each operator on a hand-checkable rating matrix of seven users and six items."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest

from tastelink.config import CLASSIC, NARROW_HASHES, TEXTBOOK
from tastelink.operators import neighborhood, recommend
from tastelink.operators.als import predict_als
from tastelink.operators.correlation import (
    co_ratings,
    item_similarity,
    pair_similarity,
    user_similarity,
)
from tastelink.operators.evaluation import (
    ranking_quality,
)
from tastelink.operators.graph import reachable_neighbors
from tastelink.operators.jaccard import similarity_graph
from tastelink.operators.minhash import (
    lsh_candidates,
    minhash_signatures,
    similar_items,
)
from tastelink.operators.overlap import USERS, symmetrize
from tastelink.operators.pair_lists import (
    matched_pairs,
    pair_precision_recall,
    unmatched_pairs,
)
from tastelink.operators.ratings import holdout
from tastelink.scratch import materialize
from tests.support import (
    CELL_SCHEMA,
    PAIR_SCHEMA,
    assert_same_table,
    make_df,
    collect_as_dict,
    round_values,
)

RATINGS = {
    1: {10: 5, 20: 3, 30: 4, 40: 4},
    2: {10: 3, 20: 1, 30: 2, 40: 3},
    3: {10: 4, 20: 3, 30: 4, 40: 5, 50: 2},
    4: {10: 1, 20: 5, 30: 2, 40: 1},
    5: {50: 4.5, 60: 0.5},
    6: {10: 2},
    7: {20: 4, 40: 1, 50: 2},
}
REQUESTS = [(1, 40), (4, 30), (5, 60), (6, 10), (7, 40)]
ITEM_PAIRS = "item_a long, item_b long"
# Training set correlations: S for users 1 and 3 and for items 10 and 30; T for items 10 and 40.
S, T = math.sqrt(3 / 4), math.sqrt(27 / 28)


def create_ratings_df(spark, ratings):
    rows = [
        (user, *item_rating)
        for user, items in ratings.items()
        for item_rating in items.items()
    ]
    return make_df(spark, rows, CELL_SCHEMA)


@pytest.fixture(scope="module")
def cells(spark):
    return create_ratings_df(spark, RATINGS)


@pytest.fixture(scope="module")
def split(spark, cells):
    return holdout(cells, make_df(spark, [*REQUESTS, REQUESTS[0]], PAIR_SCHEMA))


def test_minhash_signatures(cells):
    signatures = collect_as_dict(
        minhash_signatures(cells, NARROW_HASHES), "item_id", "signature"
    )
    assert signatures[10] == [1, 1, 58, 73, 95, 78, 57, 152, 4, 29, 99, 25, 2, 5]
    assert signatures[60] == [
        29,
        13,
        262,
        345,
        435,
        246,
        609,
        25,
        418,
        199,
        286,
        181,
        14,
        25,
    ]


def test_similar_items(cells):
    assert collect_as_dict(
        similar_items(cells, CLASSIC), "item_a item_b", "jaccard"
    ) == {
        (10, 20): 2 / 3,
        (10, 30): 0.8,
        (10, 40): 2 / 3,
        (20, 30): 0.8,
        (20, 40): 1.0,
        (30, 40): 0.8,
    }


def test_threshold_is_inclusive_and_hash_collisions_are_filtered_out(spark):
    # Users 1 and 672 collide under the narrow hash family.
    interactions = make_df(spark, [(1, 1), (2, 1), (1, 2), (672, 3)], PAIR_SCHEMA)
    assert collect_as_dict(
        similar_items(interactions, CLASSIC), "item_a item_b", "jaccard"
    ) == {(1, 2): 0.5}


def test_lsh_candidates_require_full_match_in_same_active_band(spark):
    base_signature = list(range(14))
    fifth_band_equal = [-1] * 8 + base_signature[8:10] + [-1] * 4
    shifted_by_one_band = [-2, -2, *base_signature[:12]]
    straddles_two_bands = [-3, 1, 2] + [-3] * 11
    rows = list(
        enumerate(
            [base_signature, fifth_band_equal, shifted_by_one_band, straddles_two_bands]
        )
    )
    signatures = make_df(spark, rows, "item_id long, signature array<long>")
    assert lsh_candidates(signatures, CLASSIC.banding).collect() == []
    assert lsh_candidates(signatures, TEXTBOOK.banding).collect() == [(0, 1, 1)]


def test_co_ratings_aligns_shared_items(spark, split):
    aligned = co_ratings(
        split.train, USERS, make_df(spark, [(1, 4)], "user_a long, user_b long")
    )
    rows = aligned.select("user_a", "item_id", "rating_a", "rating_b").collect()
    assert sorted(rows) == [(1, 10, 5, 1), (1, 20, 3, 5)]


def test_user_similarity_weights(split):
    weights = user_similarity(split.train).toArrow()
    weights_ab, weights_ba, pearson = (
        round_values(collect_as_dict(weights, "user_a user_b", column))
        for column in ("weight_ab", "weight_ba", "pearson")
    )
    assert [weights_ab[1, neighbor] for neighbor in (2, 3, 4)] == [
        0.377964,
        0.707107,
        -0.894427,
    ]
    assert [pearson[1, neighbor] for neighbor in (2, 3, 4)] == [1.0, 0.866025, -1.0]
    assert weights_ba[1, 3] == 0.801784


def test_item_similarity_weights(split):
    weights_ba = round_values(
        collect_as_dict(item_similarity(split.train), "item_a item_b", "weight_ba")
    )
    assert [weights_ba[neighbor, 40] for neighbor in (10, 20, 30)] == [
        0.948683,
        -0.5,
        0.707107,
    ]
    assert not {(20, 50), (40, 50)} & weights_ba.keys()


def test_floating_point_error_does_not_create_spurious_weights(spark):
    ratings = {
        1: {1: 0.1, 2: 0.2, 3: 0.3},
        2: {1: 0.7, 2: 0.1, 3: 0.7},
        3: {1: 3.3, 2: 3.3, 3: 3.3},
        4: {1: 3.3, 2: 3.3, 3: 3.301},
    }
    weights = collect_as_dict(
        user_similarity(create_ratings_df(spark, ratings)), "user_a user_b", "pearson"
    )
    assert round_values(weights) == {(1, 4): 0.866025, (2, 4): 0.5}


@pytest.mark.parametrize("scale", ["rating + 1e9", "-1e12 - rating", "rating * 1e100"])
def test_weights_are_invariant_to_rating_shift_and_scale(spark, split, scale):
    expected = user_similarity(split.train)
    rescaled = split.train.selectExpr("user_id", "item_id", f"{scale} AS rating")
    pairs = make_df(
        spark, [(a, b) for b in RATINGS for a in range(b)], "user_a long, user_b long"
    )
    for actual in (user_similarity(rescaled), pair_similarity(rescaled, USERS, pairs)):
        assert_same_table(actual, expected.toArrow())


def test_recommendations_and_ranking_metrics(split):
    recommendations = {
        "item_cf": materialize(recommend.recommend_item_cf(split.train)),
        "popular": recommend.recommend_popular(
            split.train, split.requests.select("user_id")
        ),
    }
    assert collect_as_dict(
        recommendations["item_cf"], "user_id rank item_id", "score"
    ) == pytest.approx(
        {
            (1, 1, 40): (5 * T + 4) / (T + 1),
            (4, 1, 30): (S + 6) / (S + 2),
            (7, 1, 30): 4,
        }
    )
    user_cf_recommendations = recommend.recommend_user_cf(split.train)
    assert collect_as_dict(
        user_cf_recommendations, "user_id rank item_id", "score"
    ) == pytest.approx(
        {
            (1, 1, 40): 4 + (0.75 + 1.4 * S) / (1 + S),
            (1, 2, 50): 4 - 1.6,
            (2, 1, 50): 2.25 - 1.6,
        }
        | {(7, 1, 40): 3 + 1.4, (7, 2, 30): 3 + 0.4, (7, 3, 10): 3 + 0.4}
    )
    popular_by_user = (
        recommendations["popular"]
        .toPandas()
        .sort_values("rank")
        .groupby("user_id")
        .item_id.agg(list)
    )
    assert [popular_by_user[user] for user in (1, 6, 7)] == [
        [50, 40],
        [20, 10, 50, 40, 30],
        [10, 40, 30],
    ]

    # Of users 1, 4, 5 and 7, the held-out item ranks first for two (item_cf) and second for three (popular).
    item_cf_metrics, popular_metrics = sorted(
        ranking_quality(recommendations, split).collect()
    )
    assert item_cf_metrics[1:] == pytest.approx((4, 0.05, 0.5, 0.5))
    assert popular_metrics[1:] == pytest.approx((4, 0.075, 0.75, 0.75 / math.log2(3)))


def test_reachable_neighbors_traverses_multiple_hops(spark):
    chain = make_df(
        spark,
        [(item + offset, item) for item in range(5) for offset in range(3)],
        PAIR_SCHEMA,
    )
    endpoint_neighbors = reachable_neighbors(similarity_graph(chain)).where(
        "item_id = 0"
    )
    assert sorted(endpoint_neighbors.collect()) == [
        (0, 1, 1, 0.5),
        (0, 2, 2, 0.25),
        (0, 3, 3, 0.125),
    ]


def test_clipping_preserves_nulls(split):
    settings = replace(CLASSIC, clip=(2.5, 5.0))
    predictions = neighborhood.predict_user_cf(split.train, split.requests, settings)
    clipped = collect_as_dict(predictions, "user_id", "prediction")
    assert [clipped[user] for user in (1, 4, 5, 6)] == [5.0, 2.5, 4.5, None]


@pytest.mark.parametrize(("take_places", "expected"), [(True, 4.727273), (False, 2.0)])
def test_unknown_weights_can_displace_only_neighbor_from_top_k(
    spark, take_places, expected
):
    ratings = {
        1: {1: 2} | dict.fromkeys(range(2, 12), 5),
        2: {1: 1, 100: 2},
        3: {1: 4, 100: 4},
    }
    settings = replace(CLASSIC, unknown_weights_take_places=take_places)
    request = make_df(spark, [(1, 100)], PAIR_SCHEMA)
    result = neighborhood.predict_item_cf(
        create_ratings_df(spark, ratings), request, settings
    ).first()
    assert (round(result.prediction, 6), result.is_fallback) == (expected, take_places)


def test_als_skips_unseen_users_and_items(split):
    predictions = predict_als(split.train, split.requests)
    assert collect_as_dict(predictions, "user_id", "item_id") == {1: 40, 4: 30, 7: 40}


def test_pair_lists_are_compared_as_ordered_pairs(spark):
    predicted_pairs = make_df(spark, [(1, 2), (3, 4)], ITEM_PAIRS)
    reference_pairs = make_df(spark, [(1, 2), (1, 2), (4, 3), (5, 6)], ITEM_PAIRS)
    assert matched_pairs(predicted_pairs, reference_pairs).collect() == [(1, 2)]
    assert unmatched_pairs(predicted_pairs, reference_pairs).collect() == [(3, 4)]
    assert sorted(unmatched_pairs(reference_pairs, predicted_pairs).collect()) == [
        (4, 3),
        (5, 6),
    ]
    assert pair_precision_recall(predicted_pairs, reference_pairs).collect() == [
        (1, 1, 2, 1 / 2, 1 / 3)
    ]
    bidirectional_pairs = predicted_pairs.union(predicted_pairs).union(
        predicted_pairs.select("item_b", "item_a")
    )
    assert sorted(symmetrize(bidirectional_pairs).collect()) == [
        (1, 2),
        (2, 1),
        (3, 4),
        (4, 3),
    ]
