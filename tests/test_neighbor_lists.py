"""Tests that top-k neighbor search stays exact and scales linearly with multiple hot keys."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelink.config import TEXTBOOK
from tastelink.operators import blockbusters, products
from tastelink.operators.neighbor_lists import best_neighbors, top_k_jaccard_neighbors
from tastelink.operators.overlap import ITEMS, USERS
from tests.support import CELL_SCHEMA, PAIR_SCHEMA, make_df, collect_as_dict


@pytest.fixture
def crowd(monkeypatch):
    """Generate ratings for 90 owners: three hot members, plus others that alter similarity."""
    monkeypatch.setattr(blockbusters, "PAIRS_PER_CELL", 8)
    rng = random.Random(1)
    probs = {-1: 0.9, -2: 0.9, -3: 0.75, 0: 0.4, 1: 0.3, 2: 0.1, 3: 0.1}
    return {
        owner: {
            m: rng.choice([1.0, 3.0, 5.0]) for m in probs if rng.random() < probs[m]
        }
        for owner in range(90)
    }


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of pairwise comparisons in each planned matrix product."""
    counts, original_routes = [], products._routes

    def routes_spy(*args):
        routes = original_routes(*args)
        counts.append(routes.agg(F.sum("meetings")).first()[0] or 0)
        return routes

    monkeypatch.setattr(products, "_routes", routes_spy)
    return counts


def expected_top_two(ratings, score_fn):
    ranked = {
        a: sorted((score_fn(ratings[a], ratings[b]), b) for b in ratings if b != a)
        for a in ratings
    }
    return {
        (a, rank): b
        for a in ratings
        for rank, (score, b) in enumerate(ranked[a][:-3:-1], start=1)
        if score > 0
    }


def pearson(a, b):
    x, y = (
        [ratings[member] for member in sorted(a.keys() & b.keys())]
        for ratings in (a, b)
    )
    return (
        round(np.corrcoef(x, y)[0, 1], 12) if len(set(x)) > 1 and len(set(y)) > 1 else 0
    )


def test_pearson_neighbors_match_brute_force(spark, crowd, meetings):
    ratings = make_df(
        spark, [(a, *entry) for a in crowd for entry in crowd[a].items()], CELL_SCHEMA
    )
    actual = best_neighbors(ratings, USERS, replace(TEXTBOOK, k=2))
    assert collect_as_dict(actual, "user_id rank", "neighbor_id") == expected_top_two(
        crowd, pearson
    )
    assert len(meetings) > 2, "some pattern lists should have been drawn again"


def test_jaccard_neighbors_match_brute_force(spark, crowd):
    interactions = make_df(
        spark, [(user, item) for item in crowd for user in crowd[item]], PAIR_SCHEMA
    )
    expected = expected_top_two(
        crowd, lambda a, b: len(a.keys() & b.keys()) / max(len(a | b), 1)
    )
    assert (
        collect_as_dict(
            top_k_jaccard_neighbors(interactions, k=2), "item_id rank", "neighbor_id"
        )
        == expected
    )


@pytest.mark.parametrize(("axis", "n_owners"), [(USERS, 30_000), (ITEMS, 60_000)])
def test_comparison_count_is_linear_with_two_hot_members(
    spark, meetings, axis, n_owners
):
    ratings_expr = "stack(3, -1L, 1D, -2L, 5D, id DIV 2, 3D) AS (member, rating)"
    ratings = axis.named(spark.range(n_owners).selectExpr("id AS owner", ratings_expr))
    actual = best_neighbors(ratings, axis, replace(TEXTBOOK, k=1))
    last_id = n_owners - 1
    expected = dict.fromkeys(range(last_id), last_id) | {last_id: last_id - 1}
    assert collect_as_dict(actual, axis.owner, "neighbor_id") == expected
    assert sum(meetings) < 5 * n_owners


def test_comparison_count_is_linear_when_two_users_rate_every_item(spark, meetings):
    interactions = spark.range(50_000).selectExpr(
        "explode(array(-1, -2, id)) AS user_id", "id AS item_id"
    )
    nearest = collect_as_dict(
        top_k_jaccard_neighbors(interactions, k=1), "item_id", "neighbor_id"
    )
    assert nearest == dict.fromkeys(range(49_999), 49_999) | {49_999: 49_998}
    assert sum(meetings) < 5 * 50_000
