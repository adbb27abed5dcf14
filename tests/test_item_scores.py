"""Tests that item-based scoring avoids unnecessary shuffles."""

from __future__ import annotations

import re

import pytest

from tastelink.config import Settings
from tastelink.functions.similarity import rating_origin
from tastelink.operators.neighborhood import (
    top_k_item_neighbors,
    predict_item_cf,
    score_item_based,
)
from tastelink.operators.products import with_anchors
from tests.support import PAIR_SCHEMA, make_df, collect_as_dict, session_settings


def test_item_cf_aggregates_neighbors_without_reranking(spark, capsys):
    train = spark.range(2, 120).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS item_id", "pmod(hash(id), 10) / 2 AS rating"
    )
    requests = make_df(spark, [(0, 0), (0, 1)], PAIR_SCHEMA)
    settings = Settings(k=3)
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        predictions = predict_item_cf(train, requests, settings)
        predictions.explain()
    assert "Window" not in capsys.readouterr().out
    reference_scores = score_item_based(
        top_k_item_neighbors(train, requests, settings), settings
    )
    expected = collect_as_dict(reference_scores, "item_id", "score")
    assert collect_as_dict(predictions, "item_id", "prediction") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(("least", "origin"), [(0.5, 0), (0.3, 0.3), (1e9, 1e9)])
def test_origin_is_zero_only_for_small_half_star_ratings(spark, least, origin):
    rows = [(1, 1, least), (1, 2, least + 4)]
    ratings = make_df(spark, rows, "owner long, member long, rating double")
    assert {row.origin for row in with_anchors(ratings, rating_origin()).collect()} == {
        origin
    }
