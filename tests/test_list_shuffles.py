"""Tests that generating and evaluating recommendations avoids unnecessary shuffles."""

from __future__ import annotations

import math
import re

import pytest

from tastelink.operators import products
from tastelink.operators.evaluation import ranking_quality
from tastelink.operators.ratings import holdout
from tastelink.operators.recommend import recommend_item_cf
from tests.support import PAIR_SCHEMA, make_df, session_settings


@pytest.fixture
def cells(spark):
    return spark.range(2, 120).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS item_id", "pmod(hash(id), 10) / 2 AS rating"
    )


def test_ratings_are_not_joined_to_neighbor_counts(cells, monkeypatch):
    row_counts, lookup_join = [], products.lookup_join

    def lookup_join_spy(df, lookup_df, on, *args):
        if "n_unanchored" in lookup_df.columns:
            row_counts.append(df.count())
        return lookup_join(df, lookup_df, on, *args)

    monkeypatch.setattr(products, "lookup_join", lookup_join_spy)
    recommendations = recommend_item_cf(cells).select("user_id", "item_id").collect()
    assert sorted(recommendations) == [(0, 0), (0, 1)] and row_counts == [0, 0]


def test_ranking_quality_does_not_shuffle_by_item_id(spark, cells, capsys):
    split = holdout(cells, make_df(spark, [(1, 2), (1, 15), (2, 19)], PAIR_SCHEMA))
    rankings = spark.range(60).selectExpr("id DIV 10", "id % 10", "id % 10 + 1")
    settings = {"spark.sql.maxPlanStringLength": "100000"}
    with session_settings(
        spark, settings | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report = ranking_quality(
            {"first_ten": rankings.toDF("user_id", "item_id", "rank")}, split
        )
        report.explain()
    shuffles = re.findall(r"hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and not any("item_id" in keys for keys in shuffles)
    ndcg = 0.5 / (1 + 1 / math.log2(3)) / 2
    assert report.first()[1:] == pytest.approx((2, 0.05, 0.25, ndcg))
