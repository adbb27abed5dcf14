"""Tests that matrix product query plans never load an entire table into one task."""

from __future__ import annotations

import re

import pytest

from tastelink.functions.similarity import rating_origin
from tastelink.functions.tiles import everything
from tastelink.operators import products
from tastelink.operators.products import multiply, with_anchors
from tastelink.operators.skew import lookup_join
from tests.support import collect_as_dict, session_settings


def test_product_join_does_not_broadcast_either_side(spark, capsys):
    ratings = spark.range(200).selectExpr(
        "id DIV 4 AS owner", "id % 7 AS member", "1D AS rating"
    )
    ratings = with_anchors(ratings, rating_origin())
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        multiply(ratings, ratings).pairs(everything).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_lookup_join_does_not_duplicate_join_key_in_shuffle(spark, capsys):
    df = spark.range(3).selectExpr(
        "smallint(nullif(id, 2)) AS owner", "id + 5 AS member"
    )
    lookup_df = spark.range(1).selectExpr("id AS owner", "id + 7 AS tile")
    joined = lookup_join(df, lookup_df.hint("merge"), "owner", "left")
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        joined.explain("formatted")
    assert re.findall(r"Exchange\s+Input \[(\d+)\]", capsys.readouterr().out) == [
        "2",
        "2",
    ]
    assert joined.dtypes[:2] == df.dtypes
    assert set(joined.collect()) == {(0, 5, 7), (1, 6, None), (None, 7, None)}


@pytest.mark.parametrize(("n_heavy", "is_gathered"), [(1, True), (4, False)])
def test_heavy_pairs_rebalances_only_when_sparse(
    spark, capsys, monkeypatch, n_heavy, is_gathered
):
    monkeypatch.setattr(products, "HEAVY_OWNER", 50)
    owner_expr = f"explode(array_append(sequence(-{n_heavy}L, -1L), id DIV 2)) AS owner"
    ratings = with_anchors(
        spark.range(40).selectExpr(owner_expr, "id AS member", "2D AS rating")
    )
    with session_settings(spark, {"spark.sql.maxPlanStringLength": "100000"}):
        pairs = multiply(ratings, ratings).heavy_pairs()
        pairs.explain()
    plan = capsys.readouterr().out
    assert ("REBALANCE" in plan) == is_gathered and "hashpartitioning(a#" in plan
    heavy = range(-n_heavy, 0)
    expected = {
        (a, b): 160 if b in heavy else 8 for a in heavy for b in (*heavy, *range(20))
    }
    assert collect_as_dict(pairs, "a b", "sum_ab") == expected
