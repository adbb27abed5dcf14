"""Tests that tile assignment co-locates owners that read the same pages and balances load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastelink.functions.tiles import everything
from tastelink.operators import products
from tastelink.operators.placement import assign_partitions


@pytest.fixture
def product_of(spark, monkeypatch):
    """Return a self-product factory for 600 owners, each with one member from a SQL expression."""
    monkeypatch.setattr(products, "MEETINGS_PER_TILE", 2000)

    def build_product(member_expr):
        ratings = spark.range(600).selectExpr(
            "id AS owner", f"{member_expr} AS member", "1D AS rating"
        )
        ratings = products.with_null_anchors(ratings)
        return products.multiply(ratings, ratings)

    return build_product


def test_page_is_not_replicated_when_its_owners_fit_in_one_tile(product_of):
    product = product_of("id DIV 15")
    pairs = product.pairs(everything).selectExpr(
        "a DIV 15 AS page", "spark_partition_id() AS task"
    )
    replicas = pairs.groupBy("page", "task").count().collect()
    assert [replica["count"] for replica in replicas] == [15 * 15] * 40
    assert len({replica.task for replica in replicas}) == product.n_tiles > 2


def test_skewed_key_is_spread_across_tiles(product_of):
    pairs = product_of("if(id < 120, 0, id)").pairs(everything)
    loads = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(loads) == 120 * 120 + 480 and max(loads) < sum(loads) / 4


def test_load_is_balanced_across_many_partitions(spark):
    owners = spark.range(7007).selectExpr("id AS owner", "id AS home", "100L AS work")
    loads = dict(
        assign_partitions(owners, 700_700, 1001).groupBy("place").sum("work").collect()
    )
    assert sorted(loads) == list(range(1001))
    assert max(loads.values()) <= 1.6 * 700
