"""Tests that multi-pass execution, which bounds disk usage, matches single-pass results."""

from __future__ import annotations

import threading
import time

import pytest

from tastelink import parallel
from tastelink.functions.tiles import everything
from tastelink.operators import als, products


@pytest.fixture
def cells(spark):
    return spark.range(120).selectExpr(
        "id DIV 6 AS user_id", "id % 7 AS item_id", "pmod(hash(id), 10) / 2 AS rating"
    )


def test_owners_are_split_across_passes(spark, monkeypatch):
    monkeypatch.setattr(products, "MEETINGS_PER_TILE", 500)
    monkeypatch.setattr(products, "FEWEST_MEETINGS_PER_PASS", 500)
    ratings = spark.range(47).selectExpr("id AS owner", "0L AS member", "1D AS rating")
    ratings = products.with_null_anchors(ratings)
    tiles_per_pass = []

    def count_pairs(partial_product):
        tiles_per_pass.append(len(partial_product.tiles))
        return partial_product.pairs(everything).groupBy("a").count()

    counts = products.multiply(ratings, ratings).in_passes(count_pairs)
    assert sorted(counts.collect()) == [(owner, 47) for owner in range(47)]
    assert tiles_per_pass == [2, 2, 2]


def test_large_jobs_run_sequentially(spark):
    lock = threading.Lock()

    def try_hold_lock():
        if acquired := lock.acquire(blocking=False):
            time.sleep(0.2)
            lock.release()
        return acquired

    assert all(
        parallel.run_concurrently(spark, *[try_hold_lock] * 3, rows_each=40_000_000)
    )
