"""Tests that a matrix self-product shuffles packed pages without reshuffling individual rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tastelink.functions import pages
from tastelink.functions.tiles import everything
from tastelink.operators import products
from tastelink.operators.products import multiply, with_anchors
from tastelink.scratch import drop_materialized
from tests.support import make_df, collect_as_dict

RATINGS = {
    (owner, member): (owner + member) % 9 / 2 + 0.5
    for member in range(40)
    for owner in (-1, member // 2, 20 + member % 10)
}


@pytest.fixture
def sets(spark):
    rows = [(*key, rating) for key, rating in RATINGS.items()]
    return with_anchors(make_df(spark, rows, "owner long, member long, rating double"))


def dot_products():
    sums = {}
    for (a, member_a), rating_a in RATINGS.items():
        for (b, member_b), rating_b in RATINGS.items():
            if member_a == member_b:
                sums[a, b] = sums.get((a, b), 0) + rating_a * rating_b
    return sums


def test_only_requests_are_joined_to_member_counts(spark, sets, monkeypatch):
    row_counts, lookup_join = {}, products.lookup_join

    def lookup_join_spy(df, lookup_df, on, *args):
        row_counts[on] = df.count()
        return lookup_join(df, lookup_df, on, *args)

    monkeypatch.setattr(products, "lookup_join", lookup_join_spy)
    multiply(sets, sets, make_df(spark, [(0, 5), (1, 7)], "owner long, member long"))
    assert row_counts["member"] == 2


def test_materialized_pages_are_reused_for_tiles_and_heavy_owners(sets, monkeypatch):
    monkeypatch.setattr(products, "HEAVY_OWNER", 50)
    monkeypatch.setattr(
        products, "tiled_join", lambda *_: pytest.fail("entries are shuffled")
    )
    product = multiply(sets, sets)
    drop_materialized(sets)
    assert product.heavy_visits.count() == 40
    assert collect_as_dict(product.pairs(everything), "a b", "sum_ab") == dot_products()


def test_hot_member_is_written_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "ENTRIES_PER_PART", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ratings = session.range(2000).selectExpr(
        "id AS owner", "0L AS member", "1D AS rating"
    )
    rows_per_file = (
        with_anchors(ratings).groupBy("_metadata.file_name").count().collect()
    )
    assert len(rows_per_file) > 1 and sum(row["count"] for row in rows_per_file) == 2000


def test_pages_are_unpacked_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(pages, "ENTRIES_PER_BATCH", 6)
    owners = np.arange(30).reshape(10, 3)
    columns = {
        "member": range(10),
        "owner": owners.tolist(),
        "rating": (owners / 2).tolist(),
    }
    packed = pages.pack_pages([pa.record_batch(columns)])
    batches = list(pages.unfold_pages(packed, ["owner", "rating"]))
    assert max(map(len, batches)) == 6
    rows = pa.Table.from_batches(batches).select(list(columns)).to_pylist()
    assert rows == [{"member": n // 3, "owner": n, "rating": n / 2} for n in range(30)]
