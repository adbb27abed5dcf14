"""Tests that page encoding is lossless and compact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastelink.functions import pages
from tastelink.functions.similarity import rating_origin
from tastelink.operators.products import multiply, with_anchors


def test_pack_unpack_round_trips_ids_and_values(monkeypatch):
    monkeypatch.setattr(pages, "PAGES_PER_BATCH", 4)
    owners = [
        [-(2**63), -1, 0, 2**63 - 1],
        [127, 128],
        [0],
        [5, 5 + 2**35],
        [7, 8],
        [1, 2],
        [3],
    ]
    ratings = [
        [0.5, -63.5, None, 63.5],
        [-64.0, -0.0],
        [None],
        [0.1, 1e300],
        [4e6, np.nan],
    ]
    ratings += [[np.inf, 5e-324], [128.0]]
    names = [list(map(str, page)) for page in owners]
    batch = pa.record_batch({"owner": owners, "rating": ratings, "name": names})
    packed = pa.Table.from_batches(
        pages.pack_pages([batch.slice(0, 2), batch.slice(2)])
    )
    assert pages.unpack(packed, "owner").tolist() == sum(owners, [])
    assert pages.unpack(packed, "name").tolist() == sum(names, [])
    expected = np.array(sum(ratings, []), float)
    assert repr(pages.unpack(packed, "rating").tolist()) == repr(expected.tolist())
    assert len(pages.unpack(packed.slice(0, 0), "owner")) == 0


def test_half_star_entries_pack_into_about_four_bytes_each(spark):
    ratings = spark.range(2000).selectExpr(
        "id DIV 10 * 1000 AS owner", "id % 10 AS member", "id % 9 / 2 + 0.5 AS rating"
    )
    ratings = with_anchors(ratings, rating_origin())
    packed = (
        multiply(ratings, ratings)
        ._pages()
        .select("owner", "rating", "origin", "anchor_rating")
    )
    assert packed.toArrow().nbytes < 4.2 * 2000


def test_pages_are_sorted_by_size_within_partitions(spark):
    ratings = spark.range(400).selectExpr(
        "id AS owner", "hash(int(sqrt(id))) * 1L AS member"
    )
    ratings = with_anchors(ratings.selectExpr("*", "1D AS rating"), rating_origin())
    sizes = (
        multiply(ratings, ratings)
        ._pages()
        .selectExpr("spark_partition_id()", "_size")
        .collect()
    )
    assert len(sizes) == 20 and sizes == sorted(sizes)


def test_half_star_ratings_have_zero_origin_with_hot_member(spark):
    ratings = spark.range(2000).selectExpr(
        "id AS owner", "0L AS member", "id % 9 / 2 + 0.5 AS rating"
    )
    anchored = with_anchors(ratings, rating_origin())
    assert anchored.select("anchor", "origin").distinct().collect() == [(0, 0)]


def test_entries_are_clustered_by_member_and_sorted_by_owner(spark):
    ratings = spark.range(300).selectExpr(
        "-id AS owner", "id % 30 AS member", "1D AS rating"
    )
    ratings = with_anchors(ratings, rating_origin())
    entries = multiply(ratings, ratings).entries.toArrow()
    members, owners = (
        entries[name].to_numpy().reshape(30, 10) for name in ("member", "owner")
    )
    assert (np.diff(members) == 0).all() and (np.diff(owners) == 30).all()
