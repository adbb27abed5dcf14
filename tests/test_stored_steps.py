"""Pipeline steps materialize only the intermediate results that are reused."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest

from tastelink import scratch
from tastelink.config import TEXTBOOK
from tastelink.operators import neighbor_lists, products, request_neighbors
from tastelink.operators.neighborhood import user_neighbors
from tastelink.operators.overlap import ITEMS
from tastelink.operators.ratings import holdout_latest_ratings, user_means
from tastelink.plans import live, live_sql
from tastelink.streaming import views
from tests.support import (
    PAIR_SCHEMA,
    assert_same_table,
    make_df,
    collect_as_dict,
    run_sql,
    write_tables,
)


@pytest.fixture
def n_tables(monkeypatch, tmp_path):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    return lambda: len(list(tmp_path.glob("*/scratch-*")))


@pytest.fixture
def cells(spark):
    return spark.range(2, 120).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS item_id", "pmod(hash(id), 10) / 2 AS rating"
    )


def with_row_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts rows as they are computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_ratings_are_joined_with_user_means_once(spark, cells):
    train, rows_read = with_row_counter(cells)
    neighbors = user_neighbors(
        make_df(spark, [(0, 0)], PAIR_SCHEMA), train, user_means(cells)
    )
    assert sorted(row.neighbor_id for row in neighbors.collect()) == [1, 2, 3, 4, 5]
    assert rows_read.value == 118


def test_rater_sets_are_joined_with_set_sizes_once(cells, monkeypatch):
    counters = []
    original_set_sizes = neighbor_lists.set_sizes

    def set_sizes_spy(sets):
        sizes, rows_read = with_row_counter(original_set_sizes(sets))
        counters.append(rows_read)
        return sizes

    monkeypatch.setattr(neighbor_lists, "set_sizes", set_sizes_spy)
    nearest = collect_as_dict(
        neighbor_lists.top_k_jaccard_neighbors(cells, k=1), "item_id", "neighbor_id"
    )
    assert nearest == {0: 1, 1: 0} | dict.fromkeys(range(2, 19), 19) | {19: 18}
    assert [rows_read.value for rows_read in counters] == [20]


def test_hot_item_requests_reuse_materialized_rating_histories(
    spark, cells, monkeypatch
):
    monkeypatch.setattr(products, "HEAVY_OWNER", 10)
    product = request_neighbors.request_product(
        make_df(spark, [(0, 0)], PAIR_SCHEMA), cells, ITEMS
    )
    train, rows_read = with_row_counter(cells)
    (neighbors,) = request_neighbors._untiled_neighbors(product, train, ITEMS, TEXTBOOK)
    history = collect_as_dict(cells.where("user_id = 0"), "item_id", "rating")
    assert collect_as_dict(neighbors, "neighbor_id", "rating") == history
    assert rows_read.value == 0


def test_holdout_latest_ratings_materializes_one_table(cells, n_tables):
    split = holdout_latest_ratings(
        cells.selectExpr("*", "timestamp_seconds(item_id % 10) AS rated_at")
    )
    assert collect_as_dict(split.requests, "user_id", "item_id") == dict.fromkeys(
        range(6), 19
    )
    assert n_tables() == 1


def test_refresh_skips_item_keyed_copy_when_most_items_change(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(views, "LARGE_BATCH", 1)
    now = datetime(2024, 1, 1, tzinfo=UTC)
    ratings = [
        (item // 2 * 4 + offset, item, 3.0, None)
        for item in range(8)
        for offset in range(4)
    ]
    new_pairs = [
        (50, 0),
        (51, 1),
        (52, 2),
        (52, 3),
        *((60 + offset, 4) for offset in range(5)),
    ]
    events = [
        (event_id, *pair, 4.0, False, now, now)
        for event_id, pair in enumerate(new_pairs)
    ]
    events.append((99, 8, 5, None, True, now, now))
    data_dir = write_tables(
        tmp_path / "data", {"ratings": ratings, "rating_events": events}
    )
    changes = live.similar_pairs_refresh(
        spark, data_dir, str(tmp_path / "store")
    ).toArrow()
    assert collect_as_dict(changes, "item_a item_b", "change") == {
        (0, 1): "rescored",
        (4, 5): "removed",
    }
    assert_same_table(changes, run_sql(live_sql.SIMILAR_PAIRS_REFRESH, data_dir))
    assert (tmp_path / "store/ledger").exists() and not (
        tmp_path / "store/ledger_by_item"
    ).exists()
