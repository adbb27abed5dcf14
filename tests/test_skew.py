"""Skewed keys are distributed across tasks and never expanded into all pairs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tastelink.config import CLASSIC
from tastelink.operators import copies
from tastelink.operators.correlation import user_similarity
from tastelink.operators.graph import assign_clusters, connected_components
from tastelink.operators.jaccard import similarity_graph
from tastelink.operators.minhash import similar_items
from tastelink.operators.neighbor_lists import top_k_jaccard_neighbors
from tastelink.operators.neighborhood import predict_item_cf_lsh, predict_user_cf
from tastelink.operators.overlap import ITEMS, USERS
from tastelink.operators.pair_lists import graph_precision_recall
from tastelink.operators.request_neighbors import (
    request_product,
    top_k_request_neighbors,
)
from tastelink.operators.skew import lookup_join, tiled_join, top_k, with_row_number
from tastelink.plans import inputs
from tastelink.session import FORCE_SKEW_JOIN_CONFIG
from tests.support import PAIR_SCHEMA, make_df, collect_as_dict, session_settings

N_ROWS = 90_000
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "30",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def rows(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield spark.range(0, N_ROWS, 1, 10).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )


def task_loads(df):
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max("id")).collect()
    )
    return [row[1] for row in partition_stats]


def test_lookup_join_splits_skewed_key_unlike_plain_join(rows):
    counts = rows.groupBy("key").count()
    assert max(task_loads(rows.join(counts, "key"))) > N_ROWS / 3
    partition_sizes = task_loads(lookup_join(rows, counts, "key"))
    assert sum(partition_sizes) == N_ROWS and max(partition_sizes) < N_ROWS / 10


def test_lookup_join_preserves_session_config_and_requires_aqe(spark):
    session = spark.newSession()
    session.conf.unset(FORCE_SKEW_JOIN_CONFIG)
    lookup_join(session.range(1), session.range(1), "id")
    assert session.conf.get(FORCE_SKEW_JOIN_CONFIG, None) is None
    session.conf.set("spark.sql.adaptive.enabled", "false")
    with pytest.raises(RuntimeError, match="adaptive.enabled must be true"):
        lookup_join(session.range(1), session.range(1), "id")


def test_tiled_join_distributes_single_key_across_partitions(spark):
    left = spark.range(6000).selectExpr("id", "id DIV 6000 AS key")
    partition_sizes = task_loads(tiled_join(left, left.toDF("other", "key"), "key"))
    assert (
        sum(partition_sizes) == 6000**2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    hot_key_df = with_row_number(rows, ["key"], ["id"]).where("key = 0")
    assert collect_as_dict(hot_key_df, "position", "id") == dict(
        enumerate(range(0, N_ROWS, 3), start=1)
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_ranks_skewed_group(rows, k):
    top_k_df = top_k(rows, ["key"], [F.col("id")], k).where("key = 0")
    assert collect_as_dict(top_k_df, "rank", "id") == dict(
        enumerate(range(0, 3 * k, 3), start=1)
    )


def test_top_k_applies_limit_before_shuffle(rows, capsys):
    top_k(rows, ["key"], [F.col("id")], 3).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_user_similarity_includes_hot_item_without_pair_explosion(spark):
    users = spark.range(50_000).toDF("user_id")
    hot_item_ratings = users.selectExpr("user_id", "-1L AS item_id", "5D AS rating")
    tail_item_ratings = users.selectExpr("user_id", "user_id DIV 2", "1D")
    weights = user_similarity(hot_item_ratings.union(tail_item_ratings))
    assert weights.groupBy("n_shared", "pearson").count().collect() == [
        (2, 1.0, 25_000)
    ]


def test_user_cf_avoids_pair_explosion_for_two_hot_items(spark):
    users = spark.range(30_000).toDF("user_id")
    hot_item_ratings = users.selectExpr(
        "user_id", "stack(2, -1L, 1D, -2L, 5D) AS (item_id, rating)"
    )
    tail_item_ratings = users.where("user_id % 2 = 0").selectExpr(
        "user_id", "user_id", "4D"
    )
    requests = users.where("user_id % 2 = 1").selectExpr(
        "user_id", "user_id - 1 AS item_id"
    )
    train = hot_item_ratings.union(tail_item_ratings)
    assert request_product(requests, train, USERS).visits.isEmpty()
    prediction_counts = (
        predict_user_cf(train, requests).groupBy("prediction", "n_neighbors").count()
    )
    assert prediction_counts.collect() == [(pytest.approx(4.0), 1, 15_000)]


def test_cold_start_requests_are_not_joined_with_hot_item_raters(spark):
    users = spark.range(30_000).toDF("user_id")
    train = users.selectExpr(
        "user_id", "stack(2, -1L, 1D, -2L, 5D) AS (item_id, rating)"
    )
    product = request_product(
        train.selectExpr("-1 - user_id AS user_id", "item_id"), train, USERS
    )
    assert product.direct_visits is None and product.visits.isEmpty()


def test_edge_case_data_covers_all_request_product_paths(
    spark, awkward_dir, low_limits
):
    split = inputs.split(spark, awkward_dir)
    product = request_product(split.requests, split.train, USERS)
    for visits in (product.visits, product.heavy_visits, product.direct_visits):
        assert not visits.where("NOT asks").isEmpty()


def test_user_who_rated_all_items_does_not_cause_pair_explosion(spark):
    interactions = spark.range(50_000).selectExpr(
        "explode(array(1, id + 2)) AS user_id", "id AS item_id"
    )
    assert similar_items(interactions, CLASSIC).isEmpty()
    nearest = collect_as_dict(
        top_k_jaccard_neighbors(interactions, k=1), "item_id", "neighbor_id"
    )
    assert nearest == dict.fromkeys(range(49_999), 49_999) | {49_999: 49_998}


def test_duplicate_sets_are_counted_and_clustered_as_one_group(spark):
    interactions = spark.range(50_000).selectExpr(
        "explode(array(1L, 2L)) AS user_id", "id AS item_id"
    )
    graph = similarity_graph(interactions)
    assert collect_as_dict(graph.counted_links(), "a b", "n_pairs") == {
        (0, 0): 50_000 * 49_999 // 2
    }
    assert assign_clusters(graph).drop("item_id").distinct().collect() == [(0, 50_000)]


def test_duplicate_sets_do_not_cause_pair_explosion_for_few_requests(spark):
    train = spark.range(50_000).selectExpr(
        "stack(2, 1L, 1D, 2L, 5D) AS (user_id, rating)", "id AS item_id"
    )
    train = train.union(
        make_df(spark, [(3, 2, 0), (3, 4, 1)], "user long, rating double, item long")
    )
    predictions = predict_item_cf_lsh(
        train, make_df(spark, [(3, 7), (9, 7)], PAIR_SCHEMA)
    )
    assert sorted(predictions.collect()) == [
        (3, 7, 3.0, 2, False),
        (9, 7, None, 0, True),
    ]

    reference_pairs = make_df(
        spark, [(0, 5), (5, 6), (6, 5), (5, 50_000)], "item_a long, item_b long"
    )
    metrics = graph_precision_recall(similarity_graph(train), reference_pairs).first()
    assert metrics[:3] == (2, 50_000 * 49_999 // 2 - 2, 2)


def test_classic_neighbors_are_limited_to_top_k_with_full_count(spark):
    train = spark.range(300).selectExpr(
        "stack(3, 1L, 1D, 2L, 5D, 3L, 2D) AS (user_id, rating)", "id AS item_id"
    )
    requests = make_df(spark, [(3, 0), (3, 1)], PAIR_SCHEMA)
    neighbors = top_k_request_neighbors(
        requests, train.where("user_id < 3 OR item_id > 1"), ITEMS, CLASSIC
    )
    assert collect_as_dict(
        neighbors.groupBy("item_id", "n_known").count(), "item_id n_known", "count"
    ) == {
        (0, 298): 10,
        (1, 298): 10,
    }


def test_long_chain_forms_single_connected_component(spark):
    chain = spark.range(498).selectExpr(
        "id * 77 % 499 AS a", "(id + 1) * 77 % 499 AS b"
    )
    assert collect_as_dict(
        connected_components(chain), "node", "root"
    ) == dict.fromkeys(range(1, 499), 0)


def test_colliding_fingerprints_do_not_group_different_sets(spark, monkeypatch):
    original_fingerprint = copies._fingerprint
    monkeypatch.setattr(
        copies,
        "_fingerprint",
        lambda seed: F.count("*") if seed < 2 else original_fingerprint(seed),
    )
    sets = spark.range(4).selectExpr("id AS owner", "id DIV 2 AS member")
    assert collect_as_dict(copies.group_duplicate_sets(sets), "owner", "group_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 2,
    }
