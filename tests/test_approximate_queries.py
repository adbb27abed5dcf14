"""Tests that sampled and approximate results are within their error bounds of exact results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastelink.operators.jaccard import similarity_graph
from tastelink.operators.ratings import sample_cells
from tastelink.operators.sketches import (
    audience_sketches,
    estimate_jaccard,
    neighborhood_reach,
)
from tastelink.plans import (
    audiences,
    audiences_sql,
    matrix,
    matrix_sql,
)
from tastelink.sources.csv_files import read_requests
from tests.support import assert_same_table, make_df, collect_as_dict, run_sql

PAIR = "user_id item_id"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_minhash_search_has_high_recall_and_no_false_positives(spark, data_dir):
    exact = collect_as_dict(
        run_sql(audiences_sql.SIMILAR_ITEMS_EXACT, data_dir), "item_a item_b", "jaccard"
    )
    approx = collect_as_dict(
        audiences.similar_items_approx(spark, data_dir), "item_a item_b", "jaccard"
    )
    assert approx.items() <= exact.items()
    assert len(approx) >= 0.9 * len(exact)
    assert {pair for pair, jaccard in exact.items() if jaccard == 1} <= approx.keys()


def test_jaccard_estimates_match_exact_scores_for_known_items(
    spark, data_dir, tmp_path
):
    query = f"FROM ({audiences_sql.SCORE_LISTED_PAIRS}) WHERE n_a > 0 AND n_b > 0"
    exact = collect_as_dict(run_sql(query, data_dir), "item_a item_b", "jaccard")
    estimates = audiences.jaccard_estimates(spark, data_dir, str(tmp_path))
    assert collect_as_dict(estimates, "item_a item_b", "estimate") == pytest.approx(
        exact
    )
    assert not spark.read.parquet(str(tmp_path / "sketches")).isEmpty()


def test_reach_is_exact_for_small_audiences(spark, awkward_dir):
    exact = run_sql(audiences_sql.EXACT_NEIGHBORHOOD_REACH, awkward_dir)
    assert_same_table(audiences.approx_neighborhood_reach(spark, awkward_dir), exact)


def test_large_audience_sketches_are_compact_and_accurate(spark):
    ranges = make_df(
        spark, [(1, 0), (2, 0), (3, 10_000), (4, 30_000)], "item_id long, start long"
    )
    interactions = ranges.selectExpr(
        "item_id", "explode(sequence(start, start + 39999)) AS user_id"
    )
    sketches = audience_sketches(interactions.repartition(3))
    assert sketches.agg(F.max(F.length("sketch"))).first()[0] < 20_000

    pairs = make_df(spark, [(1, 2), (1, 3), (1, 4)], "item_a long, item_b long")
    estimates = collect_as_dict(estimate_jaccard(pairs, sketches), "item_b", "estimate")
    assert estimates == {
        2: 1.0,
        3: pytest.approx(0.6, abs=0.05),
        4: pytest.approx(1 / 7, abs=0.05),
    }
    reach = collect_as_dict(
        neighborhood_reach(similarity_graph(interactions)), "item_id", "reach"
    )
    assert reach == pytest.approx(
        {1: 50_000, 2: 50_000, 3: 50_000, 4: 40_000}, rel=0.04
    )


def test_request_sample_is_unbiased_and_round_trips(spark, sample_dir, tmp_path):
    ratings = collect_as_dict(
        run_sql(matrix_sql.RATING_MATRIX, sample_dir), PAIR, "rating"
    )
    sampled = collect_as_dict(
        matrix.sample_test_requests(spark, sample_dir, str(tmp_path)), PAIR, "rating"
    )
    assert sampled.items() <= ratings.items()
    most_rated_item = Counter(item for _, item in ratings).most_common(1)[0][0]
    strata = [list(ratings), [pair for pair in ratings if pair[1] == most_rated_item]]
    strata += [
        [pair for pair in ratings if ratings[pair] == value]
        for value in set(ratings.values())
    ]
    for pairs in strata:
        n_sampled = len(sampled.keys() & pairs)
        assert abs(n_sampled - 0.2 * len(pairs)) <= 2 * math.sqrt(len(pairs)) + 1
    written = read_requests(spark, str(tmp_path / "test_requests"))
    assert collect_as_dict(written, PAIR, "n_lines") == dict.fromkeys(sampled, 1)


def test_sampling_depends_only_on_pair_and_seed(spark):
    pairs = spark.range(2000).selectExpr("id DIV 40 AS user_id", "id % 40 AS item_id")
    sampled = set(sample_cells(pairs, 0.2, seed=1).collect())
    subset_sample = sample_cells(
        pairs.where("item_id < 9").repartition(5), 0.2, seed=1
    ).collect()
    assert set(subset_sample) == {row for row in sampled if row.item_id < 9}
    assert set(sample_cells(pairs, 0.2, seed=2).collect()) != sampled
