"""Test that source mixing meets its targets and is unbiased and deterministic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tastelink.llm import mixing
from tastelink.llm.mixing import mix_sources, mixing_plan, pivotal_round, source_targets
from tests.llm.corpus import sort_rows, edge_case_rows, table, split_words
from tests.support import collect_as_dict

SOURCE_TEXT_SCHEMA = "doc_id long, text string, source string"


def test_pivotal_round_preserves_total_and_expected_values():
    probabilities = [0.2, 0.9, 0.0, 0.5, 0.35, 0.7]
    sizes = [30, 7, 0, 7, 100, 1]
    draws = np.random.default_rng(7).random((20_000, 6))
    outcomes = np.array([pivotal_round(probabilities, sizes, row) for row in draws])
    np.testing.assert_allclose(outcomes @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(outcomes.mean(axis=0), probabilities, atol=0.01)
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    sizes = [(None, 1000), ("é", 500), ("b", 100), ("B", 10), ("c", 0)]
    sources_df = table(spark, sizes, "source string, source_size long").select(
        "source", "source_size"
    )
    # The weights are B 5, b 2, c 1, é 5 and null 2, and the budget is 2415.
    targets = collect_as_dict(
        source_targets(sources_df, (5, 2, 1), 1.5, 2), "source", "target"
    )
    assert targets == pytest.approx({"B": 20, "b": 200, "c": 0, "é": 1000, None: 1195})

    weights_df = table(
        spark, [("é", 1.0), (None, 3.0), ("z", 9.0)], "source string, weight double"
    )
    targets = collect_as_dict(
        source_targets(sources_df, weights_df, 0.4, 2), "source", "target"
    )
    assert targets == pytest.approx({"B": 0, "b": 0, "c": 0, "é": 161, None: 483})


def test_deep_tree_meets_targets_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 12)
    rng = random.Random(8)
    source_names = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (n, "w " * rng.randrange(1, 40), rng.choice(source_names)) for n in range(600)
    ]
    rows += [(doc_id, text and text[:60], "hot") for doc_id, text in edge_case_rows()]
    docs_df = table(spark, rows, SOURCE_TEXT_SCHEMA)
    plan = mixing_plan(docs_df, (5, 2, 1), budget=1.2).collect()

    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected_sizes)
    assert {row.copies for row in plan} == {0, 1, 2}
    targets = {row.source: row.target for row in plan}
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in plan))
    assert sampled_sizes == pytest.approx(targets, abs=20)

    mixed_df = mix_sources(docs_df.repartition(3), (5, 2, 1), budget=1.2)
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [(row.doc_id,) for row in plan for _ in range(row.copies)]
    assert sort_rows(mixed_df.select("doc_id")) == sort_rows(expected)


def test_very_long_document_rounds_to_nearest_copy_count(spark):
    docs_df = table(
        spark, [(1, "w " * 200_000, "a"), (2, None, "b")], SOURCE_TEXT_SCHEMA
    )
    assert collect_as_dict(
        mixing_plan(docs_df, (1,), budget=1.7), "doc_id", "copies"
    ) == {1: 2, 2: 0}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], SOURCE_TEXT_SCHEMA), (1,)).isEmpty()
