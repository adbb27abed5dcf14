"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from tastelink.llm import code_screening, embedding_dedup
from tastelink.llm.embedding_dedup import embedding_groups
from tests.llm.corpus import sort_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    vectors, noise = normalize_vectors(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_groups(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    roots = np.arange(len(vectors))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, len(vectors)).min(axis=1),
            roots,
        )
    return adjacency.sum(axis=1) - 1, roots


def run_embedding_groups(spark, vectors, **options):
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    return embedding_groups(vectors_df, **options).toPandas().sort_values("vec_id")


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(5)
    originals = rng.normal(size=(2000, 64))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals, rng.uniform(0.895, 0.91, 2000), rng),
        ]
    )
    n_links, _ = brute_force_groups(vectors)
    actual = run_embedding_groups(spark, vectors, sample_size=1000)
    assert (actual.n_links <= n_links).all()
    assert actual.n_links.sum() >= 0.95 * n_links.sum() > 2000


def test_clusters_chains_and_duplicates_match_brute_force_across_tiles(
    spark, monkeypatch
):
    for name, value in {
        "TILE_MEMBERS": 16,
        "TILE_VISITORS": 400,
        "CROWDED_LIST": 20,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    for name, value in {"SHARD_BYTES": 2000, "VISITOR_BYTES": 60_000}.items():
        monkeypatch.setattr(code_screening, name, value)
    rng = np.random.default_rng(6)
    centre = np.tile(rng.normal(size=10), (200, 1))
    dense_cluster = make_vectors_at_cosine(centre, rng.uniform(0.995, 1, 200), rng)
    border_vectors = make_vectors_at_cosine(
        centre[:60], rng.uniform(0.8, 0.99, 60), rng
    )
    duplicates = dense_cluster[:9], border_vectors[:9], 3 * border_vectors[:5]
    vectors = np.vstack(
        [rng.normal(size=(400, 10)), dense_cluster, border_vectors, *duplicates]
    )
    n_links, roots = brute_force_groups(vectors)
    actual = run_embedding_groups(spark, vectors, recall=1)
    assert list(actual.n_links) == list(n_links) and list(actual.component_id) == list(
        roots
    )
    assert list(actual.kept) == list(roots == np.arange(len(roots)))


def test_reranks_only_vectors_with_candidates(spark, monkeypatch):
    screen_results = []

    def screen_spy(*args):
        screen_results.append(code_screening.screen(*args))
        return screen_results[-1]

    monkeypatch.setattr(embedding_dedup, "screen", screen_spy)
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(originals[:20], np.full(20, 0.99), rng)]
    )
    assert list(run_embedding_groups(spark, vectors).n_links) == list(
        brute_force_groups(vectors)[0]
    )
    assert screen_results[0].count() <= 50


def test_counts_links_in_dense_cluster_without_enumerating_pairs(spark):
    cluster_df = spark.range(45_000).selectExpr(
        "id AS vec_id", "array(100D, sin(id), cos(id), sin(7 * id)) AS embedding"
    )
    summary_df = embedding_groups(cluster_df).groupBy("n_links", "component_id").count()
    assert summary_df.collect() == [(44_999, 0, 45_000)]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    unmatched_rows = [*enumerate(invalid_vectors), (20, [1.0, 1.0, 0.0])]
    similar_rows = [
        (21, [1e300, 1e300]),
        *[(22, [1e-300, 1e-300])] * 2,
        (None, [1.0, 1.1]),
    ]
    expected = [(n, 0, n, True) for n, _ in unmatched_rows] + [
        (n, 3, 21, n == 21) for n, _ in similar_rows
    ]
    assert sort_rows(
        embedding_groups(table(spark, unmatched_rows + similar_rows, VECTOR_SCHEMA))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(table(spark, [], VECTOR_SCHEMA)).isEmpty()
