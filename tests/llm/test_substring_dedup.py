"""Test substring deduplication against a brute-force sliding-window scan."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tastelink.llm.de_bruijn import Shard, cut_paths
from tastelink.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_as_dict


def brute_force_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0], row[1] or "")
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions), sorted(
            removed_positions
        )


def make_overlapping_texts():
    """Generate rows with overlapping passages repeated within and across documents."""
    rng, texts = random.Random(10), []
    for _ in range(80):
        words = generate_text(rng, rng.randrange(60), rng.choice([3, 3000])).split()
        for _ in range(rng.randrange(4)):
            source_words = rng.choice([*texts, words])
            start = rng.randrange(len(source_words) + 1)
            words += (
                source_words[start : start + rng.randrange(15, 70)]
                + generate_text(rng, 1).split()
            )
        texts.append(words)
    texts += [texts[5], texts[5], ["tick", "tock"] * 40, ["tock", "tick"] * 11]
    return [
        (n * 37 % 101, rng.choice([" ", "\n", " \t"]).join(t))
        for n, t in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(20, 30_000), (20, 2**22), (5, 50_000), (2, 90_000)]
)
def test_dedup_matches_brute_force(spark, window, shard_bytes):
    rows = make_overlapping_texts() + edge_case_rows()
    results = remove_repeated_passages(
        table(spark, rows), window, shard_bytes
    ).collect()
    actual = [
        (
            doc_id,
            split_words(text),
            n_words,
            n_removed,
            [p for span in removed_spans for p in range(*span)],
        )
        for doc_id, text, n_words, n_removed, removed_spans in results
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\n\na  b\tc y\nz\n")]
    texts = collect_as_dict(
        remove_repeated_passages(table(spark, rows), window=3), "doc_id", "text"
    )
    assert texts == {1: "a b c", 2: " x\n\ny\nz\n"}


def test_keeps_passage_with_same_edge_hash_but_different_words():
    shard = Shard(
        pa.table({"doc_id": [1, 2], "text": ["a b c d", "a b c e"]}), window=3
    )
    path = {"source_shard": [9], "place": [0], "length": [4]}
    path["edge"] = shard.edges()[:1].view(np.int64)
    path["digest"] = shard.digests(np.array([0]), np.array([4]))
    assert cut_paths(0, shard, pa.table(path))["n_removed"].to_pylist() == [4, 0]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert remove_repeated_passages(table(spark, rows)).collect() == [
        (1, "", 0, 0, [])
    ] * len(rows)
