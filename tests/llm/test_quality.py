"""Test quality rules against a Python reference, and likelihood-ratio scoring on unseen documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from tastelink.llm.quality import fit_log_ratios, score_quality
from tests.llm.corpus import (
    sort_rows,
    edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_as_dict


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
    )
    return (
        doc_id,
        *counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
        0.0,
    )


def test_uses_rules_only_without_trusted_text_and_matches_reference(spark):
    rng = random.Random(11)
    lines = [generate_text(rng, rng.randrange(9), 6) for _ in range(20)] + [
        " ",
        "a <b> | #1\r",
        "$",
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=n % 12))) for n in range(100)
    ] + edge_case_rows()
    boundary_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    rows += [(101, boundary_text), (102, boundary_text.replace(" 7", ""))]
    docs_df = table(spark, rows)
    scored_df = score_quality(docs_df, fit_log_ratios(docs_df, docs_df.limit(0)))
    assert sort_rows(scored_df) == sort_rows(
        expected_quality_metrics(*row) for row in rows
    )


def test_separates_clean_from_corrupted_unseen_documents(spark):
    # Corrupt the text in ways that the heuristic rules do not detect.
    corruptions = [
        lambda t: t.replace(" ", " | "),
        lambda t: t.upper().replace(" ", "!! "),
    ]
    rng = random.Random(12)
    texts = [generate_text(rng, rng.randrange(30, 300)) for _ in range(400)]
    rows = [
        (n, corruptions[n % 2](text) if n >= 340 else text)
        for n, text in enumerate(texts)
    ]
    docs_df = table(spark, rows)
    log_ratios = fit_log_ratios(docs_df, docs_df.where("doc_id < 200"), sample_size=120)
    actual = collect_as_dict(score_quality(docs_df, log_ratios), "doc_id", "kept")
    assert actual == {n: n < 340 for n in range(400)}


def test_log_ratios_use_smoothed_counts(spark):
    docs_df = table(spark, [(n, "good" if n < 30 else "BAD") for n in range(90)])
    log_ratios = fit_log_ratios(docs_df, docs_df.where("doc_id < 30"))
    expected = np.log([20 / 80, 110 / 50])
    np.testing.assert_allclose(np.sort(log_ratios[log_ratios != 0]), expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).isEmpty()
