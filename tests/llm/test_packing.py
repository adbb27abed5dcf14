"""Test that sequence packing preserves token IDs and respects all capacity limits."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tastelink.llm import tokenizing
from tastelink.llm.packing import (
    SequenceCapacity,
    best_fit,
    dot_product,
    pack_pieces,
    pack_documents,
    residual_norm,
    build_sequences,
    token_pieces,
)
from tastelink.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import sort_rows, edge_case_rows, generate_text, table

RNG = random.Random(2)
ROWS = [
    (n, generate_text(RNG, int(2000 ** RNG.random()))) for n in range(300)
] + edge_case_rows()


def make_encoder(tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 80_000)
    tokenizer_json = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encoder = Encoder(tokenizer_json)
    reference_encode = make_encoder(tokenizer_json)
    for rows in (ROWS[:20], ROWS[-30:], ROWS[10:40], edge_case_rows()[:3]):
        ids, counts = encoder.encode(pa.array([text for _, text in rows], pa.string()))
        actual = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [reference_encode(text) for _, text in rows]


def test_sequences_preserve_all_pieces_and_are_nearly_full(spark):
    reference_encode, expected = make_encoder(read_tokenizer()), []
    for doc_id, text in ROWS:
        ids = [*reference_encode(text), 0]
        expected += [
            (doc_id, s // 2048, s, ids[s : s + 2048]) for s in range(0, len(ids), 2048)
        ]

    packed_df = pack_documents(table(spark, ROWS))
    sequences = {
        r.sequence_id: np.frombuffer(r.token_ids, "<u4")
        for r in build_sequences(packed_df).collect()
    }
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length].tolist(),
        )
        for p in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(piece[3]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 2048
    )
    assert len(sequences) <= total_tokens / 2048 + 2


def test_pooled_packing_is_partition_independent_and_handles_low_estimate(spark):
    pieces_df = token_pieces(table(spark, ROWS[:120]), longest=64).drop("token_ids")
    baseline, repartitioned = (
        pack_pieces(df, 40, SequenceCapacity(tokens=64), pool_pieces=16).toPandas()
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert baseline.equals(repartitioned) and len(baseline) == pieces_df.count()
    for _, sequence in baseline.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset + sequence.length) == list(sequence.length.cumsum())
        assert sequence.length.sum() <= 64


@pytest.mark.parametrize("rule", [residual_norm, dot_product])
def test_best_fit_respects_all_capacity_limits(rule):
    capacity = SequenceCapacity(tokens=100, documents=4, attention=3600)
    lengths = np.random.default_rng(0).integers(1, capacity.longest_piece + 1, 500)
    sequence_ids, _ = best_fit(lengths, capacity, rule)
    max_usage = [
        np.bincount(sequence_ids, cost).max()
        for cost in (lengths, lengths**0, lengths**2)
    ]
    assert max_usage == [100, 4, 3600]


def test_weights_determine_sequence_assignment():
    lengths = np.array([7, 4, 4, 1])
    by_tokens, _ = best_fit(lengths, SequenceCapacity(tokens=10, weights=(1, 0, 0)))
    by_attention, _ = best_fit(lengths, SequenceCapacity(tokens=10, weights=(0, 0, 1)))
    assert (list(by_tokens), list(by_attention)) == ([0, 1, 1, 1], [0, 1, 1, 0])


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(table(spark, [])).isEmpty()
