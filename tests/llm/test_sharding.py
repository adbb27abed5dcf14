"""Test jump consistent hashing against the published algorithm, and shard and slot assignment."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tastelink.llm.sharding import assign_shards, jump_hash, shard_for_key, write_shards
from tests.llm.corpus import sort_rows, edge_case_rows, table


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_reference(spark, n_shards):
    rng = random.Random(15)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    keys_df = table(spark, [(key,) for key in keys], "key long")
    actual_df = keys_df.select("key", jump_hash(F.col("key"), n_shards))
    assert dict(actual_df.collect()) == {
        key: reference_jump_hash(key, n_shards) for key in keys
    }


def test_adding_shard_moves_keys_evenly_and_only_to_new_shard(spark):
    transitions = (
        spark.range(36_000)
        .groupBy(shard_for_key("id", 8), shard_for_key("id", 9))
        .count()
        .collect()
    )
    expected = {(s, s): 4000 for s in range(8)} | {(s, 8): 500 for s in range(8)}
    assert {(old, new): count for old, new, count in transitions} == pytest.approx(
        expected, rel=0.15
    )


def test_slots_are_contiguous_and_written_shards_match_assignment(spark, tmp_path):
    rows = [(n, "same") for n in range(200)] + edge_case_rows()
    docs_df = table(spark, rows)
    sharded_df = assign_shards(docs_df, 4)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    assert sort_rows(sharded_df.select("doc_id", "text")) == sort_rows(rows)
    for _, shard in sharded_df.toPandas().sort_values("slot").groupby("shard"):
        assert list(shard.slot) == list(range(len(shard)))
        assert shard.doc_id.dropna().is_monotonic_increasing

    write_shards(docs_df, str(tmp_path / "out"), 4)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert sort_rows(written_df.select("doc_id", "shard")) == sort_rows(
        sharded_df.select("doc_id", "shard")
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(table(spark, []), 8).isEmpty()
