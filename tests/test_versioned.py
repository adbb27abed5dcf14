"""Versioned tables apply batches idempotently, prune lookup scans and keep disk usage bounded."""

from __future__ import annotations

import pytest

from tastelink.sources import versioned
from tastelink.sources.versioned import UpsertTable
from tests.support import make_df, collect_as_dict, session_settings

SCHEMA = "key long, value string"


def test_replayed_and_uncommitted_batches_are_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(0, make_df(spark, [(1, "a"), (2, "b")], SCHEMA))
    table.upsert(0, make_df(spark, [(9, "repeated")], SCHEMA))
    table.upsert(1, make_df(spark, [(2, "c")], SCHEMA), replacing=table.read())
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "mark_finished", lambda *_: None)
        table.upsert(2, make_df(spark, [(9, "unfinished")], SCHEMA))
    assert collect_as_dict(table.read(), "key", "value") == {2: "c"}

    table.upsert(2, make_df(spark, [(1, "d")], SCHEMA))
    history = [
        collect_as_dict(table.read(batch_id), "key", "value")
        for batch_id in range(-1, 3)
    ]
    assert history == [{}, {1: "a", 2: "b"}, {2: "c"}, {1: "d", 2: "c"}]
    with pytest.raises(ValueError, match="cannot take batch 0"):
        table.upsert(0, table.read())


def test_lookup_scans_small_fraction_of_table(spark, tmp_path, monkeypatch):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    with session_settings(spark, {"parquet.block.size": "20000"}):
        table.upsert(
            0, spark.range(100_000).selectExpr("id AS key", "string(id) AS value")
        )
    lookup_keys = make_df(spark, [(7,), (7,), (99_999,), (-1,)], "key long")
    assert collect_as_dict(table.lookup(lookup_keys), "key", "value") == {
        7: "7",
        99_999: "99999",
    }

    monkeypatch.setattr(versioned, "lookup_join", lambda df, *_: df)
    pre_join_df = table.lookup(lookup_keys)
    pre_join_df.collect()
    scan = pre_join_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 5000


def test_retention_bounds_disk_usage_and_preserves_files_from_earlier_runs(
    spark, tmp_path
):
    initial_df = spark.range(5).selectExpr("id AS key", "'first run' AS value")
    UpsertTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(0, initial_df)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(1, 32):
        table.upsert(batch_id, make_df(spark, [(batch_id % 2, str(batch_id))], SCHEMA))
        assert len(list(tmp_path.glob("snapshots/*"))) <= 2
        assert (
            len(list(tmp_path.glob("changes/*"))) <= 2 * versioned.BATCHES_PER_SNAPSHOT
        )
    assert collect_as_dict(table.read(), "key", "value") == collect_as_dict(
        initial_df, "key", "value"
    ) | {0: "30", 1: "31"}
    assert (tmp_path / "changes" / "batch-000000000").exists()
    with pytest.raises(ValueError, match="no longer has batch 3"):
        table.read(3)
