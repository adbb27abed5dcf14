"""Tests that scratch tables use the shared directory and that cleanup removes nothing else."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tastelink import scratch
from tastelink.parallel import run_concurrently
from tastelink.scratch import materialize, scratch_scope, shared_folder


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "/shared/"}))
        == "/shared"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        tables = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        scoped_dirs = [get_table_dir(table) for table in tables]
        assert all(table_dir.exists() for table_dir in scoped_dirs)
    assert not any(table_dir.exists() for table_dir in scoped_dirs)
    assert outer_df.count() == 3
    assert get_table_dir(outer_df).is_relative_to(urlparse(shared_folder(spark)).path)


def test_drop_materialized_ignores_reloaded_and_derived_dataframes(spark):
    df = materialize(spark.range(3))
    table_dir = get_table_dir(df)
    scratch.drop_materialized(spark.read.parquet(str(table_dir)), df.select("id"))
    assert table_dir.exists()
    scratch.drop_materialized(df)
    assert not table_dir.exists()


def test_materialize_with_cleanup_removes_intermediate_tables(spark):
    intermediate_dirs = []

    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_dirs.append(get_table_dir(intermediate_df))
        return intermediate_df.where("id > 0")

    assert scratch.materialize_with_cleanup(spark, compute).count() == 2
    assert not intermediate_dirs[0].exists()


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            file
            for root in manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    shuffled_df = spark.range(1000).repartition(3)
    materialize(shuffled_df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert spark.conf.get(scratch.DROP_SHUFFLES, None) is None
