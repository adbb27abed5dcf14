"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor, ends the lineage of iterative jobs, and gives
the planner a true size on which to base its choice between broadcast and shuffle. The
shuffles that made it are never read again, so their files are dropped as soon as it is written.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tastelink.files import resolve_hadoop_path

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 delta-encodes ids, which compresses well when rows are sorted.
COMPACT_FILES = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_writers: Counter[SparkSession] = Counter()
_writers_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastelink-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{shared_folder(spark)}/tastelink/{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, *, compact: bool = False
) -> DataFrame:
    """Write `rows` to a scratch table and read it back, using the `spark` session if given.

    The table is kept until it is dropped or the enclosing `scratch_scope` exits, or otherwise until
    the application exits. A `compact` table uses less disk, but the planner underestimates its
    size, so joins against it must prevent it from being broadcast.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    with _shuffle_cleanup(rows.sparkSession):
        rows.write.options(**(COMPACT_FILES if compact else {})).parquet(path)
    scoped_paths = _scoped_tables.get()
    if scoped_paths is None:
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _paths[table] = path
    return table


def drop_materialized(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`, ignoring any other DataFrame."""
    for table in tables:
        if path := _paths.pop(table, None):
            file_system, hadoop_path = resolve_hadoop_path(table.sparkSession, path)
            file_system.delete(hadoop_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, unless the session configures it explicitly.

    Spark otherwise keeps shuffle files until garbage collection. The setting must be unset after
    the writes, because a DataFrame that is collected twice rereads its shuffle files.
    """
    with _writers_lock:
        owns_config = spark in _writers or spark.conf.get(DROP_SHUFFLES, None) is None
        if owns_config:
            spark.conf.set(DROP_SHUFFLES, "true")
            _writers[spark] += 1
    try:
        yield
    finally:
        if owns_config:
            with _writers_lock:
                _writers[spark] -= 1
                if not _writers[spark]:
                    del _writers[spark]
                    spark.conf.unset(DROP_SHUFFLES)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch tables created within the block and delete them on exit."""
    scoped_paths: list[str] = []
    token = _scoped_tables.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scoped_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
