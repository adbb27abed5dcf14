"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

import json
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Use a custom marker because clusters may disable Spark's `_SUCCESS` file.
FINISHED_MARKER = "_FINISHED"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`, using the session's configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from `DataFrame.inputFiles`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to indicate that `folder` is fully written."""
    file_system, marker = resolve_hadoop_path(spark, f"{folder}/{FINISHED_MARKER}")
    file_system.create(marker, True).close()


def list_finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that have a completion marker."""
    file_system, pattern = resolve_hadoop_path(spark, f"{parent}/*/{FINISHED_MARKER}")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_json(spark: SparkSession, path: str, value: dict[str, Any]) -> None:
    """Write a small JSON document, overwriting any existing file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(value, indent=2)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by `write_json`."""
    return json.loads(spark.read.text(path, wholetext=True).first().value)
