"""Arrow batch and NumPy array helpers for task-local processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastelink.session import prepare

CHUNK_BYTES = 2**21
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_for_texts(spark: SparkSession) -> SparkSession:
    """`prepare` a session, limiting Arrow batches to `CHUNK_BYTES` unless a limit is already set.

    Spark's default batch is 32 times as large, and is held in both the JVM and the Python worker.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, CHUNK_BYTES)
    return prepare(spark)


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches at row boundaries into chunks of about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).fill_null(0))[
            :-1
        ]
        starts, lengths = find_runs(byte_offsets // CHUNK_BYTES)
        for start, length in zip(starts, lengths, strict=True):
            yield batch.slice(start, length)
    # Python workers are reused, and the next task may need this memory outside the Arrow pool.
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each chunk, so memory use scales with chunk size, not partition size."""
    return df.mapInArrow(lambda batches: map(func, text_chunks(batches)), schema)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all `keys` are constant."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_groups(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    _, lengths = find_runs(values[order])
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(lengths > 1, lengths)
    return mask


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any interval [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
