"""Prune inverted-list probes using only product quantization (PQ) codes.

Sending a vector to every list it probes would shuffle the table once per probe, although most
probes find no match. PQ codes are small, so one task can hold a shard of many neighboring lists.
Each query vector is sent to a shard once, however many of its lists it probes, and only ids are
returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastelink.llm.batches import lengths_to_offsets, positions_within_groups, find_runs
from tastelink.llm.product_quantizer import (
    Index,
    code_matrix,
    lists_to_matrix,
    unit_vectors,
)

SHARD_BYTES = 2**25
VISITOR_BYTES = 2**26
MEMBERS_PER_STEP = 8192
VISITORS_PER_STEP = 128
BLOCKS_PER_BATCH = 16
BLOCKS = pa.schema(
    {"task": pa.int32(), "members": pa.binary(), "visitors": pa.binary()}
)


def screen(entries: DataFrame, n_entries: int, index: Index) -> DataFrame:
    """Return the candidate nodes that PQ table lookups cannot rule out.

    Each entry has a `node`, `embedding`, `probes`, `code`, `error` and `is_member`, which marks
    membership in its first probed list. The result has each candidate `node`, the lists it still
    needs to probe (`visits`), and whether it may match another node's query (`is_sought`). No probe
    that would find a match is pruned.
    """
    layout = _ShardLayout.plan(entries, n_entries, index)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_batch in batched(
            chain.from_iterable(map(layout.blocks, batches)), BLOCKS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(block_batch, BLOCKS)

    return (
        entries.withColumn("draw", F.shiftrightunsigned(F.xxhash64("node"), 1))
        .mapInArrow(pack_blocks, from_arrow_schema(BLOCKS))
        .repartitionById(int(layout.first_tasks[-1]), "task")
        .groupBy("task")
        .applyInArrow(lambda blocks: _screen_task(blocks, index), "node long, list int")
        .groupBy("node")
        .agg(
            F.collect_set("list").alias("visits"),
            F.bool_or(F.isnull("list")).alias("is_sought"),
        )
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Inverted lists concatenated at offsets `list_starts` and split into shards of `size` members.

    A hot list therefore spans several shards. Each shard's task ids start at its offset in
    `first_tasks`. Every task receives all of its shard's codes and a share of its queries.
    """

    index: Index
    list_starts: np.ndarray
    size: int
    first_tasks: np.ndarray

    @classmethod
    def plan(cls, entries: DataFrame, n_entries: int, index: Index) -> _ShardLayout:
        """Plan the shards from per-list counts. The index bounds the number of rows collected."""
        list_stats = (
            entries.select("is_member", F.posexplode("probes").alias("rank", "list"))
            .groupBy("list")
            .agg(F.expr("count_if(is_member AND rank = 0)"), F.count("*"))
            .toArrow()
        )
        list_ids, *counts = (column.to_numpy() for column in list_stats.columns)
        n_members, probe_counts = np.zeros((2, len(index.lists)), np.int64)
        n_members[list_ids], probe_counts[list_ids] = counts

        member_dtype, query_dtype = _record_dtypes(index)
        list_starts = lengths_to_offsets(n_members)
        size = max(1, SHARD_BYTES // member_dtype.itemsize)
        list_idx, shards = _shards_for_lists(list_ids, list_starts, size)
        n_queries = np.minimum(
            np.bincount(shards, probe_counts[list_ids[list_idx]], minlength=1),
            n_entries,
        )
        parallelism = entries.sparkSession.sparkContext.defaultParallelism
        n_tasks = np.ceil(n_queries * query_dtype.itemsize / VISITOR_BYTES).astype(
            np.int64
        )
        n_tasks = np.maximum(n_tasks, math.ceil(parallelism / len(n_tasks)))
        return cls(index, list_starts, size, lengths_to_offsets(n_tasks))

    def blocks(self, entries: pa.RecordBatch) -> Iterator[dict]:
        """Serialize entries into blocks of `members` or queries (`visitors`) for each `task`."""
        member_dtype, query_dtype = _record_dtypes(self.index)
        nodes, errors, hashes = (
            entries[name].to_numpy() for name in ("node", "error", "draw")
        )
        probes = lists_to_matrix(entries["probes"])
        vectors = unit_vectors(lists_to_matrix(entries["embedding"]))
        n_tasks = np.diff(self.first_tasks)

        rows = np.flatnonzero(entries["is_member"].to_numpy(zero_copy_only=False))
        start = self.list_starts[probes[rows, 0]]
        end = self.list_starts[probes[rows, 0] + 1]
        shards = (start + hashes[rows] % (end - start)) // self.size
        member_idx, tasks = _expand_ranges(self.first_tasks[shards], n_tasks[shards])
        member_fields = [nodes, probes[:, 0], errors, code_matrix(entries["code"])]
        yield from _pack_task_blocks(
            "members", _to_records(member_fields, member_dtype), rows[member_idx], tasks
        )

        probe_idx, shards = _shards_for_lists(
            probes.ravel(), self.list_starts, self.size
        )
        rows = probe_idx // self.index.n_probes
        tasks = self.first_tasks[shards] + hashes[rows] % n_tasks[shards]
        yield from _pack_task_blocks(
            "visitors", _to_records([nodes, probes, vectors], query_dtype), rows, tasks
        )


def _record_dtypes(index: Index) -> tuple[np.dtype, np.dtype]:
    """Return the structured dtypes used to serialize member and query records."""
    n_subspaces, _, subspace_dim = index.codebooks.codewords.shape
    member_fields = [("list", "<i4"), ("error", "<f4"), ("code", "u1", (n_subspaces,))]
    query_fields = [
        ("probes", "<i4", (index.n_probes,)),
        ("unit", "<f4", (n_subspaces * subspace_dim,)),
    ]
    return np.dtype([("node", "<i8"), *member_fields]), np.dtype(
        [("node", "<i8"), *query_fields]
    )


def _to_records(fields: list[np.ndarray], dtype: np.dtype) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype, shape=len(fields[0])))


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, starts[range_idx] + positions_within_groups(lengths)


def _shards_for_lists(
    list_ids: np.ndarray, list_starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of indices into `list_ids` and the shards each list spans."""
    start = list_starts[list_ids]
    end = list_starts[list_ids + 1]
    return _expand_ranges(
        start // size, np.where(end > start, (end - 1) // size - start // size + 1, 0)
    )


def _pack_task_blocks(
    column: str, records: np.ndarray, rows: np.ndarray, tasks: np.ndarray
) -> Iterator[dict]:
    """Yield one serialized block per task, deduplicating the rows assigned to it."""
    tasks, rows = np.divmod(np.unique(tasks * len(records) + rows), len(records))
    for start, length in zip(*find_runs(tasks), strict=True):
        yield {
            "task": int(tasks[start]),
            column: records[rows[start : start + length]].tobytes(),
        }


def _batch_slices(start: int, end: int, batch_size: int) -> list[slice]:
    return [
        slice(offset, min(offset + batch_size, end))
        for offset in range(start, end, batch_size)
    ]


def _screen_task(blocks: pa.Table, index: Index) -> pa.Table:
    """Return queries with each `list` they may match in, and candidate members with a null `list`."""
    members, queries = (
        np.frombuffer(b"".join(blocks[column].drop_null().to_pylist()), dtype)
        for column, dtype in zip(
            ("members", "visitors"), _record_dtypes(index), strict=True
        )
    )
    members = members[np.argsort(members["list"])]
    list_ids = queries["probes"].ravel()
    order = np.argsort(list_ids)
    list_ids = list_ids[order]
    query_idx = order // index.n_probes
    is_candidate = np.zeros(len(members), bool)
    has_candidates = np.zeros(len(list_ids), bool)

    for start, length in zip(*find_runs(members["list"]), strict=True):
        list_id = members["list"][start]
        for member_slice, probe_slice in product(
            _batch_slices(start, start + length, MEMBERS_PER_STEP),
            _batch_slices(
                *np.searchsorted(list_ids, [list_id, list_id + 1]), VISITORS_PER_STEP
            ),
        ):
            member_batch = members[member_slice]
            query_batch = queries[query_idx[probe_slice]]
            may_match = index.may_link(
                member_batch["code"],
                member_batch["error"],
                query_batch["unit"],
                list_id,
            )
            may_match &= member_batch["node"][:, None] != query_batch["node"]
            is_candidate[member_slice] |= may_match.any(axis=1)
            has_candidates[probe_slice] |= may_match.any(axis=0)

    member_nodes = members["node"][is_candidate]
    query_nodes = queries["node"][query_idx[has_candidates]]
    list_ids = pa.concat_arrays(
        [pa.nulls(len(member_nodes), pa.int32()), pa.array(list_ids[has_candidates])]
    )
    return pa.table(
        {"node": np.concatenate([member_nodes, query_nodes]), "list": list_ids}
    )
