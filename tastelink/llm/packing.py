"""Pack documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost, which is the sum
of the squared lengths when attention stays within each document. Pieces are placed longest first,
using the heuristics of Panigrahy et al., "Heuristics for Vector Bin Packing", 2011.

Best-fit is sequential, so pieces are hash-partitioned into pools that tasks pack independently.
Each pool is a random sample of the lengths and wastes about one sequence in several thousand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelink.llm.batches import (
    lengths_to_offsets,
    positions_within_groups,
    text_chunks,
)
from tastelink.llm.tokenizing import Encoder, read_tokenizer

POOL_PIECES = 8192
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

PackingRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence, and the weight of each limit when scoring placements.

    The attention limit defaults to the cost of a single document that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("every capacity must be positive")

    @property
    def limits(self) -> tuple[int, int, int]:
        """The limits on tokens, documents and attention cost."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that fits into an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))


def residual_norm(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Prefer the sequence with the least capacity left after placement. Packs most tightly."""
    return weights @ (room - demand[:, None]) ** 2


def dot_product(
    room: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Prefer the sequence with the most free capacity where demand is highest. Balances costs."""
    return -(weights * demand) @ room


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingRule = residual_norm,
    end_id: int = 0,
) -> DataFrame:
    """Apply `token_pieces` and `pack_pieces` to `documents`, with one scan and one shuffle."""
    pieces = token_pieces(documents, tokenizer_file, capacity.longest_piece, end_id)
    return pack_pieces(pieces, documents.count(), capacity, rule)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    longest: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `longest` tokens.

    Returns `doc_id`, a zero-based `piece` index, its `start` in the document, its `length`, and
    `token_ids` as little-endian unsigned 32-bit integers. A null or empty text yields only
    `end_id`. Duplicate rows and null ids get no special treatment. Extra columns are ignored.
    """
    definition = read_tokenizer(tokenizer_file)
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        for chunk in text_chunks(batches):
            token_ids, counts = broadcast.value["encoder"].encode(chunk["text"])
            token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
            yield _split_into_pieces(chunk["doc_id"], token_ids, counts + 1, longest)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, longest: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // longest)
    doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
    piece_indices = positions_within_groups(n_pieces)
    lengths = np.minimum(counts[doc_indices] - piece_indices * longest, longest)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * 4),
        pa.py_buffer(ids.astype("<u4")),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * longest,
            "length": lengths,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    rule: PackingRule = residual_norm,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    Existing columns with these two names are replaced; others pass through. `n_documents` only
    sets the number of pools: a task never buffers more than two pools' worth of pieces, regardless
    of partition size. Equal-length pieces are placed in id order, and tied scores go to the oldest
    sequence, so the result does not depend on input partitioning or row order. Empty input gives
    empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pools = (
        pieces.repartition(
            max(1, math.ceil(n_documents / pool_pieces)), "doc_id", "piece"
        )
        .sortWithinPartitions("doc_id", "piece", "length")
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )

    def pack_pool(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        pool = pa.Table.from_batches(buffered)
        first_pieces, offsets = best_fit(pool["length"].to_numpy(), capacity, rule)
        columns = [*pool.columns[:-2], pool["sequence_id"].take(first_pieces), offsets]
        return pa.table(columns, schema=pool.schema).to_batches(1024)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            for start in range(0, len(batch), pool_pieces // 2):
                chunk = batch.slice(start, pool_pieces // 2)
                is_full = pc.equal(chunk["length"], capacity.tokens)
                yield chunk.filter(is_full)
                buffered.append(chunk.filter(pc.invert(is_full)))
                if sum(map(len, buffered)) >= 1.5 * pool_pieces:
                    yield from pack_pool(buffered)
                    buffered = []
        if buffered:
            yield from pack_pool(buffered)

    return pools.mapInArrow(pack_partition, pools.schema)


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, rule: PackingRule = residual_norm
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool using best-fit decreasing.

    Returns, for each piece, the index of the first piece in its sequence and its own token offset.
    """
    if lengths.max(initial=0) > capacity.longest_piece:
        raise ValueError(f"a piece is longer than {capacity.longest_piece} tokens")
    limits = np.array(capacity.limits, float)
    weights = np.array(capacity.weights) / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    first_pieces, offsets = np.empty((2, len(lengths)), np.int64)
    first_piece_by_bin = []
    for piece in np.argsort(-lengths, kind="stable"):
        demand = demands[piece]
        feasible = np.flatnonzero(
            (remaining[:, : len(first_piece_by_bin)] >= demand[:, None]).all(axis=0)
        )
        if len(feasible):
            best_bin = feasible[
                rule(remaining.take(feasible, axis=1), demand, weights).argmin()
            ]
        else:
            best_bin = len(first_piece_by_bin)
            first_piece_by_bin.append(piece)
        first_pieces[piece], offsets[piece] = (
            first_piece_by_bin[best_bin],
            capacity.tokens - remaining[0, best_bin],
        )
        remaining[:, best_bin] -= demand
    return first_pieces, offsets


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `lengths`."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )
