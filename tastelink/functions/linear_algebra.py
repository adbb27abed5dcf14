"""Batched numpy helpers for the vector work that runs inside tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa

RATINGS_PER_PAGE = 2048
OWNERS_PER_SOLVE = 4096
RATINGS_PER_SOLVE = 32_768
# `reader` is the block that holds the same rating for the other side.
PACKED_RATING = np.dtype(
    [
        ("owner", "<i8"),
        ("member", "<i8"),
        ("rating", "<f8"),
        ("reader", "<i4"),
        ("sliced", "?"),
    ]
)
FIT_SCHEMA = pa.schema(
    {
        "owner": pa.int64(),
        "n": pa.int64(),
        "factors": pa.list_(pa.float64()),
        "sums": pa.list_(pa.float64()),
        "blocks": pa.list_(pa.int32()),
    }
)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty Arrow column of equally long lists as a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray, kept: np.ndarray | bool = True) -> pa.Array:
    """A matrix as an Arrow column with one list per row, of the entries that are `kept`."""
    kept = np.broadcast_to(kept, matrix.shape)
    return pa.ListArray.from_arrays(
        np.append(0, kept.sum(axis=1).cumsum()), matrix[kept]
    )


def symmetric_matrices(triangles: np.ndarray, length: int) -> np.ndarray:
    """Full matrices from rows that hold their upper triangles."""
    rows, columns = np.triu_indices(length)
    source = np.empty((length, length), dtype=int)
    source[rows, columns] = source[columns, rows] = np.arange(len(rows))
    return triangles[:, source]


def pack_ratings(block: pa.Table) -> pa.Table:
    """The ratings of one block as pages of `PACKED_RATING`, in the order of their owners.

    A page has the first bytes of all its ratings, then the second, and so on. Most of these runs
    hardly vary, so they shrink to almost nothing in the shuffle of each half step.
    """
    ordered = block.sort_by([("owner", "ascending"), ("member", "ascending")])
    ratings = np.rec.fromarrays(
        [ordered[name] for name in PACKED_RATING.names], PACKED_RATING
    )
    pages = np.split(ratings, range(RATINGS_PER_PAGE, len(ratings), RATINGS_PER_PAGE))
    packed = [
        np.frombuffer(page, np.uint8).reshape(len(page), -1).T.tobytes()
        for page in pages
    ]
    return pa.table({"block": block["block"][: len(pages)], "ratings": packed})


def unpack_ratings(pages: pa.Table) -> np.ndarray:
    """The ratings in some pages of `pack_ratings`, end to end."""
    data, width = bytearray(), PACKED_RATING.itemsize
    for page in pages["ratings"]:
        data += np.frombuffer(page.as_py(), np.uint8).reshape(width, -1).T.tobytes()
    return np.frombuffer(data, PACKED_RATING)


@dataclass(frozen=True)
class RidgeSolver:
    """Solves (XᵀX + reg·n·I)·factors = Xᵀy for an owner's n fixed vectors X and ratings y.

    With `alpha`, ratings are implicit: every pair pulls towards 0 with weight 1, which is the
    `shared_gram` of all fixed vectors, and a rated pair towards 1 with a further weight `alpha`.
    """

    reg: float
    shared_gram: np.ndarray
    alpha: float | None = None

    def fit_block(self, pages: pa.Table, fixed: pa.Table) -> pa.Table:
        """Each owner's `n`, `factors` and the `blocks` that read them; for a slice, its `sums`."""
        if not (len(pages) and len(fixed)):
            return FIT_SCHEMA.empty_table()
        ratings = unpack_ratings(pages)
        places = pd.Index(fixed["owner"].to_numpy()).get_indexer(ratings["member"])
        order = np.argsort(ratings["owner"], kind="stable")
        order = order[places[order] >= 0]
        _, starts = np.unique(ratings["owner"][order], return_index=True)
        _, firsts = np.unique(starts // RATINGS_PER_SOLVE, return_index=True)
        parts = np.split(order, np.union1d(starts[::OWNERS_PER_SOLVE], starts[firsts]))[
            1:
        ]
        vectors = to_matrix(fixed["factors"])
        fits = [
            self._fit_owners(ratings[part], vectors[places[part]].T.copy())
            for part in parts
        ]
        return pa.Table.from_batches(fits, FIT_SCHEMA)

    def join_slices(
        self, batches: Iterator[pa.RecordBatch], n_blocks: int
    ) -> Iterator[pa.RecordBatch]:
        """Pass whole owners on, and fit sliced ones, which all blocks read, to their added sums."""
        totals = defaultdict(float)
        for batch in batches:
            is_slice = batch["sums"].value_lengths().to_numpy() > 0
            yield batch.filter(~is_slice).cast(FIT_SCHEMA)
            for row in batch.filter(is_slice).to_pylist():
                totals[row["owner"]] += np.append(row["n"], row["sums"])
        for owner, total in totals.items():
            factors = to_lists(self._solve(total[:1], total[None, 1:]))
            yield pa.record_batch(
                [[owner], [int(total[0])], factors, [[]], [range(n_blocks)]], FIT_SCHEMA
            )

    def _fit_owners(self, ratings: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        owners, starts, counts = np.unique(
            ratings["owner"], return_index=True, return_counts=True
        )
        targets = (
            ratings["rating"].copy() if self.alpha is None else np.ones(len(ratings))
        )
        columns = [*vectors, targets]
        products = (
            left * right for left, right in combinations_with_replacement(columns, 2)
        )
        sums = np.column_stack(
            [np.add.reduceat(product, starts) for product in products]
        )

        reads = np.arange(len(owners)).repeat(counts) << 32 | ratings["reader"]
        reads = np.sort(pd.unique(reads[~ratings["sliced"]]))
        bounds = np.searchsorted(reads, np.arange(len(owners) + 1) << 32)
        blocks = pa.ListArray.from_arrays(bounds, reads.astype(np.int32))
        factors = to_lists(self._solve(counts, sums))
        is_slice = ratings["sliced"][starts, None]
        return pa.record_batch(
            [owners, counts, factors, to_lists(sums, is_slice), blocks], FIT_SCHEMA
        )

    def _solve(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        length = len(self.shared_gram)
        full = symmetric_matrices(sums, length + 1)
        gram = full[:, :length, :length]
        pull = full[:, :length, length:]
        if self.alpha is not None:
            gram = self.alpha * gram + self.shared_gram
            pull = (1 + self.alpha) * pull
        penalty = self.reg * counts[:, None, None] * np.eye(length)
        return np.linalg.solve(gram + penalty, pull)[:, :, 0]
