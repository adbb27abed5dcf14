"""Tests that packed rating blocks reduce shuffle size and memory without changing the model."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tastelink.functions import linear_algebra
from tastelink.operators import als


@pytest.fixture
def block():
    """Build a block of 400 owners with 1,000 half-star ratings each."""
    rng = np.random.default_rng(1)
    row_ids = np.arange(400_000)
    return pa.table(
        {
            "block": np.zeros(len(row_ids), np.int32),
            "owner": row_ids // 1000,
            "member": row_ids % 1000 * 50 + rng.integers(50, size=len(row_ids)),
            "rating": rng.integers(1, 11, len(row_ids)) / 2,
            "reader": rng.integers(40, size=len(row_ids), dtype=np.int32),
            "sliced": np.zeros(len(row_ids), bool),
        }
    )


def test_packed_ratings_compress_well_and_round_trip(block):
    pages = linear_algebra.pack_ratings(block)
    assert len(pa.compress(b"".join(pages["ratings"].to_pylist()), "lz4")) < 5 * len(
        block
    )
    ratings = linear_algebra.unpack_ratings(pages)
    for name in ratings.dtype.names:
        np.testing.assert_array_equal(ratings[name], block[name])


def test_fit_block_peak_memory_is_below_one_vector_per_rating(block):
    vectors = np.random.default_rng(2).normal(size=(50_000, 10))
    fixed = pa.table(
        {"owner": np.arange(50_000), "factors": linear_algebra.to_lists(vectors)}
    )
    pages = linear_algebra.pack_ratings(block)
    tracemalloc.start()
    fitted = linear_algebra.RidgeSolver(0.1, np.zeros((10, 10))).fit_block(pages, fixed)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert fitted["n"].to_pylist() == [1000] * 400
    assert peak_bytes < vectors[0].nbytes * len(block)
