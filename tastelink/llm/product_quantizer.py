"""Quantizers for an inverted file index with product quantization (IVF-PQ) over unit vectors.

Based on Jégou et al., "Product Quantization for Nearest Neighbor Search", 2011. Each inverted list
is defined by a pair of centroids, one for each half of the vector (Babenko and Lempitsky, "The
Inverted Multi-Index", 2012), so a small sample is enough to train a million lists.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSPACE_WIDTH = 4
CODEWORDS = 256
MAX_CENTROIDS_PER_HALF = 1024
KMEANS_ITERATIONS = 6
KMEANS_INIT_SAMPLE_SIZE = 4096
# Allow for float32 rounding error so that the distance bound never excludes a true match.
TOLERANCE = 1e-3


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def code_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length byte strings to a uint8 matrix with one row per string."""
    return np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two in float64, preserving cosines and avoiding overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalised float32 vectors, zero-padded to a multiple of `SUBSPACE_WIDTH`."""
    vectors = rescale_vectors(vectors)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBSPACE_WIDTH)]).astype(
        np.float32
    )


@dataclass(frozen=True)
class CoarseQuantizer:
    """Assigns vectors to inverted lists. `halves` holds centroids, shape (2, centroids, dim / 2)."""

    halves: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: float, rng: np.random.Generator
    ) -> CoarseQuantizer:
        """Fit about `n_lists` inverted lists on a `sample` of unit vectors."""
        n_centroids = min(math.ceil(math.sqrt(n_lists)), MAX_CENTROIDS_PER_HALF)
        return cls(
            np.array(
                [_k_means(half, n_centroids, rng) for half in np.hsplit(sample, 2)]
            )
        )

    def __len__(self) -> int:
        return self.halves.shape[1] ** 2

    def nearest(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the `n_probes` nearest list ids per unit vector, with its assigned list first."""
        distances = np.array(
            [*map(_relative_distances, np.hsplit(vectors, 2), self.halves)]
        )
        order = np.argsort(distances, axis=2, kind="stable")[:, :, :n_probes]
        distances = np.take_along_axis(distances, order, axis=2)
        # Prune rank pairs (i, j) with i * j > n_probes, since i * j pairs are at least as close.
        ranks = np.arange(1, order.shape[2] + 1)
        left, right = np.nonzero(np.outer(ranks, ranks) <= n_probes)
        pair_order = np.argsort(
            distances[0][:, left] + distances[1][:, right], axis=1, kind="stable"
        )
        list_ids = order[0][:, left] * self.halves.shape[1] + order[1][:, right]
        return np.take_along_axis(list_ids, pair_order[:, :n_probes], axis=1).astype(
            np.int32
        )

    def residuals(self, vectors: np.ndarray, list_ids: np.ndarray | int) -> np.ndarray:
        """Subtract list centroids from unit vectors, returning shape (subspaces, vectors, width)."""
        left, right = np.divmod(list_ids, self.halves.shape[1])
        residuals = vectors - np.concatenate(
            [self.halves[0][left], self.halves[1][right]], axis=-1
        )
        return residuals.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)

    def sufficient_probes(
        self,
        sample: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the probe count that achieves `recall` on worst-case pairs at the threshold."""
        directions = sample[rng.permutation(len(sample))] + rng.normal(
            0, 0.01, sample.shape
        )
        directions = unit_vectors(
            directions - sample * (directions * sample).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * sample + math.sqrt(1 - threshold**2) * directions
        n_probes = 1
        while n_probes < len(self) and recall < 1:
            sample_lists = self.nearest(sample, n_probes)
            neighbour_lists = self.nearest(neighbours, n_probes)
            misses = (
                (
                    (sample_lists != neighbour_lists[:, :1])
                    & (neighbour_lists != sample_lists[:, :1])
                )
                .all(axis=1)
                .sum()
            )
            # Add a margin of three misses to avoid overestimating recall on a small sample.
            if misses + 3 <= (1 - recall) * len(sample):
                return n_probes
            n_probes += math.ceil(n_probes / 4)
        return len(self)


@dataclass(frozen=True)
class Codebooks:
    """PQ codebooks for the residuals. `codewords` has shape (subspaces, codewords, width)."""

    codewords: np.ndarray

    @classmethod
    def fit(cls, residuals: np.ndarray, rng: np.random.Generator) -> Codebooks:
        """Fit one codebook per subspace of the sample's residuals."""
        return cls(
            np.array([_k_means(subvectors, CODEWORDS, rng) for subvectors in residuals])
        )

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per subspace) and L2 reconstruction error."""
        distances = map(_relative_distances, residuals, self.codewords)
        codes = np.array(
            [subspace_distances.argmin(axis=1) for subspace_distances in distances]
        )
        reconstructed = np.take_along_axis(self.codewords, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            ((residuals - reconstructed) ** 2).sum(axis=(0, 2))
        )

    def squared_distances(self, codes: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        """Compute squared distances from encoded vectors to exact residuals using lookup tables."""
        squared_norms = np.take_along_axis(self._squared_lengths, codes.T, axis=1).sum(
            axis=0
        )
        distances = squared_norms[:, None] + np.einsum(
            "svw,svw->v", residuals, residuals
        )
        for subvectors, codewords, subspace_codes in zip(
            -2 * residuals, self.codewords, codes.T, strict=True
        ):
            lookup_table = codewords @ subvectors.T
            distances += lookup_table.take(subspace_codes, axis=0)
        return distances

    @cached_property
    def _squared_lengths(self) -> np.ndarray:
        return (self.codewords**2).sum(axis=2)


@dataclass(frozen=True)
class Index:
    """The state a task needs to assign and compare vectors. Its size does not grow with the data."""

    lists: CoarseQuantizer
    codebooks: Codebooks
    n_probes: int
    threshold: float

    def may_link(
        self, codes: np.ndarray, errors: np.ndarray, queries: np.ndarray, list_id: int
    ) -> np.ndarray:
        """Return a candidate mask of one list's members (rows) against unit query vectors (columns).

        An entry is false only if the cosine similarity is guaranteed to be below the threshold.
        """
        max_distance = math.sqrt(2 - 2 * self.threshold) + errors[:, None] + TOLERANCE
        residuals = self.lists.residuals(queries, list_id)
        return self.codebooks.squared_distances(codes, residuals) <= max_distance**2


def _relative_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to the centres, minus each point's own squared norm."""
    return (centres**2).sum(axis=1) + points @ (-2 * centres.T)


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with k-means++ to avoid wasting centres on near duplicates."""
    init_sample = points[:KMEANS_INIT_SAMPLE_SIZE].T.copy()
    centres = np.empty((k, points.shape[1]), np.float32)
    min_sq_distances = np.full(init_sample.shape[1], 16.0)
    for centre in centres:
        cum_weights = min_sq_distances.cumsum()
        centre[:] = init_sample[
            :, np.searchsorted(cum_weights, rng.random() * cum_weights[-1])
        ]
        min_sq_distances = np.minimum(
            min_sq_distances, ((init_sample - centre[:, None]) ** 2).sum(axis=0)
        )
    for _ in range(KMEANS_ITERATIONS):
        assignments = _relative_distances(points, centres).argmin(axis=1)
        sizes = np.bincount(assignments, minlength=k)
        sums = np.column_stack(
            [np.bincount(assignments, column, k) for column in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
