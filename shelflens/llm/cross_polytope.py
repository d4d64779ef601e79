"""Cross-polytope LSH with fast pseudo-random rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

import numpy as np


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    size = len(matrix)
    result = np.array(matrix, order="C")
    for stride in (1 << level for level in range(size.bit_length() - 1)):
        pairs = result.reshape(size // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result / np.sqrt(size)


class CrossPolytopeHash:
    """``n_tables`` hash functions, each mapping a vector's direction from ``centre`` to one of ``2 ** bits`` buckets.

    A vector is rotated by three rounds of sign flips and Hadamard transforms, then hashed to its nearest signed axis.
    Several hashes are concatenated if one provides too few bits; the last may use only a subset of the axes.
    """

    def __init__(self, centre: np.ndarray, n_tables: int, bits: int, seed: int):
        self.centre = centre
        self.n_tables = n_tables
        self.bits = bits
        self.size = 1 << (len(centre) - 1).bit_length()
        n_full_hashes, remaining_bits = divmod(bits, self.size.bit_length())
        self.axes = [self.size] * n_full_hashes + (
            [1 << (remaining_bits - 1)] if remaining_bits else []
        )
        self.signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (n_tables, len(self.axes), 3, self.size, 1)
        )

    def cells(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return each vector's top ``n_probes`` buckets in every table, as ids that are unique across tables."""
        unit_vectors = np.zeros((self.size, len(vectors)))
        unit_vectors[: len(self.centre)] = (vectors - self.centre).T
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=0), np.finfo(float).tiny
        )
        tables = range(self.n_tables)
        return np.hstack(
            [
                self._buckets(unit_vectors, table, n_probes) + (table << self.bits)
                for table in tables
            ]
        )

    def _buckets(
        self, unit_vectors: np.ndarray, table: int, n_probes: int
    ) -> np.ndarray:
        """Return the buckets with the largest sum of axis projections, which are most likely to contain a neighbour."""
        buckets = np.zeros((unit_vectors.shape[1], 1), np.int64)
        scores = np.zeros((unit_vectors.shape[1], 1))
        for n_axes, sign_flips in zip(self.axes, self.signs[table]):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:n_axes].T, -rotated[:n_axes].T])
            candidate_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(scores), -1
            )
            top_indices = (
                candidate_scores.argmax(axis=1)[:, None]
                if n_probes == 1
                else np.argsort(-candidate_scores, kind="stable")[:, :n_probes]
            )
            parents, vertices = np.divmod(top_indices, 2 * n_axes)
            buckets = np.take_along_axis(buckets, parents, 1) * 2 * n_axes + vertices
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
        return buckets
