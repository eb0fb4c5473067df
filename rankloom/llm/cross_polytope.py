"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ROTATION_ROUNDS = 3
# Number of vectors rotated per batch, sized to fit in the CPU cache.
VECTOR_BATCH_SIZE = 512


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the fast Walsh-Hadamard transform to each column. The length must be a power of two."""
    dim, stride = len(columns), 1
    while stride < dim:
        blocks = columns.reshape(dim // (2 * stride), 2, -1)
        transformed = np.empty_like(blocks)
        np.add(blocks[:, 0], blocks[:, 1], out=transformed[:, 0])
        np.subtract(blocks[:, 0], blocks[:, 1], out=transformed[:, 1])
        columns = transformed.reshape(dim, -1)
        stride = 2 * stride
    return columns * dim**-0.5


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables with the ids in `numbers`, each with 2**`bits` buckets.

    Each hash function rotates a vector's direction from `centre` using random sign flips and
    Hadamard transforms, and returns the nearest signed axis. A bucket id concatenates enough
    hashes to fill `bits`; the last hash may use fewer axes. Bucket ids are unique across tables.
    """

    centre: np.ndarray
    bits: int
    numbers: range
    seed: int = 0

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the `n_probes` nearest buckets per vector and table, its own bucket first."""
        n_probes = min(n_probes, 2**self.bits)
        bucket_ids = np.empty((len(vectors), len(self.numbers), n_probes), np.int64)
        for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
            batch_slice = slice(start, start + VECTOR_BATCH_SIZE)
            directions = self._directions(vectors[batch_slice])
            for i, table_id in enumerate(self.numbers):
                bucket_ids[batch_slice, i] = self._closest(
                    directions, table_id, n_probes
                )
        return bucket_ids

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        """Return centered unit vectors as columns, zero-padded to a power-of-two dimension."""
        centered = vectors - self.centre
        norms = np.linalg.norm(centered, axis=1, keepdims=True)
        columns = np.zeros(
            (1 << (len(self.centre) - 1).bit_length(), len(vectors)), np.float32
        )
        columns[: len(self.centre)] = (centered / np.where(norms > 0, norms, 1)).T
        return columns

    def _projections(
        self, directions: np.ndarray, table_id: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes of each hash function in a table."""
        rng = np.random.default_rng([self.seed, table_id])
        dim = len(directions)
        for remaining_bits in range(self.bits, 0, -dim.bit_length()):
            rotated = directions
            for signs in rng.choice(np.float32([-1, 1]), (ROTATION_ROUNDS, dim, 1)):
                rotated = hadamard_transform(rotated * signs)
            axes = rotated[: 2 ** (remaining_bits - 1)].T
            yield np.hstack([axes, -axes])

    def _closest(
        self, directions: np.ndarray, table_id: int, n_probes: int
    ) -> np.ndarray:
        """Find the buckets with the highest projection sums using an exact beam search."""
        rows = np.arange(directions.shape[1])[:, None]
        buckets = np.full(rows.shape, table_id)
        scores = np.zeros(rows.shape)
        for projections in self._projections(directions, table_id):
            if n_probes == 1:
                buckets = (
                    buckets * projections.shape[1] + projections.argmax(axis=1)[:, None]
                )
                continue
            axes = np.argsort(-projections, axis=1, kind="stable")
            # Prune: at least i * j - 1 pairs outrank the i-th best bucket with the j-th best axis.
            min_ranks = np.outer(
                np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
            )
            beam_idx, axis_idx = np.nonzero(min_ranks <= n_probes)
            scores = scores[:, beam_idx] + projections[rows, axes[:, axis_idx]]
            buckets = buckets[:, beam_idx] * projections.shape[1] + axes[:, axis_idx]
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :n_probes]
            buckets = buckets[rows, top_k]
            scores = scores[rows, top_k]
        return buckets
