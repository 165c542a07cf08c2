"""Multiprobe cross-polytope locality-sensitive hashing (LSH) (Andoni et al., NeurIPS 2015).

Each unit vector is randomly rotated and hashed to the nearest signed axis. Three rounds of random sign flips and the
fast Hadamard transform approximate a true random rotation.
"""

from dataclasses import dataclass
from math import ceil, log2, prod

import numpy as np


@dataclass(frozen=True)
class CrossPolytopes:
    """Hash functions for multiple LSH tables. A bucket combines one vertex from each of a table's polytopes.

    Vectors are centred on ``centre`` and normalised. ``signs`` is indexed by table, polytope, round and coordinate,
    and ``axes`` holds the number of axes each polytope uses.
    """

    centre: np.ndarray
    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, centre: np.ndarray, num_tables: int, min_buckets: float, seed: int
    ) -> "CrossPolytopes":
        """Sample random hash functions with at least ``min_buckets`` buckets and one full polytope per table."""
        padded_dim = 1 << (len(centre) - 1).bit_length()
        polytope_bits = padded_dim.bit_length()
        num_full, extra_bits = divmod(
            max(polytope_bits, ceil(log2(max(1, min_buckets)))), polytope_bits
        )
        axes = (padded_dim,) * num_full + ((1 << extra_bits - 1,) if extra_bits else ())
        signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (num_tables, len(axes), 3, padded_dim)
        )
        return cls(np.pad(centre, (0, padded_dim - len(centre))), signs, axes)

    @property
    def buckets_per_table(self) -> int:
        """The number of buckets in each table. Bucket ids are numbered consecutively across tables."""
        return prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, for each vector and table.

        The vector's own bucket comes first. A vertex's cost is the squared gap between its score and that of the
        nearest vertex; a bucket's cost is the sum over its vertices.
        """
        directions = self._directions(vectors)
        table_probes = []
        for table, polytopes in enumerate(self.signs):
            buckets = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1))
            for signs, num_axes in zip(polytopes, self.axes):
                rotated = rotate(directions, signs)[:, :num_axes]
                scores = np.hstack([rotated, -rotated])
                vertex_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
                costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best = (
                    costs.argmin(axis=1, keepdims=True)
                    if num_probes == 1
                    else costs.argsort(kind="stable")[:, :num_probes]
                )
                prefix_idx, vertex = np.divmod(best, 2 * num_axes)
                buckets = (
                    np.take_along_axis(buckets, prefix_idx, axis=1) * 2 * num_axes
                    + vertex
                )
                costs = np.take_along_axis(costs, best, axis=1)
            table_probes.append(buckets)
        return np.stack(table_probes, axis=1)

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        centred = np.tile(-self.centre, (len(vectors), 1))
        centred[:, : vectors.shape[1]] += vectors[:, : len(self.centre)]
        return centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(
            min=np.finfo(float).tiny
        )


def rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """For each row of ``signs``, apply its sign flips followed by the orthonormal Hadamard transform."""
    num_vectors, dim = vectors.shape
    for sign_flips in signs:
        vectors = vectors * (sign_flips / np.sqrt(dim))
        for _ in range(dim.bit_length() - 1):
            low, high = np.hsplit(vectors, 2)
            vectors = np.stack([low + high, low - high], axis=2).reshape(
                num_vectors, dim
            )
    return vectors
