import math

import numpy as np
import pytest

from swathbook.llm.cross_polytope import CrossPolytopes, rotate
from swathbook.llm.queries import embedding_neighbours
from tests.builders import make_df

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def reference_knn(vectors, query_ids, k):
    for query_id in query_ids:
        distances = (
            (math.dist(vectors[query_id], vec), vec_id)
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], start=1):
            yield query_id, rank, vec_id, distance


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_pseudo_rotation_is_orthogonal():
    basis = rotate(np.eye(16), np.random.default_rng(1).choice([-1.0, 1.0], (3, 16)))
    assert basis @ basis.T == pytest.approx(np.eye(16))


def test_probes_start_at_nearest_signed_axis_and_cover_all_buckets():
    index = CrossPolytopes.draw(np.zeros(4), 2, 32, seed=1)
    vectors = np.random.default_rng(1).normal(size=(50, 4))
    probes = index.probes(vectors, 1_000)
    assert (probes[:, :, :1] == index.probes(vectors * 7, 1)).all()
    assert (probes[:, :, :5] == index.probes(vectors, 5)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(64)).all()
    rotated = rotate(vectors, index.signs[0, 0])
    assert (probes[:, 0, 0] // 4 == np.hstack([rotated, -rotated]).argmax(axis=1)).all()
