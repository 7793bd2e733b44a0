import math
from hashlib import sha256

import numpy as np
import pytest

from martkit.llm.clusters import encoded, vector_clusters

SCHEMA = "vec_id long, embedding array<double>, id string, cluster int"


def plain_clusters(rows, n_clusters, rounds):
    """The same rounds on lists of whole numbers, one vector after the other."""
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    ranked = sorted(vectors, key=lambda r: sha256(f"3:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in ranked[:n_clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        clusters = [near(v)[1] for _, v in vectors]
        for k in range(len(centroids)):
            own = [v for (_, v), c in zip(vectors, clusters) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return sorted((i is not None, i, *near(v)[::-1]) for i, v in vectors), centroids


def test_encoding_is_lossless_and_joins_repeated_blocks():
    draw = np.random.default_rng(1)
    varied, copies = draw.integers(-500, 500, (300, 6)), np.repeat(draw.integers(-500, 500, (4, 6)), 80, axis=0)
    for vectors in (varied, copies, copies[:, :1], varied[:1]):
        blocks = encoded(vectors)
        assert np.array_equal(np.hstack([sub[codes] for _, sub, codes in blocks]), vectors)
        assert [start for start, *_ in blocks] == np.cumsum([0, *(sub.shape[1] for _, sub, _ in blocks)])[:-1].tolist()
    assert len(encoded(copies)) == 1


@pytest.mark.parametrize("n_clusters, n", [(3, 200), (8, 5)])
def test_equals_plain_rounds(spark, n_clusters, n):
    draw = np.random.default_rng(n)
    sound = [(i, draw.normal(size=4).round(2).tolist()) for i in range(n)]
    sound += [(n, [0.0] * 4), (n + 1, [0.0] * 4), (n + 1, [0.0] * 4), (None, [1e-9, -1e-9, 2.0, -2.0])]
    odd = [(901, None), (902, []), (903, [1.0] * 3), (904, [1.0, None, 1.0, 1.0]), (905, [math.nan] * 4), (906, [math.inf] * 4), (907, [1e200] * 4)]
    frame = spark.createDataFrame([(i, v, "clash", 7) for i, v in sound + odd], SCHEMA).repartition(3)
    found, centroids = vector_clusters(frame, size=4, n_clusters=n_clusters, rounds=4)
    want, ends = plain_clusters(sound, n_clusters, 4)
    assert sorted((r.id is not None, r.id, r.cluster, r.distance) for r in found.collect()) == want
    assert centroids.tolist() == ends


def test_no_vectors_make_no_clusters(spark):
    found, centroids = vector_clusters(spark.createDataFrame([], SCHEMA))
    assert found.collect() == [] and len(centroids) == 0
