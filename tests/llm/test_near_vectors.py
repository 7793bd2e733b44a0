"""Near vectors against the cosines of all pairs."""

import math

import numpy as np

from martkit.llm import near_vectors as nv
from tests.llm.test_fingerprints import plain_components


def plain(rows, least=0.93):
    good = [(i, label, np.array(v, float)) for i, label, v in rows if i is not None and label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = [(a, b) for k, (a, la, x) in enumerate(good) for b, lb, y in good[k + 1:]
             if la == lb and len(x) == len(y) and x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= least]
    return links, plain_components({r[0] for r in rows}, links)


def clustered(draw, groups, size=64):
    rows = []
    for g in range(groups):
        centre = draw.normal(size=size)
        for _ in range(int(draw.integers(1, 12))):
            rows.append((len(rows), g % 3, (centre + draw.normal(size=size) * draw.choice([0.1, 0.2, 0.25])).astype(np.float32).tolist()))
    return rows


def test_links_of_clusters(spark, monkeypatch):
    rows = clustered(np.random.default_rng(7), 150)
    links, components = plain(rows)
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    for tile in (128, 3):
        monkeypatch.setattr(nv, "TILE_SIZE", tile)
        got = {r.id: r for r in nv.near_vectors(frame).collect()}
        found = sum(r.n_links for r in got.values()) / 2
        assert 0.97 * len(links) <= found <= len(links) and len(links) > 300
        assert np.mean([got[i].component == c for i, c in components.items()]) > 0.98


def test_odd_rows(spark):
    v = [1.0, 2.0, 3.0, 4.0]
    nan, inf = float("nan"), float("inf")
    rows = [(1, 0, v), (2, 0, v), (3, 0, [2 * x for x in v]), (4, 1, v), (5, None, v), (6, 0, None), (7, 0, [0.0] * 4), (8, 0, [1.0, 2.0, None, 4.0]),
            (9, 0, [1.0, nan, 3.0, 4.0]), (10, 0, [inf, 2.0, 3.0, 4.0]), (11, 0, v[:3]), (12, 0, []), (13, 0, [-x for x in v]), (14, 0, v), (15, 2, [5.0]), (16, 2, [1.0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, id string")
    links, components = plain(rows)
    got = {r.id: (r.n_links, r.component) for r in nv.near_vectors(frame).collect()}
    assert got == {i: (sum(i in link for link in links), c) for i, c in components.items()}
    again = nv.near_vectors(frame.union(frame.limit(1)).union(frame.limit(1).withColumn("vec_id", frame.vec_id - None))).collect()
    assert len(again) == len(rows) + 2 and {r.n_links for r in again if r.id == 1} == {4} and [r.n_links for r in again if r.id is None] == [0]
    assert nv.near_vectors(frame.limit(0)).count() == 0


def test_embeddings(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.label, r.embedding) for r in spark.read.parquet(f"{data_dir}/embeddings.parquet").collect()]
    links, components = plain(rows)
    got = nv.run_near_vectors(spark, data_dir).collect()
    assert {r.vec_id: r.component_id for r in got} == components and sum(r.n_links for r in got) == 2 * len(links)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
