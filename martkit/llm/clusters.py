"""Clusters of integer vectors, with distances looked up in dictionaries of subvectors.

Vectors are kept in packs.  A pack cuts its dimensions into blocks and holds, for each block,
its distinct subvectors once and a code per vector, from which the vectors can be rebuilt
exactly.  A round finds the distance of each subvector to each centroid's part once and
adds up a vector's distance by its codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import stored
from martkit.sources.tables import table_path

# Greatest magnitude of a component; squared distances then fit 64 bits.
MOST = 1 << 27
# Blocks are joined while their subvectors are at most this share of the pack's vectors.
DENSEST = 0.25
PACK = "ids array<long>, blocks array<struct<start: int, width: int, subvectors: array<long>, codes: array<int>>>"

Block = tuple[int, np.ndarray, np.ndarray]  # first dimension, distinct subvectors, each vector's code


def encoded(vectors: np.ndarray) -> list[Block]:
    """Dictionary-encode an integer matrix in blocks of dimensions, as wide as repeats make worthwhile."""
    blocks = []
    for i, column in enumerate(vectors.T):
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((i, values[:, None], codes))
    joined = True
    while joined:
        joined, wider = False, []
        while blocks:
            start, left, a = blocks.pop(0)
            if blocks:
                _, right, b = blocks[0]
                pairs, codes = np.unique(a * len(right) + b, return_inverse=True)
                if len(pairs) <= DENSEST * len(vectors):
                    blocks.pop(0)
                    left, a, joined = np.hstack([left[pairs // len(right)], right[pairs % len(right)]]), codes, True
            wider.append((start, left, a))
        blocks = wider
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the first of equally near ones."""
    distances = 0
    for start, subvectors, codes in blocks:
        parts = centroids[:, start:start + subvectors.shape[1]]
        distances = distances + ((subvectors[:, None] - parts) ** 2).sum(axis=2)[codes]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(best)), best]


def cluster_sums(blocks: list[Block], clusters: np.ndarray, n_clusters: int) -> np.ndarray:
    """Sum of the vectors of each cluster, from how often it holds each code."""
    parts = []
    for _, subvectors, codes in blocks:
        held = np.bincount(clusters * len(subvectors) + codes, minlength=n_clusters * len(subvectors))
        parts.append(held.reshape(n_clusters, -1) @ subvectors)
    return np.hstack(parts)


def packed(vectors: DataFrame, scale: int) -> DataFrame:
    """Packs of ``vectors`` (``id``, ``vector``), each component turned into ``floor(scale * x)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                blocks = encoded(np.floor(scale * numbers).astype(np.int64).reshape(batch.num_rows, -1))
                rows = [{"start": start, "width": sub.shape[1], "subvectors": sub.ravel(), "codes": codes} for start, sub, codes in blocks]
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
                kind = pa.list_(pa.struct([("start", pa.int32()), ("width", pa.int32()), ("subvectors", pa.list_(pa.int64())), ("codes", pa.list_(pa.int32()))]))
                yield pa.RecordBatch.from_arrays([ids, pa.array([rows], kind)], ["ids", "blocks"])

    return vectors.select("id", "vector").mapInArrow(run, PACK)


def _packs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[Block]]]:
    for batch in batches:
        for ids, blocks in zip(batch.column("ids"), batch.column("blocks")):
            start, width, subvectors, codes = blocks.values.flatten()
            yield ids.values, [(s.as_py(), sub.values.to_numpy().reshape(-1, w.as_py()), c.values.to_numpy())
                               for s, w, sub, c in zip(start, width, subvectors, codes)]


def moved_centroids(packs: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, blocks in _packs(batches):
            clusters, _ = nearest(blocks, centroids)
            sums += cluster_sums(blocks, clusters, len(centroids))
            sizes += np.bincount(clusters, minlength=len(centroids))
        cluster, place = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums.ravel()), pa.array(sizes[cluster])], ["cluster", "place", "total", "n"])

    moved = centroids.copy()
    totals = packs.mapInArrow(run, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    for r in totals.where("n > 0").collect():  # a row for each component of each centroid
        moved[r.cluster, r.place] = r.total // r.n
    return moved


def vector_clusters(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, n_clusters: int = 8,
                    rounds: int = 10, scale: int = 1024, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``(id, cluster, distance)`` per vector, and the centroids, after ``rounds`` of k-means in whole numbers.

    Clusters start from the vectors whose ``seed:id`` has the smallest SHA-256; equal ids are
    told apart by their vectors, and a null id counts as an empty one.  Fewer vectors than
    clusters make fewer clusters, none make none.  Repeated rows count each.

    Vectors of another size, those with null or non-finite components, and those with one
    beyond 2^27 after scaling are left out, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MOST / scale))
    rows = rows.where(F.coalesce(sound, F.lit(False)))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = np.array([r.vector for r in rows.orderBy(rank, "vector").limit(n_clusters).collect()], dtype=np.float64).reshape(-1, size)
    centroids = np.floor(scale * first).astype(np.int64)
    packs = stored(packed(rows, scale), "vector_packs")
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packs, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _packs(batches):
            clusters, distances = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(clusters.astype(np.int32)), pa.array(distances)], ["id", "cluster", "distance"])

    return packs.mapInArrow(run, "id long, cluster int, distance long"), centroids


def run_embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding of 64 finite numbers, in eight clusters."""
    found, centroids = vector_clusters(spark.read.parquet(table_path(data_dir, "embeddings")))
    found = stored(found, "vector_clusters")
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}  # a row per cluster
    digests = [(i, sums.get(i, 0), sum(sums.values()), sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    clusters = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
