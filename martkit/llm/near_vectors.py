"""Near-copies among embedding vectors, found through spherical caps.

Filter directions form a random product code: half of a vector is scored against one set
of directions and half against another, and every pair of directions whose joint score
exceeds the vector's threshold is a filter that it falls into.  So a million filters cost two
thousand products.  Close vectors share filters with high probability; vectors that meet
in one are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.components import connected_components, spanning_links, stored
from martkit.sources.tables import table_path

LEAST_COSINE = 0.93
DIRECTIONS = 1024  # per half
# Filters that a vector falls into.
FILTERS_PER_VECTOR = 40
# Vectors of a filter that are compared at a time with as many others.
TILE_SIZE = 128


@lru_cache(maxsize=8)
def product_code(size: int, directions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotation and directions of both halves for vectors of ``size`` numbers."""
    draw = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    halves = [unit(draw.normal(size=(directions, n))) if n > 1 else np.array([[1.0], [-1.0]])[:n + 1, :n] for n in (-(-size // 2), size // 2)]
    return np.linalg.qr(draw.normal(size=(size, size)))[0], *halves


def cap_filters(vectors: np.ndarray, directions: int = DIRECTIONS, per_vector: int = FILTERS_PER_VECTOR) -> np.ndarray:
    """The filters that each unit vector exceeds, in order: a row of numbers per vector.

    The threshold is set for each vector so that ``per_vector`` filters exceed it; with one
    threshold for all, vectors far from most directions would be in hardly any filter.
    These filters are pairs of the best directions of both halves, so only those are paired.
    """
    turn, left, right = product_code(vectors.shape[1], directions)
    turned = vectors @ turn
    best = []
    for scores in (turned[:, :left.shape[1]] @ left.T, turned[:, left.shape[1]:] @ right.T):
        n = min(per_vector, scores.shape[1])
        top = np.argpartition(-scores, n - 1, axis=1)[:, :n]
        best.append((top, np.take_along_axis(scores, top, axis=1)))
    (a, first), (b, second) = best
    sums = (first[:, :, None] + second[:, None, :]).reshape(len(vectors), -1)
    n = min(per_vector, sums.shape[1])
    top = np.argpartition(-sums, n - 1, axis=1)[:, :n]
    return np.sort(np.take_along_axis(a, top // b.shape[1], axis=1) * directions + np.take_along_axis(b, top % b.shape[1], axis=1), axis=1)


def _matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_filters(classes: DataFrame) -> DataFrame:
    """``classes`` (``id, label, weight, vector``) with the sorted ``filters`` of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for rows in (part.slice(i, 1000) for i in range(0, part.num_rows, 1000)):
                    codes = cap_filters(_unit(_matrix(rows.column("vector"), size)))
                    ends = np.arange(len(codes) + 1) * codes.shape[1]
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes.ravel(), pa.int32()))
                    yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "filters"])

    return classes.mapInArrow(run, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in classes.schema)}, filters array<int>")


def verified_links(classes: DataFrame, least_cosine: float) -> DataFrame:
    """``(a, b, n)``: with ``b`` null, ``n`` more vectors are linked to ``a``; else a link that joins ``a`` and ``b``.

    A filter's vectors are dealt into tiles, and each two tiles are compared by themselves,
    so a filter that holds a large share of all vectors is spread over many tasks.  A pair
    that shares several filters counts in the first of them.
    """
    size = F.size("vector").alias("size")
    falls = classes.select("id", "label", size, F.explode("filters").alias("filter"))
    busy = stored(falls.groupBy("label", "size", "filter").agg(F.count("*").alias("n")).where("n > 1")
                  .select("label", "size", "filter", F.ceil(F.col("n") / TILE_SIZE).cast("int").alias("n_tiles")), "busy_filters")
    met = stored(falls.join(busy, ["label", "size", "filter"]), "filter_members")
    own = F.pmod(F.hash("id"), "n_tiles")
    pairs = (met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
             .select("id", "label", "size", "filter", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    member = F.struct("id", "weight", (F.col("own") == F.col("low")).alias("is_low"), "vector", "filters")
    groups = (pairs.join(classes.select("id", "weight", "vector", "filters"), "id").groupBy("label", "size", "filter", "low", "high")
              .agg(F.collect_list(member).alias("rows")).where("size(rows) > 1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            for size, code, low, high, rows in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
                rows = rows.values
                ids, weight, is_low = (rows.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                unit = _unit(_matrix(rows.field(3), size))
                near = unit @ unit.T >= least_cosine
                near = np.triu(near, 1) if low == high else near & is_low[:, None] & ~is_low
                a, b = np.nonzero(near)
                if not len(a):
                    continue
                # Pairs that share an earlier filter were counted there.
                lists = rows.field(4)
                ends, codes = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
                early = [set(codes[ends[i]:ends[i + 1]][codes[ends[i]:ends[i + 1]] < code].tolist()) for i in range(len(ids))]
                new = np.fromiter((early[i].isdisjoint(early[j]) for i, j in zip(a.tolist(), b.tolist())), bool, len(a))
                a, b = a[new], b[new]
                if len(a):
                    links = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
                    some = np.flatnonzero(links)
                    x, y = spanning_links(ids[a], ids[b])
                    out[0] += [ids[some], x]
                    out[1] += [pa.nulls(len(some), pa.int64()), pa.array(y)]
                    out[2] += [links[some].astype(np.int64), np.zeros(len(x), np.int64)]
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out[0])), pa.concat_arrays(out[1]), pa.array(np.concatenate(out[2]))], ["a", "b", "n"])

    return groups.select("size", "filter", "low", "high", "rows").mapInArrow(run, "a long, b long, n long")


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``(id, n_links, component)`` per row: vectors of one label linked from ``least_cosine`` on.

    ``n_links`` counts the other vectors linked directly and ``component`` is the smallest
    id reachable.  Equal vectors are settled as one class with a weight.  Every link has
    at least the cosine; of those that have it, the filters find nearly all.

    Vectors that are null, empty or zero or hold null or non-finite numbers, and rows
    without a label or id, link with nothing.  Vectors of different lengths don't link.
    Repeated rows count as further vectors, and other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & sound, F.lit(False)))
    classes = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    classes = stored(vector_filters(classes.select("id", "label", "weight", "vector")), "vector_classes")
    links = stored(verified_links(classes, least_cosine), "vector_links")
    counts = links.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(links.where("b is not null").select("a", "b"))
    found = stored(
        classes.select("id", "label", "weight", "vector").join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
        .select(F.col("label").alias("own_label"), F.col("vector").alias("own_vector"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component")), "vector_components")
    same = (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector")) & F.col("id").isNotNull()
    return rows.join(found, same, "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct links, component and survival of every embedding at a cosine of 0.93 within its label."""
    found = near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
