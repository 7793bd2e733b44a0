"""Connected components of a link table, computed by repeated contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.store import save_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared folder and read back: later steps and lost
    executors start from the files, and joins see both sides' real sizes."""
    return save_table(df, df.sparkSession, f"llm/{name}", None)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose first two columns are its ends.

    A component is named by its smallest node.  Each round, every node moves to the
    first node, in an order drawn anew for the round, among itself and its neighbours,
    and the links move along.  At least a fixed share of the nodes is expected to
    vanish per round whatever the shape, so long chains take few rounds too.  Nothing
    but the loop's end test reaches the driver, and every join is between two stored
    tables, so that a node with very many links is split over tasks.

    Links of a node to itself, repeated links and links with a null end add nothing.
    """
    first, second = links.columns[:2]
    links = stored(_distinct_links(links.select(F.col(first).alias("a"), F.col(second).alias("b"))), "links")
    moves = []
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("rank"), F.col("b").alias("node"))
        own = F.struct(F.xxhash64("a", F.lit(len(moves))).alias("rank"), F.col("a").alias("node"))
        nearest = ends.groupBy("a").agg(F.min(rank).alias("near"))
        moved = stored(nearest.select(F.col("a").alias("node"), F.least("near", own)["node"].alias("target")), "moves")
        moves.append(moved)
        links = stored(_distinct_links(
            links.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = moves.pop()
    for moved in reversed(moves):
        ends = moved.join(ends.toDF("target", "end"), "target", "left").select(
            "node", F.coalesce("end", "target").alias("target"))
    ends = stored(ends, "ends")
    names = stored(ends.groupBy("target").agg(F.min("node").alias("low")), "names")
    return ends.join(names, "target").select("node", F.least("low", "target").alias("component"))


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that joins the same nodes as all the given pairs do."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = ends[:len(left)], ends[len(left):]
    low = np.arange(len(nodes))
    while True:
        least = np.minimum(low[left], low[right])
        new = low.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, low[left], least)
        np.minimum.at(new, low[right], least)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    moved = np.flatnonzero(low != np.arange(len(nodes)))
    return nodes[moved], nodes[low[moved]]
