"""Level tables to parent-child node lists, root-to-node descent and subtree closure.

A node is identified by (node_code, node_level): codes of different levels
may coincide, so every parent lookup also matches the level above.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import append_path
from martkit.operators.joins import bounded_broadcast

EDGE_COLUMNS = ["node_code", "node_level", "parent_code", "parent_level", "node_name", "parent_name"]


@dataclass(frozen=True)
class Level:
    """One level table: its code columns (outermost first), name column and parent code columns."""

    table: DataFrame
    code_columns: Sequence[str]
    name_column: str
    parent_columns: Sequence[str] = ()


def composite_code(cols: Sequence[str], sep: str) -> Column:
    """Codes as text joined by ``sep``; NULL when any part is NULL (like SQL CONCAT)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)


def hierarchy_nodes(levels: Sequence[Level], key_sep: str = "-") -> DataFrame:
    """All levels as one node list: node_code, node_level, parent_code, node_name.

    Codes are cast to text before the union, so integer and composite codes mix.
    Each input row gives one node row; repeated rows repeat.
    """
    parts = []
    for depth, level in enumerate(levels, start=1):
        parent = (
            composite_code(level.parent_columns, key_sep)
            if level.parent_columns
            else F.lit(None).cast("string")
        )
        parts.append(
            level.table.select(
                composite_code(level.code_columns, key_sep).alias("node_code"),
                F.lit(depth).alias("node_level"),
                parent.alias("parent_code"),
                F.col(level.name_column).cast("string").alias("node_name"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def hierarchy_edges(nodes: DataFrame, max_level: int) -> DataFrame:
    """Attach each node's parent name by a left lookup on (parent code, level - 1).

    Orphans keep a NULL parent name; a node with several matching parents
    repeats once per parent.  Only levels above the deepest can be parents, so
    the lookup side is the (small) upper levels, broadcast after a size check.
    """
    parents = nodes.where(F.col("node_level") < max_level).select(
        F.col("node_code").alias("_p_code"),
        (F.col("node_level") + 1).alias("_child_level"),
        F.col("node_name").alias("parent_name"),
    )
    cond = (F.col("parent_code") == F.col("_p_code")) & (F.col("node_level") == F.col("_child_level"))
    joined = nodes.join(bounded_broadcast(parents), cond, "left")
    return joined.select(
        "node_code",
        "node_level",
        "parent_code",
        (F.col("node_level") - 1).alias("parent_level"),
        "node_name",
        "parent_name",
    )


def descend_from_roots(edges: DataFrame, max_depth: int, sep: str = " --> ") -> DataFrame:
    """Every node reachable from a root, with the name path from that root.

    Roots are edge rows with a NULL parent code, at any level.  Levels are
    walked top-down: the rows of level ``L`` are left-joined to the rows
    reached at level ``L - 1`` (on parent code), keeping roots and matched
    rows, so a node is output once per way of reaching it.  Because each node
    list branch carries its level as a literal, the level filter prunes the
    other level tables, and every level table is scanned for its own step
    only.  A NULL name makes its path, and every path below it, NULL.
    """
    reached_levels: list[DataFrame] = []
    above: DataFrame | None = None
    for level in range(1, max_depth + 1):
        rows = edges.where(F.col("node_level") == level)
        if above is None:
            reached = rows.where(F.col("parent_code").isNull()).withColumn("path", F.col("node_name"))
        else:
            parents = above.select(F.col("node_code").alias("_f_code"), F.col("path").alias("_f_path"))
            joined = rows.join(parents, F.col("parent_code") == F.col("_f_code"), "left")
            reached = joined.where(F.col("parent_code").isNull() | F.col("_f_code").isNotNull()).select(
                *EDGE_COLUMNS,
                F.when(F.col("parent_code").isNull(), F.col("node_name"))
                .otherwise(append_path(F.col("_f_path"), F.col("node_name"), sep))
                .alias("path"),
            )
        reached_levels.append(reached)
        above = reached
    return reduce(DataFrame.unionByName, reached_levels)


def reachable_nodes(edges: DataFrame, max_depth: int) -> DataFrame:
    """Distinct (node_code, node_level) reachable from a root, walked level by level.

    The same walk as ``descend_from_roots`` on codes only: no paths are built,
    and each level keeps one row per reached node.
    """
    reached_levels: list[DataFrame] = []
    above: DataFrame | None = None
    for level in range(1, max_depth + 1):
        rows = edges.where(F.col("node_level") == level).select("node_code", "node_level", "parent_code")
        if above is None:
            reached = rows.where(F.col("parent_code").isNull())
        else:
            parents = above.select(F.col("node_code").alias("_f_code"))
            reached = rows.join(parents, F.col("parent_code") == F.col("_f_code"), "left").where(
                F.col("parent_code").isNull() | F.col("_f_code").isNotNull())
        reached = reached.select("node_code", "node_level").distinct()
        reached_levels.append(reached)
        above = reached
    return reduce(DataFrame.unionByName, reached_levels)


def node_links(edges: DataFrame) -> DataFrame:
    """Distinct child -> parent links between nodes (parent code not NULL)."""
    return (
        edges.where(F.col("parent_code").isNotNull())
        .select(
            F.col("parent_code").alias("anc_code"),
            (F.col("node_level") - 1).alias("anc_level"),
            F.col("node_code").alias("desc_code"),
            F.col("node_level").alias("desc_level"),
        )
        .distinct()
    )


def descendant_pairs(edges: DataFrame, max_depth: int) -> DataFrame:
    """Distinct (ancestor, descendant) node pairs at any distance, ancestor excluded.

    Built by extending each pair's ancestor one level up per step; a tree gives
    at most ``max_depth - 1`` ancestors per node, so the result grows linearly
    with the node count.
    """
    links = node_links(edges)
    step = links
    pairs = [links]
    up = links.select(
        F.col("desc_code").alias("_c_code"),
        F.col("desc_level").alias("_c_level"),
        F.col("anc_code").alias("_up_code"),
        F.col("anc_level").alias("_up_level"),
    )
    for _ in range(max_depth - 2):
        cond = (F.col("anc_code") == F.col("_c_code")) & (F.col("anc_level") == F.col("_c_level"))
        step = step.join(up, cond).select(
            F.col("_up_code").alias("anc_code"),
            F.col("_up_level").alias("anc_level"),
            "desc_code",
            "desc_level",
        )
        pairs.append(step)
    return reduce(DataFrame.unionByName, pairs).distinct()
