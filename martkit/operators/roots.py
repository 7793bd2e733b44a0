"""Top node and depth of every node of a parent-child list of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.store import write_table


def hierarchy_roots(nodes: DataFrame, work_dir: str) -> DataFrame:
    """``(node, status, root, depth)`` for the rows ``(node, parent)``, each node once.

    A node is 'rooted' if its parents lead to one without a parent, an 'orphan' if they lead to
    a parent that isn't in the list, and in a 'loop' if they never end.  Every round doubles the
    steps that a node looks up, so the rounds grow with the logarithm of the depth.  A node
    still on its way after more steps than there are nodes is in a loop.  Each round is
    written below ``work_dir``.  The joins are never by broadcast: a stored round is small on
    disk, but every round would bring all nodes to the driver.
    """
    listed = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("listed"))
    status = F.when(F.col("parent").isNull(), "rooted").when(F.col("listed").isNull(), "orphan")
    state = nodes.join(listed.hint("merge"), "parent", "left").select(
        "node", status.alias("status"), F.coalesce("parent", "node").alias("next"), F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"))
    state = write_table(state, f"{work_dir}/round-0")
    rounds = state.count().bit_length()
    for number in range(1, rounds + 1):
        walking = state.where("status is null")
        if walking.isEmpty():
            break
        ahead = state.select(F.col("node").alias("next"), F.col("status").alias("_status"), F.col("next").alias("_next"), F.col("steps").alias("_steps"))
        moved = walking.join(ahead.hint("merge"), "next").select("node", F.col("_status").alias("status"), F.col("_next").alias("next"), (F.col("steps") + F.col("_steps")).alias("steps"))
        state = write_table(state.where("status is not null").unionByName(moved), f"{work_dir}/round-{number}")
    rooted = F.col("status") == "rooted"
    return state.select("node", F.coalesce("status", F.lit("loop")).alias("status"), F.when(rooted, F.col("next")).alias("root"), F.when(rooted, F.col("steps")).alias("depth"))
