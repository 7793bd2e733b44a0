"""Partitions of bounded size, so that the memory of a task doesn't grow with its table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of the largest table that a task sorts or groups.
ROWS_PER_PARTITION = 500_000
# Small tables are still spread over some cores.
LEAST_PARTITIONS = 8


def partition_count(*tables: DataFrame) -> int:
    """How many partitions to cut ``tables`` into, by the rows of the largest.

    Stored columns compress well, so a partition sized by its bytes can hold many millions of
    rows.  The count reads no column of a stored table; write a computed one first.
    """
    return max(LEAST_PARTITIONS, *[df.count() // ROWS_PER_PARTITION for df in tables])


def joined_partition_count(*tables: DataFrame) -> int:
    """The same for rows that are joined and then united with others in as many partitions.

    A join lays out anew what has fewer partitions than the session's setting for shuffles.
    """
    return max(partition_count(*tables), int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")))
