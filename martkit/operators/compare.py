"""Comparison of two tables that hold one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of either table, with its other columns as the structs ``old`` and ``new``.

    A table without the key gives a NULL struct.  NULL keys match each other, and both
    tables are shuffled once.
    """
    others = [c for c in new.columns if c not in keys]
    sides = [df.select(*keys, *[(F.struct(*others) if name == side else F.lit(None)).alias(name) for name in ("old", "new")])
             for side, df in (("old", old), ("new", new))]
    return sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))


def differ(columns: Sequence[str]) -> Column:
    """Whether any of ``columns`` differs between ``old`` and ``new``; NULLs are equal."""
    side = lambda name: F.struct(*[F.col(f"{name}.{c}") for c in columns])
    return ~side("old").eqNullSafe(side("new"))
