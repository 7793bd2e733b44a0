"""Declared constraints checked as whole-table jobs that count or list violations.

The source schema declares NOT NULL columns, primary keys, foreign keys and
text widths for the server to enforce row by row; here each becomes one scan
(plus one aggregation or anti join) per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import key_text
from martkit.operators.joins import bounded_broadcast


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per required column: (table_name, column_name, null_rows)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot([], list(cols), "column_name", "null_rows").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row: (table_name, key_value, occurrences)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    return counted.select(
        F.lit(table).alias("table_name"), key_text(keys).alias("key_value"),
        F.col("occurrences").cast("bigint"),
    )


def missing_parent_flag(child: DataFrame, col: str, parent: DataFrame, parent_col: str,
                        flag: str) -> DataFrame:
    """``child`` plus a boolean ``flag``: a non-NULL reference with no parent row."""
    keys = bounded_broadcast(
        parent.select(F.col(parent_col).alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull())
        .distinct().withColumn(f"_{flag}_hit", F.lit(True))
    )
    joined = child.join(keys, F.col(col) == F.col(f"_{flag}_key"), "left")
    return joined.withColumn(flag, F.col(col).isNotNull() & F.col(f"_{flag}_hit").isNull()).drop(
        f"_{flag}_key", f"_{flag}_hit"
    )


def foreign_key_violations(child: DataFrame, child_table: str, col: str, parent: DataFrame,
                           parent_col: str) -> DataFrame:
    """Missing codes and their child row counts: (child_table, child_column, missing_code, rows)."""
    parents = bounded_broadcast(parent.select(F.col(parent_col).alias(col)).distinct())
    missing = child.where(F.col(col).isNotNull()).join(parents, col, "left_anti")
    return missing.groupBy(F.col(col).alias("missing_code")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(child_table).alias("child_table"), F.lit(col).alias("child_column"),
        "missing_code", F.col("rows").cast("bigint"),
    )


def width_stats(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """Per declared width: rows over it and the greatest length (code points), in one scan."""
    return df.agg(F.array(*[
        F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(w).alias("width"),
            F.count_if(F.length(c) > w).cast("bigint").alias("over_rows"),
            F.max(F.length(c)).cast("int").alias("max_length"),
        ) for c, w in widths.items()
    ]).alias("stats")).select(F.inline("stats"))


def any_null(cols: Sequence[str]) -> Column:
    return _any([F.col(c).isNull() for c in cols])


def any_over_width(widths: dict[str, int]) -> Column:
    return _any([F.coalesce(F.length(c) > w, F.lit(False)) for c, w in widths.items()])
