"""Integrity reports over the warehouse tables, from the constraints the schema declares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.integrity import (
    any_null,
    any_over_width,
    foreign_key_violations,
    key_violations,
    missing_parent_flag,
    null_counts,
    width_stats,
)
from martkit.sources.schemas import FOREIGN_KEYS, NOT_NULL, PRIMARY_KEYS, TEXT_WIDTHS
from martkit.sources.store import save_table
from martkit.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def required_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(tables[t], t, cols) for t, cols in NOT_NULL.items()])


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([key_violations(tables[t], t, keys) for t, keys in PRIMARY_KEYS.items()])


def all_foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([foreign_key_violations(tables[c], c, col, tables[p], pcol)
                   for c, col, p, pcol in FOREIGN_KEYS])


def text_width_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([width_stats(tables[t], t, w) for t, w in TEXT_WIDTHS.items()])


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each kind of constraint, per table; each row counted once per check.

    A table is scanned once for its required columns and widths, and once more for
    its key and for its references if it has any.
    """
    parts = []
    for t in TABLES_CHECKED:
        df = tables[t]
        broken = {}
        if t in NOT_NULL:
            broken["not_null"] = any_null(NOT_NULL[t])
        if t in TEXT_WIDTHS:
            broken["width"] = any_over_width(TEXT_WIDTHS[t])
        if broken:
            parts.append(df.agg(F.array(*[
                F.struct(F.lit(t).alias("table_name"), F.lit(check).alias("check"),
                         F.count_if(cond).cast("bigint").alias("violating_rows"))
                for check, cond in broken.items()
            ]).alias("counts")).select(F.inline("counts")))
        if t in PRIMARY_KEYS:
            pk = key_violations(df, t, PRIMARY_KEYS[t]).agg(
                F.coalesce(F.sum("occurrences"), F.lit(0)).cast("bigint").alias("violating_rows"))
            parts.append(pk.select(F.lit(t).alias("table_name"), F.lit("primary_key").alias("check"),
                                   "violating_rows"))
        fks = [(col, p, pcol) for c, col, p, pcol in FOREIGN_KEYS if c == t]
        if fks:
            flagged = df
            flags = []
            for i, (col, p, pcol) in enumerate(fks):
                flagged = missing_parent_flag(flagged, col, tables[p], pcol, f"_fk{i}")
                flags.append(F.col(f"_fk{i}"))
            fk = flagged.agg(F.count_if(reduce(lambda a, b: a | b, flags)).cast("bigint").alias("violating_rows"))
            parts.append(fk.select(F.lit(t).alias("table_name"), F.lit("foreign_key").alias("check"),
                                   "violating_rows"))
    return _union(parts)


TABLES_CHECKED = [
    "sales_regions", "price_history", "geo_continents", "geo_countries", "geo_regions",
    "geo_cities", "header_snapshots", "item_snapshots",
]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in TABLES_CHECKED}


def run_required_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return required_null_violations(_tables(spark, data_dir))


def run_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return primary_key_violations(_tables(spark, data_dir))


def run_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_foreign_key_violations(_tables(spark, data_dir))


def run_text_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_width_violations(_tables(spark, data_dir))


def run_integrity_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The one-table constraint report, written as a table."""
    return save_table(integrity_summary(_tables(spark, data_dir)), spark, "integrity_summary", output_dir)
