"""Load the geography level files, admitting rows level by level, parents first.

A row is admitted if its name fits, its parent was admitted and no other row took its key.
Every other row is set aside with the first rule that it breaks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import bounded_broadcast
from martkit.sources.csv import load_quoted_csv
from martkit.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, TABLES, TEXT_WIDTHS
from martkit.sources.store import new_table_dir, write_table

CODES = {"city_code": "long", "region_code": "int", "country_code": "int", "continent_code": "int"}


@dataclass(frozen=True)
class Level:
    table: str
    name: str
    optional_parent: bool = False  # a NULL reference to the level above is allowed

    @property
    def keys(self) -> list[str]:
        return PRIMARY_KEYS[self.table]

    @property
    def width(self) -> int:
        return TEXT_WIDTHS[self.table][self.name]

    @property
    def reference(self) -> tuple[str, str, str] | None:
        """Referring column, parent table and its column."""
        return next((fk[1:] for fk in FOREIGN_KEYS if fk[0] == self.table), None)


LEVELS = [
    Level("geo_continents", "continent_name"),
    Level("geo_countries", "country_name", optional_parent=True),
    Level("geo_regions", "region_name"),
    Level("geo_cities", "city_name"),
]


def _without_parent(rows: DataFrame, level: Level, loaded: dict[str, DataFrame]) -> tuple[DataFrame, Column]:
    """``rows`` joined to the admitted parents, and whether a row lacks its parent."""
    if level.reference is None:
        return rows, F.lit(False)
    column, table, parent = level.reference
    parents = loaded[table].select(F.col(parent).alias("_parent")).distinct()
    missing = F.col("_parent").isNull()
    if level.optional_parent:
        missing = missing & F.col(column).isNotNull()
    return rows.join(bounded_broadcast(parents), F.col(column) == F.col("_parent"), "left"), missing


def judged_level(rows: DataFrame, level: Level, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with their ``outcome``; ``loaded`` holds the admitted rows of the levels above.

    Equal rows are counted together before the shuffle, and of the acceptable rows of a key
    the least is admitted once, so a key with very many rows is no burden to one task.
    """
    joined, missing = _without_parent(rows, level, loaded)
    fault = F.when(F.char_length(level.name) > level.width, "too_long").when(missing, "missing_parent")
    counted = joined.select(*rows.columns, fault.alias("fault")).groupBy(*rows.columns, "fault").agg(F.count("*").alias("n"))
    others = F.struct(*[c for c in rows.columns if c not in level.keys])
    first = counted.where("fault is null").groupBy(*level.keys).agg(F.min(others).alias("_first"))
    same_key = reduce(Column.__and__, [F.col(f"_{k}").eqNullSafe(F.col(k)) for k in level.keys])
    winners = first.select(*[F.col(k).alias(f"_{k}") for k in level.keys], "_first")
    wins = F.col("fault").isNull() & F.col("_first").eqNullSafe(others)
    outcomes = F.when(wins, F.concat(F.array(F.lit("loaded")), F.array_repeat(F.lit("duplicate_key"), (F.col("n") - 1).cast("int")))).otherwise(
        F.array_repeat(F.coalesce("fault", F.lit("duplicate_key")), F.col("n").cast("int")))
    return counted.join(winners, same_key, "left").select(*rows.columns, F.explode(outcomes).alias("outcome"))


def _report(rows: DataFrame, number: int, level: Level) -> DataFrame:
    codes = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in CODES.items()]
    return rows.select(F.lit(number).alias("level"), *codes, F.col(level.name).alias("name"), "outcome")


def run_geography_load_from_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the level files below ``data_dir`` and return every input row with its outcome.

    Admitted rows go to the four level tables, the others to the table ``quarantine``.
    """
    root = output_dir or new_table_dir(spark, "geography_from_files")
    loaded: dict[str, DataFrame] = {}
    reports = []
    for number, level in enumerate(LEVELS, 1):
        rows = load_quoted_csv(spark, f"{data_dir}/{level.table}", TABLES[level.table])
        judged = write_table(judged_level(rows, level, loaded), f"{root}/judged/{level.table}", ("outcome",))
        loaded[level.table] = write_table(judged.where("outcome = 'loaded'").drop("outcome"), f"{root}/{level.table}")
        reports.append(_report(judged, number, level))
    report = reduce(DataFrame.unionByName, reports)
    write_table(report.where("outcome <> 'loaded'"), f"{root}/quarantine")
    return report
