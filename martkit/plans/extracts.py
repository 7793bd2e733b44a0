"""Load a folder of CSV extract files into the typed tables that the other jobs read.

Files are taken by name: ``revenues_*.csv``, ``productmaster_*.csv``, and the daily
``hd<day>_*.csv`` and ``id<day>_*.csv``, whose day becomes ``snapshot_day``.  A field that
doesn't fit its declared type stops the load; the upload jobs set such lines aside.

The order load takes quoted files instead, from the folders ``header_snapshots`` and
``item_snapshots``, each with a folder per day such as ``snapshot_day=2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.plans.loads import joined_incremental_load
from martkit.sources.csv import load_csv, load_quoted_csv
from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS, PRICE_HISTORY, SALES_FACTS
from martkit.sources.store import new_table_dir, write_table
from martkit.sources.tables import conform_schema


def load_daily_files(spark: SparkSession, path: str, schema: StructType, day_pattern: str) -> DataFrame:
    """All daily extracts that ``path`` matches in one read, tagged with the day in their names."""
    fields = StructType([f for f in schema.fields if f.name != "snapshot_day"])
    day = F.regexp_extract("_metadata.file_name", day_pattern, 1).cast("int")
    return conform_schema(load_csv(spark, path, fields).select("*", day.alias("snapshot_day")), schema)


def run_load_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales facts of all revenue files."""
    return load_csv(spark, f"{data_dir}/revenues_*.csv", SALES_FACTS)


def run_load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective-dated prices of all price-master files."""
    return load_csv(spark, f"{data_dir}/productmaster_*.csv", PRICE_HISTORY)


def run_load_header_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers of all daily extracts."""
    return load_daily_files(spark, f"{data_dir}/hd[0-9]*_*.csv", HEADER_SNAPSHOTS, "^hd([0-9]+)_")


def run_load_item_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items of all daily extracts."""
    return load_daily_files(spark, f"{data_dir}/id[0-9]*_*.csv", ITEM_SNAPSHOTS, "^id([0-9]+)_")


def load_daily_table(spark: SparkSession, files: str, schema: StructType, path: str) -> DataFrame:
    """Store the daily extracts below ``files`` as a typed table with a folder per day.

    A file holds one day, so each is written to its folder as it is read, without a shuffle.
    """
    return write_table(load_quoted_csv(spark, files, schema), path, ("snapshot_day",))


def run_order_load_from_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the daily header and item files typed, then write the joined order model built from them."""
    root = output_dir or new_table_dir(spark, "orders_from_files")
    headers = load_daily_table(spark, f"{data_dir}/header_snapshots", HEADER_SNAPSHOTS, f"{root}/header_snapshots")
    items = load_daily_table(spark, f"{data_dir}/item_snapshots", ITEM_SNAPSHOTS, f"{root}/item_snapshots")
    return write_table(joined_incremental_load(headers, items), f"{root}/joined_model")
