"""Checks of the stored order model against the extracts that it is built from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.compare import differ, paired_rows
from martkit.plans.loads import JOINED_COLUMNS, JOINED_KEY, collapse_joined, joined_incremental_load
from martkit.plans.merges import extract_days, joined_day_changes
from martkit.sources.store import save_table
from martkit.sources.tables import read_tables

HEADER_PART = ["order_date", "order_type", "customer_id", "shipping_type", "head_created", "head_updated"]
ITEM_PART = ["quantity", "price", "updated_on"]


def latest_joined_rows(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Headers and items of the latest header extract, one row per key of the joined model."""
    last = max(extract_days(headers), default=0)
    return collapse_joined(joined_day_changes(headers, items, last, last)).select(*JOINED_COLUMNS)


def joined_model_reconciliation(model: DataFrame, headers: DataFrame, items: DataFrame) -> DataFrame:
    """Item rows on which the joined model and the latest extracts disagree.

    'missing' rows are only in the extracts and 'gone' ones only in the model.  'stale' rows
    are in both, with other values in the header's or the item's columns.
    """
    pairs = paired_rows(model.select(*JOINED_COLUMNS), latest_joined_rows(headers, items), JOINED_KEY)
    status = (F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "gone")
              .when(differ(HEADER_PART + ITEM_PART), "stale"))
    stale = F.col("status") == "stale"
    return pairs.withColumn("status", status).where("status is not null").select(
        *JOINED_KEY, "status", F.when(stale, differ(HEADER_PART)).alias("header_differs"), F.when(stale, differ(ITEM_PART)).alias("item_differs"))


def run_joined_model_reconciliation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Differences between the joined load of all extracts and the latest ones, written as a table."""
    headers, items = read_tables(spark, data_dir, "header_snapshots", "item_snapshots")
    found = joined_model_reconciliation(joined_incremental_load(headers, items), headers, items)
    return save_table(found, spark, "joined_model_differences", output_dir)
