"""Full and incremental loads of order headers and items from daily extracts.

Each extract is a full daily snapshot tagged with ``snapshot_day``.  The first
day loads whole; a later day contributes only rows stamped strictly after the
greatest ``updated_on`` of the previous day's extract (the source extract, not
the model).  Versions collapse to one row per key, the latest whole row
winning: greatest ``updated_on`` then latest day (or day first for the joined
model), remaining columns breaking ties, NULL always losing.  Deletes at the
source are never propagated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.partitions import partition_count
from martkit.operators.versions import changed_since, daily_delta, latest_per_key, parsed_stamp, previous_marks
from martkit.sources.schemas import HEADER_COLUMNS, ITEM_COLUMNS
from martkit.sources.store import save_table
from martkit.sources.tables import read_table

HEADER_KEY = ["order_no", "created_on"]
HEADER_ORDER = ["updated_on", "snapshot_day"]
ITEM_KEY = ["order_no", "item_no", "product_id", "created_on"]
ITEM_ORDER = ["updated_on", "snapshot_day"]

JOINED_COLUMNS = [
    "order_no", "order_date", "order_type", "customer_id", "shipping_type", "head_created",
    "head_updated", "item_no", "product_id", "quantity", "price", "created_on", "updated_on",
]
JOINED_KEY = ["order_no", "item_no", "product_id", "created_on"]
JOINED_ORDER = ["snapshot_day", "updated_on"]


def _collapse(rows: DataFrame, keys: list[str], order: list[str], columns: list[str],
              stamp_format: str | None) -> DataFrame:
    rest = [c for c in columns if c not in keys + order]
    if stamp_format is None:
        return latest_per_key(rows, keys, order, rest)
    dated = rows.withColumn("_stamp", parsed_stamp("updated_on", stamp_format))
    return latest_per_key(dated, keys, ["_stamp", *order], rest).drop("_stamp")


def collapse_headers(rows: DataFrame, keys: list[str] = HEADER_KEY, stamp_format: str | None = None) -> DataFrame:
    """One header per key (default (order_no, created_on)); keeps ``snapshot_day`` of the winner."""
    return _collapse(rows, keys, HEADER_ORDER, HEADER_COLUMNS, stamp_format)


def collapse_items(rows: DataFrame, keys: list[str] = ITEM_KEY, stamp_format: str | None = None) -> DataFrame:
    """One item per key (default (order_no, item_no, product_id, created_on)); keeps the winner's day."""
    return _collapse(rows, keys, ITEM_ORDER, ITEM_COLUMNS, stamp_format)


def collapse_joined(rows: DataFrame, keys: list[str] = JOINED_KEY, stamp_format: str | None = None) -> DataFrame:
    """One joined row per item key, latest extract day first; keeps the winner's day."""
    rest = [c for c in JOINED_COLUMNS if c not in keys + JOINED_ORDER]
    if stamp_format is None:
        return latest_per_key(rows, keys, JOINED_ORDER, rest)
    dated = rows.withColumn("_stamp", parsed_stamp("updated_on", stamp_format))
    return latest_per_key(dated, keys, ["snapshot_day", "_stamp", "updated_on"], rest).drop("_stamp")


def header_incremental_load(headers: DataFrame, keys: list[str] = HEADER_KEY,
                            stamp_format: str | None = None) -> DataFrame:
    """Day one in full plus later changes, one row per key (default (order_no, created_on)).

    ``stamp_format`` compares change stamps as dates read with that format
    instead of as text, for extracts whose stamps are not year-first.
    """
    delta = daily_delta(headers, stamp_format=stamp_format)
    return collapse_headers(delta, keys, stamp_format).select(*HEADER_COLUMNS)


def item_incremental_load(items: DataFrame, keys: list[str] = ITEM_KEY,
                          stamp_format: str | None = None) -> DataFrame:
    """The same load for items; with the default key a changed product keeps one row per product."""
    delta = daily_delta(items, stamp_format=stamp_format)
    return collapse_items(delta, keys, stamp_format).select(*ITEM_COLUMNS)


def join_by_order(headers: DataFrame, items: DataFrame, parts: int | None = None) -> DataFrame:
    """Headers with the items of the same day and order, partitioned by ``order_no`` alone.

    A join keeps that layout only if ``order_no`` is its one key, so the day is compared as a
    range.  Groupings by order and more then need no second shuffle of the joined rows, nor
    does a union with rows laid out in as many ``parts``.
    """
    parts = parts or partition_count(headers, items)
    heads = headers.withColumnRenamed("snapshot_day", "_head_day").repartition(parts, "order_no")
    same_day = F.col("_head_day").between(F.col("snapshot_day"), F.col("snapshot_day"))
    return heads.join(items.repartition(parts, "order_no"), "order_no").where(same_day).drop("_head_day")


def joined_rows(headers: DataFrame, items: DataFrame, stamp_format: str | None = None) -> DataFrame:
    """Headers joined to items of the same extract day, with each side's change flags.

    Both sides are hash-partitioned by ``order_no`` alone, which also serves the
    later per-item-key reduction.
    """
    if stamp_format is None:
        h_rows, i_rows = headers, items
        h_mark, i_mark, h_stamp, i_stamp = "updated_on", "updated_on", "head_updated", "updated_on"
    else:
        h_rows = headers.withColumn("_head_stamp", parsed_stamp("updated_on", stamp_format))
        i_rows = items.withColumn("_item_stamp", parsed_stamp("updated_on", stamp_format))
        h_mark = h_stamp = "_head_stamp"
        i_mark = i_stamp = "_item_stamp"
    h_marks, i_marks = previous_marks(h_rows, h_mark), previous_marks(i_rows, i_mark)
    h = h_rows.select(
        "snapshot_day", "order_no", "order_date", "order_type", "customer_id", "shipping_type",
        F.col("created_on").alias("head_created"), F.col("updated_on").alias("head_updated"),
        *([] if stamp_format is None else [h_stamp]),
    )
    j = join_by_order(h, i_rows)
    day = F.col("snapshot_day")
    header_changed = changed_since(F.col(h_stamp), F.try_element_at(h_marks, day))
    item_changed = changed_since(F.col(i_stamp), F.try_element_at(i_marks, day))
    second_day = F.least(*[F.array_min(F.map_keys(m)) for m in (h_marks, i_marks)])
    return j.select(
        "snapshot_day", *JOINED_COLUMNS, (day < second_day).alias("is_first"),
        header_changed.alias("header_changed"), item_changed.alias("item_changed"),
    )


def joined_daily_delta(headers: DataFrame, items: DataFrame, stamp_format: str | None = None) -> DataFrame:
    """Joined rows each day contributes, with the side that triggered them."""
    j = joined_rows(headers, items, stamp_format)
    trigger = (
        F.when(F.col("is_first"), "full")
        .when(F.col("header_changed") & F.col("item_changed"), "both")
        .when(F.col("header_changed"), "header")
        .when(F.col("item_changed"), "item")
    )
    return j.select("snapshot_day", trigger.alias("trigger"), *JOINED_COLUMNS).where(
        F.col("trigger").isNotNull()
    )


def joined_incremental_load(headers: DataFrame, items: DataFrame, keys: list[str] = JOINED_KEY,
                            stamp_format: str | None = None) -> DataFrame:
    """Header-item model refreshed when either side changed, one row per item key."""
    delta = joined_daily_delta(headers, items, stamp_format).drop("trigger")
    return collapse_joined(delta, keys, stamp_format).select(*JOINED_COLUMNS)


def snapshot_row_count(headers: DataFrame) -> DataFrame:
    """Rows of the latest header extract (0 when the table is empty)."""
    last = headers.select(F.max("snapshot_day")).scalar()
    return headers.where(F.col("snapshot_day") == last).agg(F.count(F.lit(1)).alias("row_count"))


def header_daily_delta(headers: DataFrame) -> DataFrame:
    return daily_delta(headers).select("snapshot_day", *HEADER_COLUMNS)


def item_daily_delta(items: DataFrame) -> DataFrame:
    return daily_delta(items).select("snapshot_day", *ITEM_COLUMNS)


# --- jobs over a folder of tables -------------------------------------------------


def run_header_incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Header model of all extracts in ``data_dir``, written as a table."""
    headers = read_table(spark, data_dir, "header_snapshots")
    return save_table(header_incremental_load(headers), spark, "header_model", output_dir)


def run_item_incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item model of all extracts in ``data_dir``, written as a table."""
    items = read_table(spark, data_dir, "item_snapshots")
    return save_table(item_incremental_load(items), spark, "item_model", output_dir)


def run_joined_incremental_load(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Joined header-item model of all extracts in ``data_dir``, written as a table."""
    headers = read_table(spark, data_dir, "header_snapshots")
    items = read_table(spark, data_dir, "item_snapshots")
    return save_table(joined_incremental_load(headers, items), spark, "joined_model", output_dir)


def run_snapshot_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_row_count(read_table(spark, data_dir, "header_snapshots"))


def run_header_daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_daily_delta(read_table(spark, data_dir, "header_snapshots"))


def run_item_daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_daily_delta(read_table(spark, data_dir, "item_snapshots"))


def run_joined_daily_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined_daily_delta(read_table(spark, data_dir, "header_snapshots"),
                              read_table(spark, data_dir, "item_snapshots"))
