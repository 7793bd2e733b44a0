"""Audits of the daily order extracts: marks, counts, late stamps, gaps between days,
change feeds, type-2 histories and the current value of orders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import key_text
from martkit.operators.history import change_feed, per_key_day, present_days, version_runs
from martkit.operators.partitions import partition_count
from martkit.operators.versions import previous_marks
from martkit.sources.schemas import HEADER_COLUMNS, ITEM_COLUMNS
from martkit.sources.store import save_table
from martkit.sources.tables import read_table

HEADER_ENTITY = ["order_no"]
ITEM_ENTITY = ["order_no", "item_no"]


def _tagged(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def snapshot_high_water_marks(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Greatest change stamp, rows and NULL stamps of every header and item extract."""
    def marks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("snapshot_day").agg(
            F.max("updated_on").alias("max_updated_on"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("updated_on").isNull()).alias("null_stamps"),
        ).select(F.lit(name).alias("table_name"), "snapshot_day", "max_updated_on", "rows", "null_stamps")

    return _tagged([marks(headers, "header_snapshots"), marks(items, "item_snapshots")])


def snapshot_row_counts(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, distinct keys and exact duplicate rows of every extract."""
    def counts(df: DataFrame, name: str, keys: list[str], cols: list[str]) -> DataFrame:
        per_row = df.groupBy("snapshot_day", *cols).agg(F.count(F.lit(1)).alias("_n"))
        agg = per_row.groupBy("snapshot_day").agg(
            F.sum("_n").alias("rows"),
            F.count_distinct(F.struct(*keys)).alias("distinct_keys"),
            F.count(F.lit(1)).alias("_distinct_rows"),
        )
        return agg.select(
            F.lit(name).alias("table_name"), "snapshot_day", F.col("rows").cast("bigint"),
            F.col("distinct_keys").cast("bigint"),
            (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("duplicate_rows"),
        )

    return _tagged([
        counts(headers, "header_snapshots", HEADER_ENTITY, HEADER_COLUMNS),
        counts(items, "item_snapshots", ITEM_ENTITY, ITEM_COLUMNS),
    ])


def late_stamps(df: DataFrame, name: str, keys: list[str], cols: list[str]) -> DataFrame:
    """Rows a strict change filter misses although they are new or changed.

    Equal rows are reduced to the set of days that hold them, which tells
    whether a row was there the day before; the days of a key tell whether the
    key was.  Every grouping includes the key that the rows are partitioned
    by, so the extract is shuffled once, and no set outgrows the extract days.
    """
    day, yesterday = F.col("snapshot_day"), F.col("snapshot_day") - 1
    mark = F.try_element_at(previous_marks(df), day)
    same_rows = df.where(day.isNotNull()).repartition(*keys).groupBy(*cols).agg(
        F.collect_set("snapshot_day").alias("_days"))
    missed = mark.isNotNull() & ~F.coalesce(F.col("updated_on") > mark, F.lit(False)) & ~F.array_contains("_days", yesterday)
    per_day = (
        same_rows.select(*keys, "updated_on", "_days", F.explode("_days").alias("snapshot_day"))
        .groupBy(*keys, "snapshot_day")
        .agg(F.bool_or(missed).alias("_missed"), F.max(F.when(missed, F.col("updated_on"))).alias("updated_on"))
    )
    per_key = per_day.groupBy(*keys).agg(
        F.collect_list("snapshot_day").alias("_key_days"),
        F.collect_list(F.when(F.col("_missed"), F.struct("snapshot_day", "updated_on"))).alias("_found"))
    return per_key.select(*keys, "_key_days", F.inline("_found")).select(
        F.lit(name).alias("table_name"), "snapshot_day", key_text(keys).alias("key_value"),
        F.when(F.array_contains("_key_days", yesterday), "changed").otherwise("new").alias("kind"),
        "updated_on", mark.alias("previous_mark"),
    )


def late_stamp_audit(headers: DataFrame, items: DataFrame) -> DataFrame:
    return _tagged([
        late_stamps(headers, "header_snapshots", HEADER_ENTITY, HEADER_COLUMNS),
        late_stamps(items, "item_snapshots", ITEM_ENTITY, ITEM_COLUMNS),
    ])


def _orders_missing_in(others: DataFrame, rows: DataFrame, *aggs: Column) -> DataFrame:
    """``aggs`` of ``rows`` per extract and order that has no row in ``others``.

    Both tables meet in one grouping, so each row is shuffled once, into partitions of bounded size.
    """
    known = others.where("snapshot_day is not null and order_no is not null").select("snapshot_day", "order_no", F.lit(True).alias("_known"))
    both = rows.unionByName(known, allowMissingColumns=True).repartition(partition_count(rows, others), "order_no")
    return both.groupBy("snapshot_day", "order_no").agg(*aggs, F.count("_known").alias("_known")).where("_known = 0").drop("_known")


def orphan_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with item rows but no header row in the same extract."""
    return _orders_missing_in(headers, items, F.count(F.lit(1)).alias("item_rows"), F.count_distinct("item_no").alias("distinct_items"))


def orders_without_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header has no item row in the same extract."""
    return _orders_missing_in(items, headers, F.max("created_on").alias("created_on"))


def deleted_orders(headers: DataFrame) -> DataFrame:
    """Orders present in one extract and missing from the next extract day."""
    seen = per_key_day(headers, ["order_no"], [F.max("updated_on").alias("last_updated_on")])
    w = Window.partitionBy("order_no").orderBy("snapshot_day")
    seq = seen.withColumn("_next_day", F.lead("snapshot_day").over(w))
    gone = seq.where(F.col("_next_day").isNull() | (F.col("_next_day") != F.col("snapshot_day") + 1))
    gone = gone.join(present_days(headers), F.col("_day") == F.col("snapshot_day") + 1)
    return gone.select(
        "order_no", F.col("snapshot_day").alias("last_seen_day"), "last_updated_on",
        F.col("_next_day").isNotNull().alias("reappeared"),
    )


def product_swaps(items: DataFrame) -> DataFrame:
    """Items whose single product changed from one extract day to the next."""
    summary = per_key_day(items, ITEM_ENTITY, [
        (F.min("product_id").eqNullSafe(F.max("product_id")) & F.count("product_id").isin(F.lit(0), F.count("*"))).alias("_single"),
        F.max("product_id").alias("_product"),
    ])
    w = Window.partitionBy(*ITEM_ENTITY).orderBy("snapshot_day")
    seq = summary.select(
        *ITEM_ENTITY, "snapshot_day", "_single", "_product",
        F.lag("snapshot_day").over(w).alias("_prev_day"), F.lag("_single").over(w).alias("_prev_single"),
        F.lag("_product").over(w).alias("_prev_product"),
    )
    swapped = seq.where(
        (F.col("_prev_day") == F.col("snapshot_day") - 1) & F.col("_single") & F.col("_prev_single")
        & ~F.col("_product").eqNullSafe(F.col("_prev_product"))
    )
    return swapped.select("snapshot_day", *ITEM_ENTITY, F.col("_prev_product").alias("old_product_id"),
                          F.col("_product").alias("new_product_id"))


def header_change_capture(headers: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of orders between consecutive extracts."""
    rest = [c for c in HEADER_COLUMNS if c not in ("order_no", "updated_on")]
    latest = F.max(F.struct("updated_on", *rest))
    feed = change_feed(headers, HEADER_ENTITY, HEADER_COLUMNS, {"_latest": latest})
    return feed.select("snapshot_day", "order_no", "change_type",
                       F.col("_latest.shipping_type").alias("shipping_type"),
                       F.col("_latest.updated_on").alias("updated_on"))


def item_change_capture(items: DataFrame) -> DataFrame:
    """Inserts, updates and deletes of order items between consecutive extracts."""
    products = F.sort_array(F.collect_set("product_id"))
    feed = change_feed(items, ITEM_ENTITY, ITEM_COLUMNS, {}, {"_products": products})
    return feed.select(
        "snapshot_day", *ITEM_ENTITY, "change_type",
        ((F.col("change_type") == "update") & ~F.col("_products").eqNullSafe(F.col("_prev__products")))
        .alias("product_changed"),
    )


def header_history(headers: DataFrame) -> DataFrame:
    """Type-2 history of order headers with the days each version was valid."""
    values = [c for c in HEADER_COLUMNS if c != "order_no"]
    runs = version_runs(headers, HEADER_ENTITY, values, ["updated_on"])
    last = headers.select(F.max("snapshot_day")).scalar()
    return runs.select("order_no", "version", "first_day", "last_day",
                       (F.col("last_day") == last).alias("is_current"), *values)


def item_history(items: DataFrame) -> DataFrame:
    """Type-2 history of order items with the days each version was valid."""
    values = ["product_id", "quantity", "price", "created_on", "updated_on"]
    runs = version_runs(items, ITEM_ENTITY, values, ["updated_on"])
    last = items.select(F.max("snapshot_day")).scalar()
    return runs.select(*ITEM_ENTITY, "version", "first_day", "last_day",
                       (F.col("last_day") == last).alias("is_current"), *values)


def order_current_value(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders of the latest header extract with their customer, line count and value."""
    last = headers.select(F.max("snapshot_day")).scalar()
    parts = partition_count(headers, items)
    h = headers.where(F.col("snapshot_day") == last).repartition(parts, "order_no")
    rest = [c for c in HEADER_COLUMNS if c not in ("order_no", "updated_on")]
    orders = h.groupBy("order_no").agg(F.max(F.struct("updated_on", *rest)).alias("_h")).select(
        "order_no", F.col("_h.customer_id").alias("customer_id"))
    lines = items.where(F.col("snapshot_day") == last).select(*ITEM_COLUMNS).repartition(parts, "order_no").distinct()
    value = lines.groupBy("order_no").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.sum(F.col("quantity").cast("bigint") * F.col("price").cast("bigint")).alias("order_value"))
    return orders.join(value, "order_no", "left").select(
        "order_no", "customer_id",
        F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce("order_value", F.lit(0)).cast("bigint").alias("order_value"))


def customer_order_summary(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: current orders, their total and largest value."""
    return order_current_value(headers, items).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("order_value").cast("bigint").alias("order_value"),
        F.max("order_value").cast("bigint").alias("max_order_value"))


def daily_order_intake(headers: DataFrame) -> DataFrame:
    """Orders created per date, and how many have since left the latest extract."""
    last = headers.select(F.max("snapshot_day")).scalar()
    created = headers.select("created_on", "order_no").distinct()
    current = headers.where(F.col("snapshot_day") == last).select("order_no").distinct().withColumn(
        "_present", F.lit(True))
    joined = created.join(current, "order_no", "left")
    agg = joined.groupBy("created_on").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_present").isNotNull()).alias("still_present"))
    return agg.select("created_on", F.col("orders").cast("bigint"), F.col("still_present").cast("bigint"),
                      (F.col("orders") - F.col("still_present")).cast("bigint").alias("removed"))


# --- jobs over a folder of tables -------------------------------------------------


def _h(spark, d):
    return read_table(spark, d, "header_snapshots")


def _i(spark, d):
    return read_table(spark, d, "item_snapshots")


def run_snapshot_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_high_water_marks(_h(spark, data_dir), _i(spark, data_dir))


def run_snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_row_counts(_h(spark, data_dir), _i(spark, data_dir))


def run_late_stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_stamp_audit(_h(spark, data_dir), _i(spark, data_dir))


def run_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_items(_h(spark, data_dir), _i(spark, data_dir))


def run_orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_without_items(_h(spark, data_dir), _i(spark, data_dir))


def run_deleted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return deleted_orders(_h(spark, data_dir))


def run_product_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_swaps(_i(spark, data_dir))


def run_header_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_change_capture(_h(spark, data_dir))


def run_item_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_change_capture(_i(spark, data_dir))


def run_header_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Header type-2 history, written as a table."""
    return save_table(header_history(_h(spark, data_dir)), spark, "header_history", output_dir)


def run_item_history(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Item type-2 history, written as a table."""
    return save_table(item_history(_i(spark, data_dir)), spark, "item_history", output_dir)


def run_order_current_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_current_value(_h(spark, data_dir), _i(spark, data_dir))


def run_customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_order_summary(_h(spark, data_dir), _i(spark, data_dir))


def run_daily_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_intake(_h(spark, data_dir))


def order_stamp_skew(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose item change stamps run ahead of or behind their header's in one extract.

    Per extract day and order present on both sides: the header's greatest
    ``updated_on`` and the greatest and least item ``updated_on`` (as text).
    ``direction`` is 'items_ahead' when some item is stamped after the header,
    'header_ahead' when the header is stamped after every item; orders whose
    latest stamps agree, or with a NULL side, have no row.  Such orders refresh
    the joined model through one side only.
    """
    h = headers.groupBy("snapshot_day", "order_no").agg(F.max("updated_on").alias("header_updated"))
    i = items.groupBy("snapshot_day", "order_no").agg(
        F.max("updated_on").alias("item_max_updated"), F.min("updated_on").alias("item_min_updated"))
    j = h.join(i, ["snapshot_day", "order_no"])
    direction = (F.when(F.col("item_max_updated") > F.col("header_updated"), "items_ahead")
                 .when(F.col("item_max_updated") < F.col("header_updated"), "header_ahead"))
    return j.select("snapshot_day", "order_no", "header_updated", "item_max_updated", "item_min_updated",
                    direction.alias("direction")).where(F.col("direction").isNotNull())


def run_order_stamp_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_stamp_skew(_h(spark, data_dir), _i(spark, data_dir))
