"""Profit of current orders, and how many customers order, come back, or ordered between two dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.plans.sales_mart import month_prices
from martkit.sources.schemas import HEADER_COLUMNS, ITEM_COLUMNS
from martkit.sources.store import new_table_dir, save_table, write_table
from martkit.sources.tables import read_table, read_tables

# Logarithm of a sketch's size: estimates are off by 0.6% in two of three cases.
SKETCH_SIZE = 14


def dated(text: Column) -> Column:
    """``text`` if it is a date written YYYY-MM-DD, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)


def order_profit(headers: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Orders of the latest header extract with their items' value, and the cost at the prices of the order's month.

    An item is costed if its quantity, price and unit price are known.  The value and cost of
    costed items are NULL without any, and the others are counted.
    """
    last = headers.select(F.max("snapshot_day")).scalar()
    rest = [c for c in HEADER_COLUMNS if c not in ("order_no", "updated_on")]
    orders = headers.where(F.col("snapshot_day") == last).groupBy("order_no").agg(F.max(F.struct("updated_on", *rest)).alias("h"))
    created = dated(F.col("h.created_on"))
    orders = orders.select("order_no", "h.customer_id", F.concat(F.substring(created, 1, 4), F.substring(created, 6, 2)).cast("int").alias("month_key"))
    lines = items.where(F.col("snapshot_day") == last).select(*ITEM_COLUMNS).distinct().select("order_no", "product_id", "quantity", "price", F.lit(True).alias("line"))
    joined = orders.join(lines, "order_no", "left")
    priced = joined.join(month_prices(joined, prices, "product_id"), ["product_id", "month_key"], "left")
    value = F.col("quantity").cast("long") * F.col("price")
    costed = value.isNotNull() & F.col("unit_price").isNotNull()
    totals = priced.groupBy("order_no").agg(
        F.max("customer_id").alias("customer_id"), F.coalesce(F.sum(value), F.lit(0)).alias("order_value"), F.sum(F.when(costed, value)).alias("costed_value"),
        F.sum(F.when(costed, F.col("quantity") * F.col("unit_price"))).cast("decimal(38,2)").alias("cost"), F.count_if(F.col("line") & ~costed).alias("uncosted_lines"))
    return totals.select("order_no", "customer_id", "order_value", "costed_value", "cost", (F.col("costed_value") - F.col("cost")).cast("decimal(38,2)").alias("profit"),
                         "uncosted_lines")


def customer_retention(headers: DataFrame) -> DataFrame:
    """For each month of first order, how many of its customers order in each later month.

    Months come from the orders' creation dates; rows without a readable date or customer
    are left out.  A customer is one row before anything is counted.
    """
    month = F.left(dated(F.col("created_on")), F.lit(7))
    active = headers.select("customer_id", month.alias("month")).where("customer_id is not null and month is not null")
    customers = active.groupBy("customer_id").agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    counts = customers.select("first_month", F.explode("months").alias("month")).groupBy("first_month", "month").agg(F.count("*").alias("active_customers"))
    # Everyone is active in the first month, so its count is the cohort.
    cohort = F.max("active_customers").over(Window.partitionBy("first_month"))
    return counts.withColumn("cohort_customers", cohort).withColumn("retention", F.col("active_customers") / F.col("cohort_customers"))


def customer_sketches(headers: DataFrame) -> DataFrame:
    """``(date, sketch)``: a mergeable summary of the customers with orders created on each date."""
    rows = headers.where("created_on is not null").select(F.col("created_on").alias("date"), "customer_id")
    return rows.groupBy("date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"))


def customers_between_dates(sketches: DataFrame) -> DataFrame:
    """Approximate distinct customers between every two dates, both included, from the sketches alone.

    There is one sketch per date, however many orders there are.  A range's sketches are
    merged from its first date on, each range going on from the one that ends a date before.
    """
    starts = sketches.select(F.col("date").alias("first_date"))
    ranges = starts.join(sketches, F.col("first_date") <= F.col("date"))
    so_far = Window.partitionBy("first_date").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.select("first_date", F.col("date").alias("last_date"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double").alias("approx_customers"))


# --- jobs over a folder of tables -------------------------------------------------


def run_order_profit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Value, cost and profit of every current order, written as a table."""
    headers, items, prices = read_tables(spark, data_dir, "header_snapshots", "item_snapshots", "price_history")
    return save_table(order_profit(headers, items, prices), spark, "order_profit", output_dir)


def run_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return customer_retention(read_table(spark, data_dir, "header_snapshots"))


def run_customers_between_dates(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store a customer summary per creation date and answer every range of dates from these."""
    sketches = customer_sketches(read_table(spark, data_dir, "header_snapshots"))
    return customers_between_dates(write_table(sketches, output_dir or new_table_dir(spark, "customer_sketches")))
