"""Which products are ordered together, and how far above chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.joins import bounded_broadcast
from martkit.sources.store import new_table_dir, write_table
from martkit.sources.tables import read_table

# Products of an order that are paired at a time with as many others.
TILE_PRODUCTS = 256


def product_pairs(baskets: DataFrame) -> DataFrame:
    """``(product_a, product_b)`` for every pair in every row of ``baskets`` (``order_no``, sorted ``products``).

    Products are cut into tiles, and tiles are paired before their products are.  The pairs
    of tiles of an order with thousands of products are dealt to different tasks.
    """
    tile = lambda number: F.slice("products", F.col(number) * TILE_PRODUCTS + 1, F.lit(TILE_PRODUCTS))
    last = F.floor((F.size("products") - 1) / TILE_PRODUCTS).cast("int")
    single = baskets.where(F.size("products") <= TILE_PRODUCTS).select(F.col("products").alias("left"), F.col("products").alias("right"))
    large = (baskets.where(F.size("products") > TILE_PRODUCTS).select("order_no", "products", last.alias("last"))
             .select("order_no", "products", "last", F.explode(F.sequence(F.lit(0), "last")).alias("low"))
             .select("order_no", "products", "low", F.explode(F.sequence("low", "last")).alias("high"))
             .select("order_no", "low", "high", tile("low").alias("left"), tile("high").alias("right"))
             .repartition("order_no", "low", "high").select("left", "right"))
    pairs = single.unionByName(large).select(F.explode("left").alias("product_a"), "right")
    return pairs.select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")


def products_ordered_together(items: DataFrame, work_dir: str) -> DataFrame:
    """Every pair of products that an order of the latest extract holds, with counts and lift.

    An order holds a product once.  ``lift`` compares the orders with both to what chance
    would give; 1 means chance.  The orders' products are written to ``work_dir`` once, as
    they are counted in several ways.
    """
    last = items.select(F.max("snapshot_day")).scalar()
    lines = items.where((F.col("snapshot_day") == last) & F.col("product_id").isNotNull())
    baskets = write_table(lines.groupBy("order_no").agg(F.array_sort(F.collect_set("product_id")).cast("array<int>").alias("products")), f"{work_dir}/baskets")
    singles = write_table(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders")), f"{work_dir}/products")
    singles = bounded_broadcast(singles)
    together = product_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    found = together.join(singles.toDF("product_a", "orders_a"), "product_a").join(singles.toDF("product_b", "orders_b"), "product_b")
    total = baskets.agg(F.count("*")).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def run_products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in orders of the latest item extract, with how often they meet and their lift."""
    return products_ordered_together(read_table(spark, data_dir, "item_snapshots"), new_table_dir(spark, "baskets"))
