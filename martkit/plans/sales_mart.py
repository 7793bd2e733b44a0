"""The monthly sales mart: every fact once, at one unit price, and what explains its yearly change.

Where price periods overlap, a month takes the price of the period that starts last, and of
several of these the highest.  Costs are thus counted once per fact, unlike in the reports
over all matching price versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import month_key
from martkit.operators.joins import bounded_broadcast, price_versions
from martkit.sources.store import new_table_dir, save_table, write_table
from martkit.sources.tables import read_tables

GRAIN = ["region_code", "product_code", "year", "month"]


def month_prices(months: DataFrame, prices: DataFrame, product: str = "product_code", month: str = "month_key") -> DataFrame:
    """``(product, month, unit_price)``: the one price of each product and month of ``months`` that has one.

    Only distinct months meet the price versions, and the choice is a grouped maximum that
    combines before the shuffle.
    """
    asked = months.select(product, month).distinct()
    versions = bounded_broadcast(price_versions(prices.where("unit_price is not null")))
    valid = (F.col(product) == F.col("_price_product")) & F.col(month).between(F.col("_from_key"), F.col("_to_key"))
    best = asked.join(versions, valid).groupBy(product, month).agg(F.max(F.struct("_from_key", "unit_price")).alias("best"))
    return best.select(product, month, F.col("best.unit_price").alias("unit_price"))


def sales_profit_mart(facts: DataFrame, prices: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per region, product and month with its revenue, quantity, unit price, cost and net revenue.

    Sums skip NULLs and are NULL without a value; cost and net revenue are NULL when a term
    is.  Unknown regions stay without a name.  ``facts`` is aggregated before anything is
    looked up, so neither prices nor names can repeat a fact.
    """
    monthly = facts.groupBy(*GRAIN).agg(F.sum("revenue_m").alias("revenue_m"), F.sum("quantity").alias("quantity"))
    monthly = monthly.withColumn("month_key", month_key())
    priced = monthly.join(month_prices(facts.select("product_code", month_key().alias("month_key")), prices), ["product_code", "month_key"], "left")
    cost = F.col("quantity") * F.col("unit_price")
    return priced.join(bounded_broadcast(regions.select("region_code", "region_name")), "region_code", "left").select(
        "region_code", "region_name", "product_code", "year", "month", F.col("revenue_m").cast("decimal(38,6)"), F.col("quantity").cast("decimal(38,0)"),
        "unit_price", cost.cast("decimal(38,2)").alias("cost"), (F.col("revenue_m") * 1_000_000 - cost).cast("decimal(38,2)").alias("net_revenue"))


def save_mart(mart: DataFrame, path: str) -> DataFrame:
    """Write the mart with a folder per year."""
    return write_table(mart.hint("rebalance", "year"), path, ("year",))


def _years(mart: DataFrame) -> DataFrame:
    """Quantity, revenue and cost per region, product and year: of the year (1) and of the year before (0)."""
    known = mart.where("year is not null and revenue_m is not null and cost is not null")
    q, r, c = F.col("quantity"), F.col("revenue_m") * 1_000_000, F.col("cost")
    side = F.explode(F.array(F.lit(0), F.lit(1))).alias("side")
    shifted = known.select("region_code", "product_code", (F.col("year") + 1).alias("next"), "year", q.alias("q"), r.cast("decimal(38,2)").alias("r"), c.alias("c"), side)
    year = F.when(F.col("side") == 1, F.col("year")).otherwise(F.col("next"))
    total = lambda value, at: F.coalesce(F.sum(F.when(F.col("side") == at, F.col(value))), F.lit(0)).cast("decimal(38,2)").alias(f"{value}{at}")
    return shifted.groupBy("region_code", "product_code", year.alias("year")).agg(
        *[total(value, at) for value in "qrc" for at in (0, 1)], *[F.count_if(F.col("side") == at).alias(f"n{at}") for at in (0, 1)])


def profit_change_drivers(mart: DataFrame) -> DataFrame:
    """Yearly change in net revenue per region, split into four effects that add up to it.

    Products sold in both years changed in volume (at last year's margin), selling price and
    unit cost (both at this year's volume).  All others count as change of the assortment.
    Regions need rows in both years; rows without a year, revenue or cost are left out.
    """
    sold = (F.col("q0") > 0) & (F.col("q1") > 0)
    q0, q1, r0, r1, c0, c1 = (F.col(c).cast("double") for c in ("q0", "q1", "r0", "r1", "c0", "c1"))
    change = (F.col("r1") - F.col("c1")) - (F.col("r0") - F.col("c0"))

    def effect(value: Column, where: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0.0)).alias(name)

    return _years(mart).groupBy("region_code", "year").agg(
        F.sum(change.cast("decimal(28,2)")).cast("decimal(38,2)").alias("net_change"),
        effect(F.try_divide((q1 - q0) * (r0 - c0), q0), sold, "volume_effect"), effect(r1 - F.try_divide(q1 * r0, q0), sold, "price_effect"),
        effect(F.try_divide(q1 * c0, q0) - c1, sold, "cost_effect"), effect(change.cast("double"), ~sold, "assortment_effect"),
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).where("n0 > 0 and n1 > 0").drop("n0", "n1")


# --- jobs over a folder of tables -------------------------------------------------


def run_sales_profit_mart(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The monthly sales mart, written with a folder per year."""
    facts, prices, regions = read_tables(spark, data_dir, "sales_facts", "price_history", "sales_regions")
    return save_mart(sales_profit_mart(facts, prices, regions), output_dir or new_table_dir(spark, "sales_profit_mart"))


def run_profit_change_drivers(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """What changed each region's net revenue from year to year, from the mart's rows."""
    facts, prices, regions = read_tables(spark, data_dir, "sales_facts", "price_history", "sales_regions")
    return save_table(profit_change_drivers(sales_profit_mart(facts, prices, regions)), spark, "profit_change_drivers", output_dir)
