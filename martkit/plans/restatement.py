"""What late revenue and price files change in the region-months reported so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.sales_mart import GRAIN, sales_profit_mart, save_mart
from martkit.plans.uploads import write_parsed
from martkit.sources.store import new_table_dir, write_table
from martkit.sources.tables import read_tables
from martkit.sources.uploads import PRICE_FILES, REVENUE_FILES

FACT_COLUMNS = [*GRAIN, "revenue_m", "quantity"]
PRICE_COLUMNS = ["product_code", "product_name", "unit_price", "valid_from", "valid_to"]


def updated_mart(mart: DataFrame, new_facts: DataFrame, prices: DataFrame, regions: DataFrame) -> DataFrame:
    """The mart with ``new_facts`` added and every month priced anew from ``prices``.

    Monthly sums add up, so the mart's own rows stand for all facts that are already in it.
    """
    return sales_profit_mart(mart.select(*FACT_COLUMNS).unionByName(new_facts.select(*FACT_COLUMNS)), prices, regions)


def restated_months(reported: DataFrame, restated: DataFrame) -> DataFrame:
    """Region-months whose revenue or cost differs between two states of the mart, with both.

    NULL is a value of its own, as a key and as a sum.
    """
    both = reported.withColumn("state", F.lit("reported")).unionByName(restated.withColumn("state", F.lit("restated")))
    total = lambda state, value, kind: F.sum(F.when(F.col("state") == state, F.col(value))).cast(kind).alias(f"{state}_{value}")
    months = both.groupBy("region_code", "year", "month").agg(
        *[total(state, value, kind) for value, kind in (("revenue_m", "decimal(38,6)"), ("cost", "decimal(38,2)")) for state in ("reported", "restated")])
    return months.where("not (reported_revenue_m <=> restated_revenue_m and reported_cost <=> restated_cost)")


def run_profit_restatement(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the mart, bring it up to date with the uploaded files and write the months that change.

    Rejected lines are kept with their reasons beside the accepted rows of each kind of file.
    """
    facts, prices, regions, lines = read_tables(spark, data_dir, "sales_facts", "price_history", "sales_regions", "upload_lines")
    root = output_dir or new_table_dir(spark, "profit_restatement")
    reported = save_mart(sales_profit_mart(facts, prices, regions), f"{root}/reported_mart")
    new_facts = write_parsed(lines, REVENUE_FILES, f"{root}/revenue_files")
    new_prices = write_parsed(lines, PRICE_FILES, f"{root}/price_files")
    all_prices = prices.select(*PRICE_COLUMNS).unionByName(new_prices.select(*PRICE_COLUMNS))
    restated = save_mart(updated_mart(reported, new_facts, all_prices, regions), f"{root}/restated_mart")
    return write_table(restated_months(reported, restated), f"{root}/restated_months")
