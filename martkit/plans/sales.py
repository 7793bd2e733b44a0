"""Sales reporting against effective-dated unit prices.

Facts are monthly revenue (in millions) and quantity per sales region and
product.  A fact's cost is quantity times the unit price of every price
version whose closed period holds the fact's month; a fact matching several
versions counts once per match, and one matching none keeps its revenue with
no cost.  Each report aggregates to its grain first and only then looks up
region names or runs windows, so windows only ever see small monthly tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions import rescale, round_half_up, safe_div
from martkit.operators.joins import bounded_broadcast, effective_dated_join
from martkit.operators.windows import running_total, top_per_group, trailing_average, trailing_ratio
from martkit.sources.store import save_table
from martkit.sources.tables import read_table

REVENUE_SCALE = Decimal(1_000_000)


def _revenue_base(revenue_m: Column, scale: Decimal = REVENUE_SCALE) -> Column:
    """Revenue in base units from revenue in millions."""
    return revenue_m * F.lit(scale)


def _cost_term() -> Column:
    return F.col("quantity") * F.col("unit_price")


def priced_facts(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Facts with the unit price of every valid price version (see module doc)."""
    return effective_dated_join(facts, prices, "left")


def _region_names(regions: DataFrame) -> DataFrame:
    return bounded_broadcast(regions.select("region_code", "region_name"))


def region_year_profit(facts: DataFrame, prices: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue (millions, 2 places), cost and net revenue (2 places) per region and year.

    Unknown regions stay with a NULL name; cost and net are NULL when nothing
    in the group is priced.
    """
    agg = priced_facts(facts, prices).groupBy("region_code", "year").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost")
    )
    report = agg.select(
        "region_code",
        "year",
        round_half_up("rev", 2).cast("decimal(38,2)").alias("revenue_m"),
        F.col("cost").cast("decimal(38,2)").alias("cost"),
        round_half_up(_revenue_base(F.col("rev")) - F.col("cost"), 2)
        .cast("decimal(38,2)")
        .alias("net_revenue"),
    )
    return report.join(_region_names(regions), "region_code", "left").select(
        "region_code", "region_name", "year", "revenue_m", "cost", "net_revenue"
    )


def ytd_profit(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Company year-to-date revenue, cost and net after each month with facts.

    Monthly amounts are rounded to whole units before accumulating; net is
    accumulated on its own, so a month without cost adds revenue but no net.
    """
    monthly = priced_facts(facts, prices).groupBy("year", "month").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost")
    )
    monthly = monthly.select(
        "year",
        "month",
        round_half_up(_revenue_base(F.col("rev")), 0).alias("r"),
        round_half_up("cost", 0).alias("c"),
        round_half_up(_revenue_base(F.col("rev")) - F.col("cost"), 0).alias("n"),
    )
    return monthly.select(
        "year",
        "month",
        *[running_total(c, ["year"], ["month"]).cast("decimal(38,0)").alias(name)
          for c, name in (("r", "ytd_revenue"), ("c", "ytd_cost"), ("n", "ytd_net_revenue"))],
    )


def product_share(facts: DataFrame, regions: DataFrame, year: int = 2020) -> DataFrame:
    """Each product's fraction of its known region's gross revenue in one year.

    The NULL product forms one row with a NULL share, but its revenue still
    counts in the region total.  Region totals are a grouped sum joined back,
    so no region's products are ever gathered in one task.
    """
    names = _region_names(regions)
    known = facts.where(F.col("year") == F.lit(year)).join(names, "region_code", "inner")
    per_product = known.groupBy("region_code", "region_name", "product_code").agg(
        F.sum("revenue_m").alias("num")
    )
    totals = per_product.groupBy("region_code").agg(F.sum("num").alias("den"))
    share = round_half_up(safe_div(rescale("num", 28, 6), rescale("den", 28, 6)), 4)
    return per_product.join(totals, "region_code").select(
        "region_code",
        "region_name",
        "product_code",
        F.lit(year).cast("int").alias("year"),
        F.when(F.col("product_code").isNotNull(), share.try_cast("decimal(10,4)"))
        .alias("revenue_share"),
    )


def top_product(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """The highest-revenue product of each known region, all years pooled.

    NULL revenue ranks lowest; ties go to the lowest product code with the NULL
    code last.  The pick is a grouped max over a struct, which combines before
    the shuffle, so a region holding a large share of facts is not a hot task.
    """
    names = _region_names(regions)
    per_product = (
        facts.join(names.select("region_code"), "region_code", "left_semi")
        .groupBy("region_code", "product_code")
        .agg(F.sum("revenue_m").alias("rev"))
    )
    rank = F.struct(
        F.col("rev"),
        F.col("product_code").isNotNull(),
        (-F.col("product_code").cast("bigint")),
        F.col("product_code"),
    )
    best = per_product.groupBy("region_code").agg(F.max(rank).alias("best"))
    return best.join(names, "region_code").select(
        "region_code",
        "region_name",
        F.col("best.product_code").alias("top_product_code"),
        round_half_up("best.rev", 2).cast("decimal(38,2)").alias("product_revenue_m"),
    )


def monthly_net(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Net revenue per region and month, rounded to whole units (NULL if unpriced)."""
    agg = priced_facts(facts, prices).groupBy("region_code", "year", "month").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost")
    )
    return agg.select(
        "region_code", "year", "month",
        round_half_up(_revenue_base(F.col("rev")) - F.col("cost"), 0).alias("net"),
    )


def trailing_net_average(facts: DataFrame, prices: DataFrame, periods: int = 3,
                         per_region: bool = True) -> DataFrame:
    """Mean net revenue of the previous ``periods`` monthly rows (rows, not months).

    With ``per_region=False`` all region-months form one sequence ordered by
    region (NULL first), year and month, so a region's first months average the
    previous region's last ones.  That sequence has one row per region and
    month, small at any fact volume, which is why a single window partition is
    acceptable there.
    """
    net = monthly_net(facts, prices)
    if per_region:
        avg = trailing_average("net", ["region_code"], ["year", "month"], periods)
    else:
        avg = trailing_average("net", [], [F.col("region_code").asc_nulls_first(), "year", "month"], periods)
    return net.select(
        "region_code", "year", "month",
        round_half_up(avg, 0).cast("decimal(38,0)").alias("trailing_avg_net"),
    )


def _selling_price_columns(grouped: DataFrame, partition: list[str], periods: int) -> DataFrame:
    """Average selling price per row and over the previous ``periods`` rows."""
    order = [*partition, "year", "month"]
    v = rescale("v", 28, 2)
    qty = rescale("qty", 20, 0)
    trailing = trailing_ratio("v", "qty", partition, ["year", "month"], periods)
    return grouped.select(
        *order,
        F.col("qty").cast("decimal(38,0)").alias("quantity"),
        round_half_up("v", 0).cast("decimal(38,0)").alias("revenue"),
        round_half_up(round_half_up(safe_div(v, qty), 2), 0).cast("decimal(38,0)").alias("avg_price"),
        round_half_up(trailing, 0).cast("decimal(38,0)").alias("trailing_avg_price"),
    )


def selling_price_trend(facts: DataFrame, prices: DataFrame, periods: int = 6) -> DataFrame:
    """Monthly quantity, revenue and average selling price beside the previous ``periods`` rows'.

    The price join still repeats facts that match several versions, so
    quantity and revenue count once per match.  The window runs over one row
    per month.
    """
    grouped = priced_facts(facts, prices).groupBy("year", "month").agg(
        F.sum("quantity").alias("qty"),
        round_half_up(F.sum(_revenue_base(F.col("revenue_m"))), 2).alias("v"),
    )
    return _selling_price_columns(grouped, [], periods)


def product_selling_price_trend(facts: DataFrame, periods: int = 6) -> DataFrame:
    """Per product and month: average selling price beside its previous ``periods`` rows'."""
    grouped = facts.groupBy("product_code", "year", "month").agg(
        F.sum("quantity").alias("qty"),
        round_half_up(F.sum(_revenue_base(F.col("revenue_m"))), 2).alias("v"),
    )
    return _selling_price_columns(grouped, ["product_code"], periods).drop("revenue")


# --- jobs over a folder of tables -------------------------------------------------


def _sales_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "sales_facts"),
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sales_regions"),
    )


def run_region_year_profit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Region-year profit report over the tables in ``data_dir``, written as a table."""
    facts, prices, regions = _sales_inputs(spark, data_dir)
    return save_table(region_year_profit(facts, prices, regions), spark, "region_year_profit", output_dir)


def run_ytd_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return ytd_profit(facts, prices)


def run_product_share(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    facts, _, regions = _sales_inputs(spark, data_dir)
    return product_share(facts, regions, year)


def run_top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _, regions = _sales_inputs(spark, data_dir)
    return top_product(facts, regions)


def run_trailing_net_average(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return trailing_net_average(facts, prices, per_region=True)


def run_trailing_net_average_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return trailing_net_average(facts, prices, per_region=False)


def run_selling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return selling_price_trend(facts, prices)


def run_product_selling_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_selling_price_trend(read_table(spark, data_dir, "sales_facts"))


# --- further reports ----------------------------------------------------------------


def _profit_columns(rev: str = "rev", cost: str = "cost") -> list[Column]:
    return [
        F.col(rev).cast("decimal(38,6)").alias("revenue_m"),
        F.col(cost).cast("decimal(38,2)").alias("cost"),
        (_revenue_base(F.col(rev)) - F.col(cost)).cast("decimal(38,2)").alias("net_revenue"),
    ]


def region_month_profit(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Unrounded revenue, cost and net per region and month, with unpriced fact rows."""
    agg = priced_facts(facts, prices).groupBy("region_code", "year", "month").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost"),
        F.count_if(~F.col("_matched")).alias("unpriced_rows"))
    return agg.select("region_code", "year", "month", *_profit_columns(),
                      F.col("unpriced_rows").cast("bigint"))


def product_year_profit(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Quantity, revenue, cost and net per product and year (unrounded)."""
    agg = priced_facts(facts, prices).groupBy("product_code", "year").agg(
        F.sum("quantity").alias("qty"), F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost"))
    return agg.select("product_code", "year", F.col("qty").cast("decimal(38,0)").alias("quantity"),
                      *_profit_columns())


def region_yoy_revenue(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Each region's yearly revenue beside the previous calendar year's, and the growth."""
    yearly = facts.groupBy("region_code", "year").agg(F.sum("revenue_m").alias("rev"))
    prev = yearly.select(F.col("region_code").alias("_r"), (F.col("year") + 1).alias("_y"),
                         F.col("rev").alias("prev"))
    joined = yearly.join(prev, F.col("region_code").eqNullSafe(F.col("_r")) & (F.col("year") == F.col("_y")),
                         "left")
    growth = round_half_up(
        safe_div(rescale(F.col("rev") - F.col("prev"), 29, 6), rescale("prev", 28, 6)) * 100, 2)
    out = joined.select(
        "region_code", "year", F.col("rev").cast("decimal(38,6)").alias("revenue_m"),
        F.col("prev").cast("decimal(38,6)").alias("prev_revenue_m"),
        growth.cast("decimal(38,2)").alias("growth_pct"))
    return out.join(_region_names(regions), "region_code", "left").select(
        "region_code", "region_name", "year", "revenue_m", "prev_revenue_m", "growth_pct")


def top_products_per_region_year(facts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue in each region and year.

    A ``row_number() <= k`` filter, which Spark runs as a group limit on both
    sides of the shuffle, so at most ``k`` rows per region-year are exchanged
    from each partition.
    """
    per_product = facts.groupBy("region_code", "year", "product_code").agg(F.sum("revenue_m").alias("rev"))
    ranked = top_per_group(per_product, ["region_code", "year"],
                           [F.col("rev").desc_nulls_last(), F.col("product_code").asc_nulls_last()], k)
    return ranked.select("region_code", "year", F.col("rank").cast("int"), "product_code",
                         F.col("rev").cast("decimal(38,6)").alias("revenue_m"))


def profit_rollup(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Revenue, cost and net at region-year, year and grand-total level.

    Facts are reduced to region-years first; the grouping sets then run over
    that small table, so the raw facts are aggregated once.
    """
    base = priced_facts(facts, prices).groupBy("region_code", "year").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost"))
    rolled = base.groupingSets([["region_code", "year"], ["year"], []], "region_code", "year").agg(
        F.sum("rev").alias("rev"), F.sum("cost").alias("cost"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "region_year").when(F.col("_gid") == 2, "year").otherwise("total")
    return rolled.select(level.alias("level"), "region_code", "year", *_profit_columns())


# Seed rows of the sales region dimension: (region_code, region_name).
SEED_REGIONS = [(1001, "Central"), (2001, "Midwest")]


def append_region_rows(regions: DataFrame, rows: list[tuple] = SEED_REGIONS) -> DataFrame:
    """The region table followed by literal rows, appended by position as a bag."""
    seed = regions.sparkSession.createDataFrame(rows, regions.schema)
    return regions.unionByName(seed)


def run_region_month_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return region_month_profit(facts, prices)


def run_product_year_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return product_year_profit(facts, prices)


def run_region_yoy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, _, regions = _sales_inputs(spark, data_dir)
    return region_yoy_revenue(facts, regions)


def run_top_products_per_region_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return top_products_per_region_year(read_table(spark, data_dir, "sales_facts"), k)


def run_profit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return profit_rollup(facts, prices)


def run_append_region_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return append_region_rows(read_table(spark, data_dir, "sales_regions"))


def region_margin_trend(facts: DataFrame, prices: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly net margin per region beside the margin of its previous ``periods`` monthly rows.

    margin = net revenue / revenue (both in base units), over priced months
    only (net is NULL when nothing is priced); the trailing margin divides
    the summed net by the summed revenue of the previous rows, so large
    months weigh more.  Both are rounded to 4 places, NULL on a zero revenue.
    """
    agg = priced_facts(facts, prices).groupBy("region_code", "year", "month").agg(
        F.sum("revenue_m").alias("rev"), F.sum(_cost_term()).alias("cost"))
    base = agg.select(
        "region_code", "year", "month",
        (_revenue_base(F.col("rev")) - F.col("cost")).cast("decimal(38,2)").alias("net"),
        F.when(F.col("cost").isNotNull(), _revenue_base(F.col("rev"))).cast("decimal(38,2)").alias("priced_rev"),
    )
    margin = safe_div(rescale("net", 30, 2), rescale("priced_rev", 30, 2))
    trailing = trailing_ratio("net", "priced_rev", ["region_code"], ["year", "month"], periods,
                              num_type=(30, 2), den_type=(30, 2))
    return base.select(
        "region_code", "year", "month",
        F.col("net").alias("net_revenue"),
        round_half_up(margin, 4).cast("decimal(38,4)").alias("margin"),
        round_half_up(trailing, 4).cast("decimal(38,4)").alias("trailing_margin"),
    )


def run_region_margin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    facts, prices, _ = _sales_inputs(spark, data_dir)
    return region_margin_trend(facts, prices)
