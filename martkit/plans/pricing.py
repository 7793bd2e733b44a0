"""Audits of the effective-dated price table and how facts meet it.

Period texts are read as month keys (``period_key``); a row whose bounds do
not read never matches a fact, which these jobs make visible: unreadable or
inverted periods, overlapping versions that double-count facts, facts no
version covers, and months where several versions match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.functions import month_key, period_key, round_half_up, safe_div
from martkit.operators.joins import bounded_broadcast, price_versions
from martkit.sources.tables import read_table


def price_period_parse(prices: DataFrame) -> DataFrame:
    """Each price row's bounds as month keys, and whether the period is usable."""
    f, t = period_key("valid_from"), period_key("valid_to")
    parsed = prices.select("product_code", "valid_from", "valid_to", f.alias("from_key"), t.alias("to_key"))
    ok = (
        F.col("from_key").isNotNull() & F.col("to_key").isNotNull()
        & (F.col("from_key") % 100).between(1, 12) & (F.col("to_key") % 100).between(1, 12)
        & (F.col("from_key") <= F.col("to_key"))
    )
    return parsed.withColumn("period_ok", F.coalesce(ok, F.lit(False)))


def price_as_of(prices: DataFrame, period: str = "2024.12") -> DataFrame:
    """Price versions covering one month, per product: count, price range and name."""
    k = period_key(F.lit(period))
    rows = prices.select(
        "product_code", "product_name", "unit_price",
        period_key("valid_from").alias("from_key"), period_key("valid_to").alias("to_key"),
    ).where(F.col("product_code").isNotNull() & (F.col("from_key") <= k) & (k <= F.col("to_key")))
    agg = rows.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.max(F.struct("from_key", "unit_price", "product_name")).alias("_latest"),
    )
    return agg.select("product_code", F.col("_latest.product_name").alias("product_name"),
                      F.col("matched_rows").cast("bigint"), "min_price", "max_price")


def price_interval_overlaps(prices: DataFrame) -> DataFrame:
    """Products with overlapping price versions, counted without listing pairs.

    For proper periods (from <= to) the overlapping pairs are all pairs minus
    those where one period ends before the other starts, and that count comes
    from one sorted pass per product: each start sees how many ends lie
    strictly below it.  An inverted period overlaps no other inverted one, and
    only the (rare) inverted rows are matched against their product's proper
    rows by a range join.
    """
    usable = price_versions(prices).select(
        F.col("_price_product").alias("product_code"), F.col("_from_key").alias("f"), F.col("_to_key").alias("t"))
    proper = usable.where(F.col("f") <= F.col("t"))
    inverted = usable.where(F.col("f") > F.col("t"))
    events = proper.select("product_code", F.col("f").alias("k"), F.lit(0).alias("kind")).unionByName(
        proper.select("product_code", F.col("t").alias("k"), F.lit(1).alias("kind")))
    w = Window.partitionBy("product_code").orderBy("k", "kind").rowsBetween(Window.unboundedPreceding, 0)
    before = events.withColumn("_ends_below", F.sum("kind").over(w)).where(F.col("kind") == 0)
    proper_stats = before.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_ends_below").alias("apart"))
    proper_pairs = proper_stats.select(
        "product_code", (F.col("n") * (F.col("n") - 1) / 2 - F.col("apart")).cast("bigint").alias("pairs"))
    a, b = inverted.alias("a"), proper.alias("b")
    cross = a.join(b, (F.col("a.product_code") == F.col("b.product_code"))
                   & (F.col("b.f") <= F.col("a.t")) & (F.col("a.f") <= F.col("b.t")))
    inverted_pairs = cross.groupBy(F.col("a.product_code").alias("product_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"))
    pairs = proper_pairs.unionByName(inverted_pairs).groupBy("product_code").agg(
        F.sum("pairs").alias("overlapping_pairs"))
    counts = usable.groupBy("product_code").agg(F.count(F.lit(1)).alias("priced_rows"))
    return counts.join(pairs, "product_code").where(F.col("overlapping_pairs") > 0).select(
        "product_code", F.col("priced_rows").cast("bigint"), F.col("overlapping_pairs").cast("bigint"))


def _covering_join(facts: DataFrame, prices: DataFrame, how: str) -> DataFrame:
    versions = bounded_broadcast(price_versions(prices).drop("unit_price"))
    cond = (F.col("product_code") == F.col("_price_product")) & month_key().between(
        F.col("_from_key"), F.col("_to_key"))
    return facts.join(versions, cond, how)


def unpriced_facts(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Fact rows no price version covers, with the reason."""
    unpriced = _covering_join(facts, prices, "left_anti")
    known = bounded_broadcast(
        prices.where(F.col("product_code").isNotNull()).select(
            F.col("product_code").alias("_known_product")).distinct())
    flagged = unpriced.join(known, F.col("product_code") == F.col("_known_product"), "left")
    reason = (F.when(F.col("product_code").isNull(), "no_product")
              .when(F.col("_known_product").isNull(), "unknown_product").otherwise("no_period"))
    return flagged.select(*facts.columns, reason.alias("reason"))


def fact_price_fanout(facts: DataFrame, prices: DataFrame) -> DataFrame:
    """Product-months matched by several price versions, and the fact rows that adds."""
    months = facts.where(F.col("product_code").isNotNull()).groupBy("product_code", "year", "month").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    matched = _covering_join(months, prices, "inner").groupBy("product_code", "year", "month").agg(
        F.count(F.lit(1)).alias("matched_price_rows"), F.first("fact_rows").alias("fact_rows"))
    return matched.where(F.col("matched_price_rows") >= 2).select(
        "product_code", "year", "month", F.col("matched_price_rows").cast("bigint"),
        F.col("fact_rows").cast("bigint"),
        (F.col("fact_rows") * (F.col("matched_price_rows") - 1)).cast("bigint").alias("extra_rows"))


def price_change_log(prices: DataFrame) -> DataFrame:
    """Successive price versions of each product with the previous price and change."""
    rows = prices.select(
        "product_code", "unit_price", "product_name",
        period_key("valid_from").alias("from_key"), period_key("valid_to").alias("to_key"),
    ).where(F.col("product_code").isNotNull() & F.col("from_key").isNotNull())
    w = Window.partitionBy("product_code").orderBy(
        "from_key", F.col("to_key").asc_nulls_last(), F.col("unit_price").asc_nulls_last(),
        F.col("product_name").asc_nulls_last())
    seq = rows.select("product_code", F.row_number().over(w).cast("int").alias("seq"), "from_key", "to_key",
                      "unit_price", F.lag("unit_price").over(w).alias("previous_price"))
    pct = round_half_up(
        safe_div(F.col("unit_price") - F.col("previous_price"), F.col("previous_price")) * 100, 2)
    return seq.withColumn("change_pct", pct.cast("decimal(20,2)"))


def fact_grain_repeats(facts: DataFrame) -> DataFrame:
    """Region-product-months carried by several fact rows, exact repeats told apart."""
    keys = ["region_code", "product_code", "year", "month"]
    agg = facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*facts.columns)).alias("distinct_rows"),
        F.sum("revenue_m").alias("revenue_m"),
    ).where(F.col("rows") > 1)
    return agg.select(*keys, F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
                      F.col("revenue_m").cast("decimal(38,6)"))


def _prices(spark, d):
    return read_table(spark, d, "price_history")


def _facts(spark, d):
    return read_table(spark, d, "sales_facts")


def run_price_period_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_period_parse(_prices(spark, data_dir))


def run_price_as_of(spark: SparkSession, data_dir: str, period: str = "2024.12") -> DataFrame:
    return price_as_of(_prices(spark, data_dir), period)


def run_price_interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_interval_overlaps(_prices(spark, data_dir))


def run_unpriced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpriced_facts(_facts(spark, data_dir), _prices(spark, data_dir))


def run_fact_price_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_price_fanout(_facts(spark, data_dir), _prices(spark, data_dir))


def run_price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_change_log(_prices(spark, data_dir))


def run_fact_grain_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_grain_repeats(_facts(spark, data_dir))


def _next_month(key):
    """The month key after ``key`` (202112 -> 202201)."""
    return F.when(key % 100 >= 12, (F.floor(key / 100) + 1) * 100 + 1).otherwise(key + 1)


def _previous_month(key):
    """The month key before ``key`` (202201 -> 202112)."""
    return F.when(key % 100 <= 1, (F.floor(key / 100) - 1) * 100 + 12).otherwise(key - 1)


def price_coverage_gaps(prices: DataFrame) -> DataFrame:
    """Month ranges between a product's price versions that no version covers.

    Every version that the price join can match to some month counts, with the
    months it matches: ``2021`` to ``2022`` covers 2021.01 to 2021.12.  Versions
    are sorted by start; a gap opens when a version starts after the month
    following the latest end seen so far, so overlapping versions never
    produce a gap.  Facts in a gap carry revenue but no cost.
    """
    month = lambda key: F.col(key) % 100
    first = F.when(month("_from_key") == 0, F.col("_from_key") + 1).when(
        month("_from_key") > 12, _next_month(F.col("_from_key"))).otherwise(F.col("_from_key"))
    last = F.when(month("_to_key") == 0, _previous_month(F.col("_to_key"))).otherwise(
        F.col("_to_key") - F.greatest(month("_to_key") - 12, F.lit(0)))
    ok = price_versions(prices).select(F.col("_price_product").alias("product_code"), first.alias("from_key"),
                                       last.alias("to_key")).where("from_key <= to_key")
    w = Window.partitionBy("product_code").orderBy("from_key", "to_key")
    seen = ok.withColumn(
        "_covered_to", F.max("to_key").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    gaps = seen.where(F.col("_covered_to").isNotNull() & (F.col("from_key") > _next_month(F.col("_covered_to"))))
    return gaps.select(
        "product_code",
        _next_month(F.col("_covered_to")).cast("int").alias("gap_from"),
        _previous_month(F.col("from_key")).cast("int").alias("gap_to"),
    )


def run_price_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_coverage_gaps(_prices(spark, data_dir))
