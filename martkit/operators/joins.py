"""Join helpers: size-checked broadcast and the effective-dated price join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import month_key, period_key

# Largest dimension (in rows and in bytes of its values) that is shipped to every
# executor.  Above either the join falls back to a shuffle join, with AQE splitting
# skewed partitions.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 128 << 20
# Counted for a value of any other type than text.
VALUE_BYTES = 16


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its rows and the bytes of its values.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large side is returned unchanged and
    joined by shuffle.  It runs what ``df`` computes, so pass stored tables or
    cheap selections of them; write an aggregate of a large table first.
    """
    texts = [name for name, kind in df.dtypes if kind in ("string", "binary")]
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(VALUE_BYTES * len(df.columns)))
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"),
                                      F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if size["rows"] <= max_rows and size["bytes"] <= max_bytes else df


def price_versions(prices: DataFrame) -> DataFrame:
    """Price rows that can match a month: product, parsed bounds, unit price.

    Rows whose product or a bound is NULL or unreadable can never match, so they
    are dropped before the join (that also keeps the broadcast side small).
    """
    return (
        prices.select(
            F.col("product_code").alias("_price_product"),
            period_key("valid_from").alias("_from_key"),
            period_key("valid_to").alias("_to_key"),
            F.col("unit_price"),
        )
        .where(
            F.col("_price_product").isNotNull()
            & F.col("_from_key").isNotNull()
            & F.col("_to_key").isNotNull()
        )
    )


def effective_dated_join(facts: DataFrame, prices: DataFrame, how: str = "left",
                         max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Attach every price version valid in each fact's month.

    Key equality on the product plus an inclusive interval test on the month
    key; a fact matching several versions appears once per match and one
    matching none keeps a NULL ``unit_price`` (``how='left'``).  The column
    ``_matched`` tells the two apart.  Plans as a hash join on the product with
    the interval as a residual condition, so facts never shuffle when the price
    table fits the broadcast bound.
    """
    versions = bounded_broadcast(price_versions(prices), max_broadcast_rows)
    fact_key = month_key(F.col("year"), F.col("month"))
    cond = (F.col("product_code") == F.col("_price_product")) & fact_key.between(
        F.col("_from_key"), F.col("_to_key")
    )
    joined = facts.join(versions, cond, how)
    return joined.withColumn("_matched", F.col("_price_product").isNotNull()).drop(
        "_price_product", "_from_key", "_to_key"
    )
