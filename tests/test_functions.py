"""Scalar column functions on edge cases."""

from decimal import Decimal

from pyspark.sql import functions as F

from martkit.functions import append_path, key_text, month_key, period_key, round_half_up, safe_div, truncate_chars


def test_period_key_edge_cases(spark):
    texts = ["2021.03", "2021.1", "2021", "2021.", "2021.123", " 2021.01", "2021-03", "", None,
             "99999999.99", "0.5", "2021.3", "2021.03\n", "9" * 36, "2021\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(period_key("t").alias("k")).collect()]
    assert got == [202103, 202110, 202100, None, None, None, None, None, None, None, 50, 202130, None, None, None]


def test_rounding_division_and_keys(spark):
    df = spark.createDataFrame(
        [(Decimal("2.5"), Decimal("-2.5"), 10, 0, 2020, 3, "a", None, 5, None)],
        "p decimal(10,1), n decimal(10,1), num int, zero int, y int, m int, s string, ns string, k int, nk int")
    row = df.select(
        round_half_up("p").alias("p"), round_half_up("n").alias("n"), safe_div("num", "zero").alias("d"),
        month_key("y", "m").alias("mk"), append_path(F.col("s"), F.col("s"), " --> ").alias("ok"),
        append_path(F.col("s"), F.col("ns"), " --> ").alias("nul"), truncate_chars(F.lit("abcdef"), 3).alias("t"),
        key_text(["k", "nk"]).alias("kt"),
    ).collect()[0]
    assert (row.p, row.n, row.d, row.mk) == (Decimal(3), Decimal(-3), None, 202003)
    assert (row.ok, row.nul, row.t, row.kt) == ("a --> a", None, "abc", "5|NULL")
