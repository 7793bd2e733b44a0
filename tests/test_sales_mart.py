"""The sales mart counts facts once, and the effects explain each region's change."""

import os
from decimal import Decimal

import duckdb
import pytest

from martkit.plans.sales_mart import profit_change_drivers, run_profit_change_drivers, sales_profit_mart
from martkit.plans.sql import expected_sql
from martkit.sources.schemas import PRICE_HISTORY, SALES_FACTS, SALES_REGIONS
from martkit.sources.tables import read_tables
from tests.conftest import rows

D = Decimal


def mart_of(spark, facts, prices):
    return sales_profit_mart(
        spark.createDataFrame([(r, p, y, m, D(v) if v else None, D(q) if q else None) for r, p, y, m, v, q in facts], SALES_FACTS),
        spark.createDataFrame([(p, None, D(u) if u else None, f, t) for p, u, f, t in prices], PRICE_HISTORY),
        spark.createDataFrame([(1, "North ")], SALES_REGIONS))


def test_latest_period_then_highest_price(spark):
    prices = [(5, "2", "2020.01", "2020.12"), (5, "3", "2020.02", "2020.02"), (5, "4", "2020.02", "2020.03"), (5, None, "2020.03", "2020.03"),
              (5, "9", "2020-04", "2020.04")]
    facts = [(1, 5, 2020, 1, "0.5", "10"), (1, 5, 2020, 1, "0.5", None), (1, 5, 2020, 2, None, "1"), (7, 5, 2020, 3, "1", "1"), (1, None, 2020, 3, "1", "1"),
             (None, 5, None, 3, "1", "1")]
    got = [(r.region_name, r.product_code, r.year, r.month, r.revenue_m, r.unit_price, r.cost, r.net_revenue) for r in mart_of(spark, facts, prices * 3).collect()]
    assert sorted(got, key=str) == sorted([
        ("North ", 5, 2020, 1, D(1), D(2), D(20), D(999980)), ("North ", 5, 2020, 2, None, D(4), D(4), None), (None, 5, 2020, 3, D(1), D(4), D(4), D(999996)),
        ("North ", None, 2020, 3, D(1), None, None, None), (None, 5, None, 3, D(1), None, None, None)], key=str)


def test_mart_adds_up_to_the_facts(spark, data_root):
    facts, prices, regions = read_tables(spark, os.path.join(data_root, "odd"), "sales_facts", "price_history", "sales_regions")
    total = ["sum(revenue_m)", "sum(quantity)"]
    assert sales_profit_mart(facts, prices, regions).selectExpr(*total).first() == facts.selectExpr(*total).first()


def test_effects_of_one_product_and_of_the_assortment(spark):
    prices = [(5, "2", "2020.01", "2020.12"), (5, "3", "2021.01", "2021.12"), (6, "1", "2020.01", "2021.12")]
    facts = [(1, 5, 2020, 1, "0.0001", "10"), (1, 5, 2021, 1, "0.00024", "20"), (1, 6, 2021, 2, "0.00005", "5"), (2, 5, 2020, 1, "1", "1")]
    # 10 sold at 10 and costing 2, then 20 at 12 costing 3; a new product brings 50 - 5.
    assert [tuple(r) for r in profit_change_drivers(mart_of(spark, facts, prices)).collect()] == [(1, 2021, D(145), 80.0, 40.0, -20.0, 45.0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drivers_equal_the_expected_sql(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    con = duckdb.connect()
    for table in ("sales_facts", "price_history"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data}/{table}.parquet')")
    got = rows(run_profit_change_drivers(spark, data))
    want = sorted(con.execute(expected_sql("profit_change_drivers")).fetchall(), key=lambda t: tuple((v is not None, v) for v in t))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for g, w in zip(got, want):
        assert g[3:] == pytest.approx(w[3:], rel=1e-9, abs=1e-3)
        assert sum(g[3:]) == pytest.approx(float(g[2]), abs=1e-3)
