"""Reports over a few made-up rows with NULL keys, repeats and ties, against rows worked out by hand."""

import os
from decimal import Decimal as D

import pytest

from martkit.plans import audits, loads, pricing, sales, uploads
from martkit.sources.schemas import (
    HEADER_SNAPSHOTS,
    ITEM_SNAPSHOTS,
    PRICE_HISTORY,
    SALES_FACTS,
    SALES_REGIONS,
    UPLOAD_LINES,
)
from tests.conftest import rows


def same(df, expected):
    assert rows(df) == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame([
        (1, 10, 2020, 1, D(2), D(5)), (1, 10, 2020, 1, D(2), D(5)),  # repeated
        (1, 11, 2020, 1, D(4), D(1)),  # no price; ties with product 10
        (1, None, 2021, 2, D(1), D(2)),
        (None, 10, 2020, 1, D(3), D(1)),
    ], SALES_FACTS)


@pytest.fixture(scope="module")
def prices(spark):
    return spark.createDataFrame([
        (10, "a", D(100), "2020.01", "2020.12"), (10, "a", D(150), "2021.03", None),
        (10, "a", D(1), "soon", "2020.12"), (None, "b", D(1), "2020.01", "2020.12"),
    ], PRICE_HISTORY)


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([(1, "North"), (1001, "Central")], SALES_REGIONS)


@pytest.fixture(scope="module")
def headers(spark):
    return spark.createDataFrame([
        (1, 1, "d", 1, 7, 1, "2024-01-01", "2024-01-02"), (1, 1, "d", 1, 7, 1, "2024-01-01", "2024-01-02"),
        (1, 2, "d", 1, None, 1, "2024-01-01", None),
        (2, 1, "d", 1, 7, 2, "2024-01-01", "2024-01-03"),
        (2, 3, "d", 1, 7, 1, "2024-01-02", "2024-01-02"),  # new, but stamped like the day before
    ], HEADER_SNAPSHOTS)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([
        (1, 1, 1, 5, 2, 10, "c", "2024-01-02"),
        (2, 1, 1, 5, 3, 10, "c", "2024-01-03"), (2, 1, 1, 5, 3, 10, "c", "2024-01-03"),
        (2, 1, 2, None, None, 10, "c", None),
        (2, 9, 1, 5, 1, 1, "c", "2024-01-02"),
    ], ITEM_SNAPSHOTS)


def test_region_month_profit(facts, prices):
    same(sales.region_month_profit(facts, prices), [
        (1, 2020, 1, D(8), D(1000), D(7999000), 1), (1, 2021, 2, D(1), None, None, 1),
        (None, 2020, 1, D(3), D(100), D(2999900), 0)])


def test_product_year_profit(facts, prices):
    same(sales.product_year_profit(facts, prices), [
        (10, 2020, D(11), D(7), D(1100), D(6998900)), (11, 2020, D(1), D(4), None, None),
        (None, 2021, D(2), D(1), None, None)])


def test_region_yoy_revenue(facts, regions):
    same(sales.region_yoy_revenue(facts, regions), [
        (1, "North", 2020, D(8), None, None), (1, "North", 2021, D(1), D(8), D("-87.50")),
        (None, None, 2020, D(3), None, None)])


def test_top_products_prefer_the_lower_code(facts):
    same(sales.top_products_per_region_year(facts, 1), [
        (1, 2020, 1, 10, D(4)), (1, 2021, 1, None, D(1)), (None, 2020, 1, 10, D(3))])


def test_profit_rollup(facts, prices):
    same(sales.profit_rollup(facts, prices), [
        ("region_year", 1, 2020, D(8), D(1000), D(7999000)), ("region_year", 1, 2021, D(1), None, None),
        ("region_year", None, 2020, D(3), D(100), D(2999900)),
        ("year", None, 2020, D(11), D(1100), D(10998900)), ("year", None, 2021, D(1), None, None),
        ("total", None, None, D(12), D(1100), D(11998900))])


def test_append_region_rows_keeps_repeats(regions):
    same(sales.append_region_rows(regions), [(1, "North"), (1001, "Central"), (1001, "Central"), (2001, "Midwest")])


def test_product_selling_price_trend(spark):
    facts = spark.createDataFrame([
        (1, 10, 2020, 1, D(6), D(3)), (2, 10, 2020, 2, D(1), D(1)), (1, None, 2020, 2, D(1), D(0))], SALES_FACTS)
    same(sales.product_selling_price_trend(facts), [
        (10, 2020, 1, D(3), D(2000000), None), (10, 2020, 2, D(1), D(1000000), D(2000000)),
        (None, 2020, 2, D(0), None, None)])


def test_price_change_log(prices):
    same(pricing.price_change_log(prices), [
        (10, 1, 202001, 202012, D(100), None, None), (10, 2, 202103, None, D(150), D(100), D(50))])


def test_fact_grain_repeats(facts):
    same(pricing.fact_grain_repeats(facts), [(1, 10, 2020, 1, 2, 1, 1, D(4))])


def test_daily_deltas_keep_repeats(headers, items):
    got = [(r.snapshot_day, r.order_no) for r in loads.header_daily_delta(headers).collect()]
    assert sorted(got) == [(1, 1), (1, 1), (1, 2), (2, 1)]
    got = [(r.snapshot_day, r.order_no, r.item_no) for r in loads.item_daily_delta(items).collect()]
    assert sorted(got) == [(1, 1, 1), (2, 1, 1), (2, 1, 1)]


def test_snapshot_high_water_marks(headers, items):
    same(audits.snapshot_high_water_marks(headers, items), [
        ("header_snapshots", 1, "2024-01-02", 3, 1), ("header_snapshots", 2, "2024-01-03", 2, 0),
        ("item_snapshots", 1, "2024-01-02", 1, 0), ("item_snapshots", 2, "2024-01-03", 4, 1)])


def test_late_stamps_tell_new_keys(headers, items):
    same(audits.late_stamp_audit(headers, items), [
        ("header_snapshots", 2, "3", "new", "2024-01-02", "2024-01-02"),
        ("item_snapshots", 2, "1|2", "new", None, "2024-01-02"),
        ("item_snapshots", 2, "9|1", "new", "2024-01-02", "2024-01-02")])


def test_orders_and_items_without_each_other(headers, items):
    same(audits.orphan_items(headers, items), [(2, 9, 1, 1)])
    same(audits.orders_without_items(headers, items), [(1, 2, "2024-01-01"), (2, 3, "2024-01-02")])


def test_order_values(headers, items):
    same(audits.order_current_value(headers, items), [(1, 7, 2, 30), (3, 7, 0, 0)])
    same(audits.customer_order_summary(headers, items), [(7, 2, 30, 30)])
    same(audits.daily_order_intake(headers), [("2024-01-01", 2, 1, 1), ("2024-01-02", 1, 1, 0)])


# The files' lines below are made up, with a doubled carriage return and a far year among them.
FILES = {
    "revenues_a.csv": ["head\r", "1,10,2020,1,2.0,5\r", "1,10,2020,1,2.0,5\r\r", "1,10,99999999,1,1,1\r"],
    "productmaster_a.csv": ["head\r", "10,a,100,2020.01,2020.12\r"],
    "hd1_a.csv": ["head", "1,d,1,7,1,2024-01-01,2024-01-02", ",d,1,7,1,2024-01-01,2024-01-02"],
    "id1_a.csv": ["head", "1,1,5,2,10,c,2024-01-02", "2,1,5,2,10,c,2024-01-02"],
}


@pytest.fixture()
def uploaded(spark, regions, scratch_dir):
    lines = [(name, n, line) for name, content in FILES.items() for n, line in enumerate(content, 1)]
    spark.createDataFrame(lines, UPLOAD_LINES).write.parquet(f"{scratch_dir}/upload_lines.parquet")
    regions.write.parquet(f"{scratch_dir}/sales_regions.parquet")
    return scratch_dir


def test_sales_report_from_uploads(spark, uploaded):
    out = os.path.join(uploaded, "out")
    same(uploads.run_sales_report_from_uploads(spark, uploaded, out), [
        (1, "North", 2020, D(2), D(500), D(1999500)), (1, "North", 99999999, D(1), None, None)])
    bad = spark.read.parquet(f"{out}/sales_facts/accepted=false").select("line_no", "line", "reason")
    same(bad, [(3, "1,10,2020,1,2.0,5\r\r", "bad_value")])


def test_order_load_from_uploads(spark, uploaded):
    same(uploads.run_order_load_from_uploads(spark, uploaded), [
        (1, "d", 1, 7, 1, "2024-01-01", "2024-01-02", 1, 5, 2, 10, "c", "2024-01-02")])
