"""Sales reports on small hand-built tables covering bounds, gaps, ties and unknown regions."""

from decimal import Decimal as D

import pytest

from martkit.plans import sales
from tests.conftest import rows


@pytest.fixture()
def sales_inputs(spark):
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "region_code int, region_name string")
    prices = spark.createDataFrame(
        [
            (10, "Bolt", D("100"), "2020.01", "2020.09"),
            (10, "Bolt", D("120"), "2020.10", "2021.12"),
            (20, "Nut", D("50"), "2020.01", "2020.12"),
        ],
        "product_code int, product_name string, unit_price decimal(12,2), valid_from string, valid_to string",
    )
    facts = spark.createDataFrame(
        [
            (1, 10, 2020, 9, D(2), D(1000)),
            (1, 10, 2020, 10, D(3), D(1000)),
            (1, 20, 2020, 10, D(1), D(2000)),
            (1, 20, 2021, 1, D(6), D(3000)),
            (2, 10, 2020, 9, D(4), D(2000)),
            (2, 20, 2020, 12, D(4), D(1000)),
            (9, 10, 2021, 2, D(1), D(500)),
        ],
        "region_code int, product_code int, year int, month int, revenue_m decimal(18,6), quantity decimal(10,0)",
    )
    return facts, prices, regions


def test_region_year_profit(sales_inputs):
    facts, prices, regions = sales_inputs
    got = rows(sales.region_year_profit(facts, prices, regions))
    assert got == rows_of([
        (1, "North", 2020, D("6.00"), D("320000.00"), D("5680000.00")),
        (1, "North", 2021, D("6.00"), None, None),
        (2, "South", 2020, D("8.00"), D("250000.00"), D("7750000.00")),
        (9, None, 2021, D("1.00"), D("60000.00"), D("940000.00")),
    ])


def rows_of(values):
    return sorted(values, key=lambda t: tuple((v is not None, v) for v in t))


def test_ytd_profit(sales_inputs):
    facts, prices, _ = sales_inputs
    got = rows(sales.ytd_profit(facts, prices))
    assert got == [
        (2020, 9, D(6000000), D(300000), D(5700000)),
        (2020, 10, D(10000000), D(520000), D(9480000)),
        (2020, 12, D(14000000), D(570000), D(13430000)),
        (2021, 1, D(6000000), None, None),
        (2021, 2, D(7000000), D(60000), D(940000)),
    ]


def test_product_share(sales_inputs):
    facts, _, regions = sales_inputs
    got = rows(sales.product_share(facts, regions, 2020))
    assert got == [
        (1, "North", 10, 2020, D("0.8333")),
        (1, "North", 20, 2020, D("0.1667")),
        (2, "South", 10, 2020, D("0.5000")),
        (2, "South", 20, 2020, D("0.5000")),
    ]


def test_product_share_null_product_and_zero_total(spark):
    regions = spark.createDataFrame([(1, "North"), (2, "South")], "region_code int, region_name string")
    facts = spark.createDataFrame(
        [(1, None, 2020, 1, D(1), D(1)), (1, 5, 2020, 1, D(3), D(1)),
         (2, 5, 2020, 1, D(2), D(1)), (2, 6, 2020, 1, D(-2), D(1))],
        "region_code int, product_code int, year int, month int, revenue_m decimal(18,6), quantity decimal(10,0)",
    )
    got = rows(sales.product_share(facts, regions, 2020))
    assert got == [
        (1, "North", None, 2020, None),
        (1, "North", 5, 2020, D("0.7500")),
        (2, "South", 5, 2020, None),
        (2, "South", 6, 2020, None),
    ]


def test_top_product_tie_goes_to_lowest_code(sales_inputs, spark):
    facts, _, regions = sales_inputs
    got = rows(sales.top_product(facts, regions))
    assert got == [(1, "North", 20, D("7.00")), (2, "South", 10, D("4.00"))]


def test_trailing_net_average_both_modes(sales_inputs):
    facts, prices, _ = sales_inputs
    part = rows(sales.trailing_net_average(facts, prices, per_region=True))
    assert part == [
        (1, 2020, 9, None), (1, 2020, 10, D(1900000)), (1, 2021, 1, D(2840000)),
        (2, 2020, 9, None), (2, 2020, 12, D(3800000)), (9, 2021, 2, None),
    ]
    whole = rows(sales.trailing_net_average(facts, prices, per_region=False))
    assert whole == [
        (1, 2020, 9, None), (1, 2020, 10, D(1900000)), (1, 2021, 1, D(2840000)),
        (2, 2020, 9, D(2840000)), (2, 2020, 12, D(3790000)), (9, 2021, 2, D(3875000)),
    ]


def test_selling_price_trend(sales_inputs):
    facts, prices, _ = sales_inputs
    got = rows(sales.selling_price_trend(facts, prices))
    assert got == [
        (2020, 9, D(3000), D(6000000), D(2000), None),
        (2020, 10, D(3000), D(4000000), D(1333), D(2000)),
        (2020, 12, D(1000), D(4000000), D(4000), D(1667)),
        (2021, 1, D(3000), D(6000000), D(2000), D(2000)),
        (2021, 2, D(500), D(1000000), D(2000), D(2000)),
    ]


def test_average_price_rounds_twice(spark):
    facts = spark.createDataFrame(
        [(1, 1, 2020, 1, D("0.010496"), D(1000))],
        "region_code int, product_code int, year int, month int, revenue_m decimal(18,6), quantity decimal(10,0)",
    )
    prices = spark.createDataFrame(
        [], "product_code int, product_name string, unit_price decimal(12,2), valid_from string, valid_to string")
    (row,) = sales.selling_price_trend(facts, prices).collect()
    assert row.avg_price == D(11)


def test_overlapping_prices_count_a_fact_twice(spark):
    facts = spark.createDataFrame(
        [(1, 1, 2020, 5, D(1), D(10))],
        "region_code int, product_code int, year int, month int, revenue_m decimal(18,6), quantity decimal(10,0)",
    )
    prices = spark.createDataFrame(
        [(1, "a", D(2), "2020.01", "2020.06"), (1, "a", D(3), "2020.05", "2020.12"),
         (1, "a", D(9), "2020-01", "2020.12"), (1, "a", D(9), "2020.01", None)],
        "product_code int, product_name string, unit_price decimal(12,2), valid_from string, valid_to string",
    )
    regions = spark.createDataFrame([(1, "x")], "region_code int, region_name string")
    (row,) = sales.region_year_profit(facts, prices, regions).collect()
    assert (row.revenue_m, row.cost, row.net_revenue) == (D("2.00"), D("50.00"), D("1999950.00"))


def test_region_margin_trend(sales_inputs):
    facts, prices, _ = sales_inputs
    got = {(r.region_code, r.year, r.month): (r.margin, r.trailing_margin)
           for r in sales.region_margin_trend(facts, prices).collect()}
    # Region 1: 2020-09 net 1.9M of 2M, 2020-10 net 3.78M of 4M, 2021-01 unpriced.
    assert got[(1, 2020, 9)] == (D("0.9500"), None)
    assert got[(1, 2020, 10)] == (D("0.9450"), D("0.9500"))
    assert got[(1, 2021, 1)] == (None, D("0.9467"))
