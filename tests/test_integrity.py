"""Each constraint check finds one planted violation and nothing else."""

import pytest

from martkit.plans import integrity
from martkit.sources.schemas import TABLES
from tests.conftest import rows


@pytest.fixture()
def tables(spark):
    data = {
        "sales_regions": [(1, "North"), (1, "Dup"), (None, "x" * 46)],
        "price_history": [(1, "Bolt", None, "2020.01", "2020.12 ")],
        "geo_continents": [(1, "Aria")],
        "geo_countries": [(1, "Calm", 1), (2, "Dune", 9), (3, "Edge", None)],
        "geo_regions": [(1, "East", 1)],
        "geo_cities": [(1, "Glen", 1, 1), (2, "Holm", 4, 1), (2, "Holm", 4, 1)],
        "header_snapshots": [(1, 5, "d", 1, 1, 1, "c", "u"), (1, 5, "d", 1, 1, 1, "c", "u"),
                             (2, None, "d", 1, 1, 1, "c", "u")],
        "item_snapshots": [(1, 5, None, 1, 1, 1, "c", "2021-03-01T"), (1, 5, 1, 1, 1, 1, "c", "u")],
    }
    return {t: spark.createDataFrame(r, TABLES[t]) for t, r in data.items()}


def test_null_counts(tables):
    got = {(r.table_name, r.column_name): r.null_rows
           for r in integrity.required_null_violations(tables).collect()}
    assert len(got) == 11
    assert {k: v for k, v in got.items() if v} == {
        ("sales_regions", "region_code"): 1, ("header_snapshots", "order_no"): 1,
        ("item_snapshots", "item_no"): 1}


def test_key_violations(tables):
    assert rows(integrity.primary_key_violations(tables)) == [
        ("geo_cities", "2|4|1", 2), ("header_snapshots", "1|5", 2), ("sales_regions", "1", 2)]


def test_foreign_keys(tables):
    assert rows(integrity.all_foreign_key_violations(tables)) == [
        ("geo_cities", "region_code", 4, 2), ("geo_countries", "continent_code", 9, 1)]


def test_widths(tables):
    got = {(r.table_name, r.column_name): (r.over_rows, r.max_length)
           for r in integrity.text_width_violations(tables).collect()}
    assert len(got) == 13
    assert got[("sales_regions", "region_name")] == (1, 46)
    assert got[("price_history", "valid_to")] == (1, 8)
    assert got[("item_snapshots", "updated_on")] == (1, 11)


def test_summary(tables):
    got = {(r.table_name, r.check): r.violating_rows for r in integrity.integrity_summary(tables).collect()}
    assert got[("sales_regions", "not_null")] == 1 and got[("sales_regions", "primary_key")] == 2
    assert got[("geo_cities", "foreign_key")] == 2 and got[("geo_countries", "foreign_key")] == 1
    assert got[("price_history", "width")] == 1 and ("price_history", "not_null") not in got
    assert got[("item_snapshots", "width")] == 1 and ("item_snapshots", "primary_key") not in got
    assert len(got) == 7 + 6 + 2 + 8
