"""Incremental loads on three small extracts: changes on one side, late and NULL stamps, deletes."""

import pytest

from martkit.plans import loads
from tests.conftest import rows

D = {n: f"2021-03-0{n}" for n in range(1, 4)}


@pytest.fixture()
def extracts(spark):
    def header(days, order_no, ship, created, updated):
        return [(d, order_no, D[created], 1, 100, ship, D[created], D[updated] if updated else None) for d in days]

    h = (
        header([1], 1, 1, 1, 1) + header([2, 3], 1, 2, 1, 2) + header([1, 2, 3], 2, 1, 1, 1)
        + header([1], 3, 1, 1, 1) + header([2, 3], 4, 1, 1, 1) + header([3], 5, 1, 3, 3)
        + header([3], 6, 1, 3, None)
    )
    headers = spark.createDataFrame(
        h, "snapshot_day int, order_no bigint, order_date string, order_type int, customer_id bigint, "
           "shipping_type int, created_on string, updated_on string")

    def item(days, order_no, item_no, product, qty, created, updated):
        return [(d, order_no, item_no, product, qty, 10, D[created], D[updated]) for d in days]

    i = (
        item([1, 2, 3], 1, 1, 10, 5, 1, 1) + item([1, 2], 2, 1, 10, 1, 1, 1) + item([3], 2, 1, 10, 9, 1, 3)
        + item([1], 2, 2, 20, 2, 1, 1) + item([2, 3], 2, 2, 30, 2, 1, 2) + item([1], 3, 1, 10, 4, 1, 1)
    )
    items = spark.createDataFrame(
        i, "snapshot_day int, order_no bigint, item_no int, product_id int, quantity int, price int, "
           "created_on string, updated_on string")
    return headers, items


def test_header_load(extracts):
    headers, _ = extracts
    got = [(r.order_no, r.shipping_type, r.created_on, r.updated_on)
           for r in loads.header_incremental_load(headers).collect()]
    assert sorted(got) == [(1, 2, D[1], D[2]), (2, 1, D[1], D[1]), (3, 1, D[1], D[1]), (5, 1, D[3], D[3])]


def test_row_count(extracts):
    headers, _ = extracts
    assert loads.snapshot_row_count(headers).collect()[0].row_count == 5


def test_item_and_joined_loads(extracts):
    headers, items = extracts
    got = sorted((r.order_no, r.item_no, r.product_id, r.quantity, r.created_on, r.updated_on)
                 for r in loads.item_incremental_load(items).collect())
    want = [(1, 1, 10, 5, D[1], D[1]), (2, 1, 10, 9, D[1], D[3]), (2, 2, 20, 2, D[1], D[1]),
            (2, 2, 30, 2, D[1], D[2]), (3, 1, 10, 4, D[1], D[1])]
    assert got == want
    joined = loads.joined_incremental_load(headers, items)
    assert joined.columns == loads.JOINED_COLUMNS
    got = sorted((r.order_no, r.item_no, r.product_id, r.quantity, r.created_on, r.updated_on,
                  r.shipping_type, r.head_created, r.head_updated) for r in joined.collect())
    assert got == [w + e for w, e in zip(want, [(2, D[1], D[2]), (1, D[1], D[1]), (1, D[1], D[1]),
                                              (1, D[1], D[1]), (1, D[1], D[1])])]


def test_empty_day_loads_next_day_in_full(spark):
    rows_ = [(1, 1, None, 1, 1, 1, "a", "2021-03-05"), (3, 2, None, 1, 1, 1, "a", "2021-03-01")]
    headers = spark.createDataFrame(
        rows_, "snapshot_day int, order_no bigint, order_date string, order_type int, customer_id bigint, "
               "shipping_type int, created_on string, updated_on string")
    assert sorted(r.order_no for r in loads.header_incremental_load(headers).collect()) == [1, 2]


def test_replaying_last_extract_changes_nothing(extracts, spark):
    headers, items = extracts
    replay = headers.where("snapshot_day = 3").withColumn("snapshot_day", headers.snapshot_day + 1)
    assert rows(loads.header_incremental_load(headers.unionByName(replay))) == rows(
        loads.header_incremental_load(headers))


def test_joined_delta_triggers(extracts):
    headers, items = extracts
    got = sorted((r.snapshot_day, r.order_no, r.item_no, r.trigger)
                 for r in loads.joined_daily_delta(headers, items).collect())
    assert (2, 1, 1, "header") in got and (3, 2, 1, "item") in got and (1, 3, 1, "full") in got


def test_day_first_stamps_need_their_format(spark):
    # Made-up stamps written day first: 31/03 sorts after 01/04 as text but not as a date.
    rows_ = [(1, 1, None, 1, 1, 1, "c", "31/03/2021"), (2, 1, None, 1, 1, 2, "c", "01/04/2021"),
             (2, 2, None, 1, 1, 1, "c", "15/03/2021")]
    headers = spark.createDataFrame(
        rows_, "snapshot_day int, order_no bigint, order_date string, order_type int, customer_id bigint, "
               "shipping_type int, created_on string, updated_on string")
    as_text = {r.order_no: r.shipping_type for r in loads.header_incremental_load(headers).collect()}
    as_dates = {r.order_no: r.shipping_type
                for r in loads.header_incremental_load(headers, stamp_format="dd/MM/yyyy").collect()}
    assert as_text == {1: 1} and as_dates == {1: 2}
    by_order = loads.header_incremental_load(headers, keys=["order_no"])
    assert sorted(r.order_no for r in by_order.collect()) == [1]


def test_joined_load_reads_day_first_stamps(spark):
    # Made-up day-first stamps: the item change on day 2 is later only when read as a date.
    headers = spark.createDataFrame(
        [(1, 1, None, 1, 1, 1, "c", "31/03/2021"), (2, 1, None, 1, 1, 1, "c", "31/03/2021")],
        "snapshot_day int, order_no bigint, order_date string, order_type int, customer_id bigint, "
        "shipping_type int, created_on string, updated_on string")
    items = spark.createDataFrame(
        [(1, 1, 1, 5, 1, 1, "c", "31/03/2021"), (2, 1, 1, 5, 9, 1, "c", "01/04/2021")],
        "snapshot_day int, order_no bigint, item_no int, product_id int, quantity int, price int, "
        "created_on string, updated_on string")
    as_text = [r.quantity for r in loads.joined_incremental_load(headers, items).collect()]
    as_dates = [r.quantity for r in loads.joined_incremental_load(headers, items, stamp_format="dd/MM/yyyy").collect()]
    assert as_text == [1] and as_dates == [9]
