"""Estimates for ranges of dates stay close to exact counts."""

import os

from martkit.plans.orders import customer_sketches, customers_between_dates
from martkit.sources.tables import read_table


def test_every_range_is_close(spark, data_root):
    headers = read_table(spark, os.path.join(data_root, "odd"), "header_snapshots")
    by_date = {}
    for r in headers.where("created_on is not null").select("created_on", "customer_id").distinct().collect():
        by_date.setdefault(r.created_on, set()).update({r.customer_id} - {None})
    found = {tuple(r[:2]): r[2] for r in customers_between_dates(customer_sketches(headers)).collect()}
    dates = sorted(by_date)
    for i, first in enumerate(dates):
        seen = set()
        for last in dates[i:]:
            seen |= by_date[last]
            assert abs(found.pop((first, last)) - len(seen)) <= 0.05 * len(seen)
    assert not found


def test_dates_without_customers_count_none(spark):
    headers = spark.createDataFrame([("a", None), ("b", 1), ("b", 1), (None, 2)], "created_on string, customer_id long")
    assert {tuple(r) for r in customers_between_dates(customer_sketches(headers)).collect()} == {("a", "a", 0.0), ("a", "b", 1.0), ("b", "b", 1.0)}
