"""Orders in time, late, missing and open, whatever the batches, stops and repeats of the streams."""

import os

import pytest

from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS
from martkit.streaming.arrivals import REPORTS, watch_order_items
from tests.conftest import rows

# Order and the days on which its header and its items come.
ORDERS = {1: ([1, 2, 3], [1, 2]), 2: ([1], [2]), 3: ([1, 2], [3, 4]), 4: ([2, 3, 4], []), 5: ([3, 4], [1, 4]), 6: ([4], []), 7: ([], [2]), 8: ([1], [4]), 9: ([3], [])}
WANT = [(1, 1, 1, "complete"), (2, 1, 2, "complete"), (3, 1, 3, "late"), (4, 2, None, "missing"), (5, 3, 1, "complete"), (6, 4, None, "open"),
        (8, 1, 4, "late"), (9, 3, None, "missing")]


def land(spark, folder, side, schema, days):
    """One file a day, with every row twice."""
    for day in days:
        found = [(day, order) + (None,) * (len(schema) - 2) for order, both in ORDERS.items() if day in both[side]]
        spark.createDataFrame(found * 2, schema).coalesce(1).write.parquet(os.path.join(folder, "hi"[side], f"day-{day}"))


def watch(spark, folder, files=None):
    return watch_order_items(spark, os.path.join(folder, "h", "*"), os.path.join(folder, "i", "*"), os.path.join(folder, "state"), files)


@pytest.mark.parametrize("runs, files", [
    ([((1, 2, 3, 4), (1, 2, 3, 4))], None), ([((1,), (1, 2, 3)), ((2, 3), ()), ((4,), (4,))], None), ([((1, 2, 3, 4), (1,)), ((), (2, 3, 4))], 1)])
def test_runs_and_batches_change_nothing(spark, scratch_dir, runs, files):
    for header_days, item_days in runs:
        land(spark, scratch_dir, 0, HEADER_SNAPSHOTS, header_days)
        land(spark, scratch_dir, 1, ITEM_SNAPSHOTS, item_days)
        watch(spark, scratch_dir, files)
    assert rows(watch(spark, scratch_dir, files)) == WANT


def test_missing_is_reported_when_the_wait_ends_and_corrected_later(spark, scratch_dir):
    land(spark, scratch_dir, 0, HEADER_SNAPSHOTS, range(1, 5))
    land(spark, scratch_dir, 1, ITEM_SNAPSHOTS, range(1, 5))
    watch(spark, scratch_dir, 1)
    reports = spark.read.schema(REPORTS).parquet(os.path.join(scratch_dir, "state", "reports"))
    log = lambda order: [(r.batch, r.status) for r in reports.where(f"order_no = {order}").orderBy("batch").collect()]
    assert log(1) == [(0, "complete")]
    # The second day is over with the third day's batch, the fourth comes one batch later.
    assert log(8) == [(0, "open"), (2, "missing"), (3, "late")]
    assert log(4) == [(1, "open"), (3, "missing")]
    assert log(6) == [(3, "open")]


def test_streams_without_rows(spark, scratch_dir):
    for side, schema in enumerate((HEADER_SNAPSHOTS, ITEM_SNAPSHOTS)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch_dir, "hi"[side], "day-0"))
    assert rows(watch(spark, scratch_dir)) == []
