"""Daily merges equal the one-shot loads, across stops, restarts and reruns."""

import os

from martkit.plans import loads, merges
from martkit.sources.tables import read_table
from tests.conftest import rows


def _inputs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return read_table(spark, d, "header_snapshots"), read_table(spark, d, "item_snapshots")


def test_header_merge_with_stops_equals_load(spark, data_root, scratch_dir):
    headers, _ = _inputs(spark, data_root)
    store = os.path.join(scratch_dir, "headers")
    merges.header_model_daily_merge(spark, headers, store, stop_after=1)
    merges.header_model_daily_merge(spark, headers, store, stop_after=2)
    got = merges.header_model_daily_merge(spark, headers, store)
    again = merges.header_model_daily_merge(spark, headers, store)
    want = rows(loads.header_incremental_load(headers))
    assert rows(got) == want and rows(again) == want


def test_item_merge_survives_uncommitted_version(spark, data_root, scratch_dir):
    _, items = _inputs(spark, data_root)
    store = os.path.join(scratch_dir, "items")
    merges.item_model_daily_merge(spark, items, store, stop_after=2)
    # A version folder written without its commit row, as a crash would leave it.
    items.limit(5).write.parquet(os.path.join(store, "v-crashed"))
    got = merges.item_model_daily_merge(spark, items, store)
    assert rows(got) == rows(loads.item_incremental_load(items))


def test_joined_merge_equals_load(spark, data_root, scratch_dir):
    headers, items = _inputs(spark, data_root)
    store = os.path.join(scratch_dir, "joined")
    merges.joined_model_daily_merge(spark, headers, items, store, stop_after=3)
    got = merges.joined_model_daily_merge(spark, headers, items, store)
    assert rows(got) == rows(loads.joined_incremental_load(headers, items))
