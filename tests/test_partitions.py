"""Extracts are cut into partitions by their rows, and laid out once."""

import re

from martkit.operators import partitions
from martkit.plans import audits, extract_checks, loads, nightly
from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS
from martkit.sources.store import write_table
from martkit.streaming import upserts
from tests.test_plans import plan_text

# Made-up extracts of 1,000 orders with a header and an item each.
HEADERS = [(1, n, "2024-01-01", 1, n, 1, "2024-01-01", "2024-01-02") for n in range(1000)]
ITEMS = [(1, n, 1, n, 1, 1, "2024-01-01", "2024-01-02") for n in range(1000)]


def layouts(df) -> list[tuple[str, int]]:
    """Key and number of partitions of every shuffle by a key."""
    return [(re.sub(r"#\d+L?", "", keys), int(n)) for keys, n in re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan_text(df))]


def test_items_of_a_key_are_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    assert layouts(audits.product_swaps(spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS))) == [("order_no, item_no", 100)]


def test_orders_are_laid_out_once_and_cut_by_rows(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    headers, items = spark.createDataFrame(HEADERS, HEADER_SNAPSHOTS), spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS)
    for job, shuffles in ((audits.orphan_items, 1), (audits.orders_without_items, 1), (audits.order_current_value, 2)):
        assert layouts(job(headers, items)) == [("order_no", 100)] * shuffles


def test_joined_rows_are_not_shuffled_again(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    headers, items = spark.createDataFrame(HEADERS, HEADER_SNAPSHOTS), spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS)
    by_order = [x for x in layouts(loads.joined_incremental_load(headers, items)) if "order_no" in x[0]]
    assert by_order == [("order_no", 100)] * 2


def test_streamed_model_is_laid_out_once(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    days = [(2, *row[1:]) for row in ITEMS[:5]]
    for name, rows, schema in (("h", HEADERS + [(2, *row[1:]) for row in HEADERS[:5]], HEADER_SNAPSHOTS), ("i", ITEMS + days, ITEM_SNAPSHOTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}")
    model = upserts.joined_upsert(spark, f"{scratch_dir}/h", f"{scratch_dir}/i", f"{scratch_dir}/state")
    assert {keys for keys, _ in layouts(model) if "order_no" in keys} == {"order_no"} and model.count() == 1000


def recorded_layouts(monkeypatch) -> list:
    """The layouts of every table that the extract checks write from here on."""
    shuffles = []
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    monkeypatch.setattr(extract_checks, "write_table", lambda df, path: shuffles.append(layouts(df)) or write_table(df, path))
    return shuffles


def test_compared_copies_are_shuffled_once(spark, monkeypatch, scratch_dir):
    items, shuffles = spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS), recorded_layouts(monkeypatch)
    extract_checks.copy_differences(items, items.where("order_no > 3"), scratch_dir)
    assert shuffles[-1] == [("order_no", 100)]


def test_compared_models_are_laid_out_by_order(spark, monkeypatch, scratch_dir):
    headers, items = spark.createDataFrame(HEADERS, HEADER_SNAPSHOTS), spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS)
    shuffles = recorded_layouts(monkeypatch)
    extract_checks.redelivered_extract_repair(headers, items.where("order_no > 3"), items, scratch_dir)
    assert {keys for keys, _ in shuffles[-1]} == {"order_no"}


def test_stored_and_new_rows_meet_without_another_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    headers, items = spark.createDataFrame(HEADERS, HEADER_SNAPSHOTS), spark.createDataFrame(ITEMS, ITEM_SNAPSHOTS)
    for model in nightly.daily_models(headers, items):
        stored = spark.createDataFrame([], model.schema)
        assert set(layouts(nightly.merged_version(model, stored, model.changes(1)))) == {("order_no", 100)}
