"""The nightly run's log and models don't depend on where it stops, and replaced versions go."""

import os
from pathlib import Path

import pytest

from martkit.plans import loads, nightly
from martkit.plans.nightly import daily_models, order_models_nightly_run, stored_model
from martkit.sources.store import ModelStore, buckets_used, write_buckets
from martkit.sources.tables import read_tables
from tests.conftest import rows
from tests.test_plans import plan_text


def test_stops_change_neither_log_nor_models(spark, data_root, scratch_dir):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    whole = order_models_nightly_run(spark, headers, items, f"{scratch_dir}/whole")
    parts = f"{scratch_dir}/parts"
    order_models_nightly_run(spark, headers, items, parts, stop_after=1)
    # A version without its commit row, as a stop in the middle of a day would leave it.
    items.limit(3).write.parquet(f"{parts}/item/v-unfinished/model")
    order_models_nightly_run(spark, headers, items, parts, stop_after=2)
    again = order_models_nightly_run(spark, headers, items, parts)
    assert rows(again) == rows(whole)
    assert rows(order_models_nightly_run(spark, headers, items, parts)) == rows(whole)
    wanted = {"header": loads.header_incremental_load(headers), "item": loads.item_incremental_load(items),
              "joined": loads.joined_incremental_load(headers, items)}
    for model in daily_models(headers, items):
        assert rows(stored_model(spark, model, f"{parts}/{model.name}")) == rows(wanted[model.name])


def test_only_versions_of_the_same_run_are_removed(spark, data_root, scratch_dir):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    versions = lambda: {p.name for p in Path(scratch_dir, "header").glob("v-*")}
    order_models_nightly_run(spark, headers, items, scratch_dir, stop_after=2)
    earlier = versions()
    order_models_nightly_run(spark, headers, items, scratch_dir)
    current = ModelStore(spark, f"{scratch_dir}/header", headers.schema).last_commit()["model_path"]
    assert len(earlier) == 1 and versions() == earlier | {Path(current).name}


def test_no_extracts_give_an_empty_log(spark, data_root, scratch_dir):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    assert order_models_nightly_run(spark, headers.limit(0), items.limit(0), scratch_dir).collect() == []


@pytest.mark.parametrize("most_changed", [0, 100])
def test_whole_versions_at_any_time_give_the_same_log_and_models(spark, data_root, tmp_path, monkeypatch, most_changed):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    monkeypatch.setattr(nightly, "MOST_CHANGED", most_changed)
    state = tmp_path / "it's here"
    log = rows(order_models_nightly_run(spark, headers, items, str(state)))
    wanted = {"header": loads.header_incremental_load(headers), "item": loads.item_incremental_load(items),
              "joined": loads.joined_incremental_load(headers, items)}
    for model in daily_models(headers, items):
        want = rows(wanted[model.name])
        assert rows(stored_model(spark, model, f"{state}/{model.name}")) == want
        assert [r for r in log if r[0] == model.name][-1][-1] == len(want)
        # A whole version and at most one table of later changes are left of this run.
        assert len(list((state / model.name).glob("v-*"))) == 1 >= len(list((state / model.name).glob("changes-*")))


def test_only_a_days_changes_are_shuffled(spark, data_root, scratch_dir, monkeypatch):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    shuffles = []

    def recorded(df, path, key, buckets):
        with buckets_used(spark):
            shuffles.append(plan_text(df).count("Exchange hashpartitioning"))
        return write_buckets(df, path, key, buckets)

    monkeypatch.setattr(nightly, "write_buckets", recorded)
    order_models_nightly_run(spark, headers, items, scratch_dir, stop_after=2)
    # One for headers, one for items and one for each side of the join, with and without a stored model.
    assert shuffles == [1, 1, 1, 1, 2, 2]
