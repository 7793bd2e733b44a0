"""Damaged copies are told by order, and a second delivery repairs the model."""

import os

from pyspark.sql import functions as F

from martkit.plans.extract_checks import copy_differences, redelivered_extract_repair
from martkit.plans.loads import joined_incremental_load
from martkit.sources.schemas import ITEM_SNAPSHOTS
from martkit.sources.store import read_written
from martkit.sources.tables import read_tables
from tests.conftest import rows


def test_copy_differences(spark, scratch_dir):
    source = [(1, o, i, 5, None, 5, "a", None) for o in range(1, 3000, 7) for i in (1, 2)] + [(2, 8, 1, 5, 1, 1, "", None)] * 3
    moved = {(1, 8, 1, 5, None, 5, "a", None): (1, 8, 1, 5, 5, None, "a", None), (1, 2500, 1, 5, None, 5, "a", None): None}
    copy = [moved.get(r, r) for r in source if moved.get(r, r)][:-1] + [(3, 1, 1, 1, 1, 1, None, None)]
    frames = [spark.createDataFrame(r, ITEM_SNAPSHOTS) for r in (source, copy)]
    assert (1, 2500, 1, 5, None, 5, "a", None) in source
    assert rows(copy_differences(*frames, f"{scratch_dir}/a")) == [(1, 8, 2, 2, 1, 1), (1, 2500, 2, 1, 1, 0), (2, 8, 3, 2, 1, 0), (3, 1, 0, 1, 0, 1)]
    assert copy_differences(frames[0], frames[0].repartition(5), f"{scratch_dir}/b").collect() == []


def test_repair_reaches_the_model_of_complete_extracts(spark, data_root, scratch_dir):
    headers, items = read_tables(spark, os.path.join(data_root, "sf0.001"), "header_snapshots", "item_snapshots")
    late = F.col("snapshot_day") == 2
    incomplete = items.where(~(late & (F.col("order_no") % 2 != 0)))
    changes = redelivered_extract_repair(headers, incomplete, items.where(late), f"{scratch_dir}/a")
    before, after = joined_incremental_load(headers, incomplete), joined_incremental_load(headers, items)
    assert rows(read_written(spark, f"{scratch_dir}/a/model", after.schema)) == rows(after)
    kinds = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    assert after.count() == before.count() + kinds["added"] - kinds.get("removed", 0) and kinds["changed"] > 0
    assert redelivered_extract_repair(headers, items, items.where(late), f"{scratch_dir}/b").collect() == []
