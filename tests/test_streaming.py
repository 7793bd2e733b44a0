"""Streaming jobs equal their batch counterparts across batches, stops and restarts."""

import os

from pyspark.sql import functions as F

from martkit.plans import loads
from martkit.sources.tables import read_table
from martkit.sources.uploads import REVENUE_FILES, accepted_rows
from martkit.streaming import reports, upserts
from tests.conftest import rows


def land(df, folder, chunks, order_col="snapshot_day"):
    """Write ``df`` as numbered files, earlier days first, ``chunks`` files per day."""
    days = sorted(r[0] for r in df.select(order_col).distinct().collect())
    n = 0
    for d in days:
        part = df.where(F.col(order_col) == d).repartition(chunks)
        for i in range(chunks):
            piece = part.where(F.spark_partition_id() == i)
            piece.coalesce(1).write.parquet(os.path.join(folder, f"f{n:04d}"))
            n += 1
    return n


def test_header_stream_with_restart(spark, data_root, scratch_dir):
    headers = read_table(spark, os.path.join(data_root, "sf0.001"), "header_snapshots")
    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    first = headers.where("snapshot_day <= 2")
    land(first, os.path.join(landing, "a"), 2)
    upserts.header_upsert(spark, os.path.join(landing, "*", "*"), state, max_files_per_trigger=1)
    land(headers.where("snapshot_day > 2"), os.path.join(landing, "b"), 2)
    got = upserts.header_upsert(spark, os.path.join(landing, "*", "*"), state, max_files_per_trigger=3)
    assert rows(got) == rows(loads.header_incremental_load(headers))


def test_joined_stream_equals_batch(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    headers, items = read_table(spark, d, "header_snapshots"), read_table(spark, d, "item_snapshots")
    land(headers, os.path.join(scratch_dir, "h"), 2)
    land(items, os.path.join(scratch_dir, "i"), 3)
    got = upserts.joined_upsert(spark, os.path.join(scratch_dir, "h", "*"), os.path.join(scratch_dir, "i", "*"),
                                os.path.join(scratch_dir, "state"), max_files_per_trigger=2)
    assert rows(got) == rows(loads.joined_incremental_load(headers, items))


def test_joined_stream_stopped_in_the_middle_of_days(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    headers, items = read_table(spark, d, "header_snapshots"), read_table(spark, d, "item_snapshots")
    paths = [os.path.join(scratch_dir, side, "*", "*") for side in ("h", "i")]
    state, half = os.path.join(scratch_dir, "state"), F.pmod(F.hash("order_no"), F.lit(2)) == 0
    early = [headers.where((F.col("snapshot_day") < 2) | (F.col("snapshot_day") == 2) & half), items.where("snapshot_day < 1")]
    late = [headers.where((F.col("snapshot_day") > 2) | (F.col("snapshot_day") == 2) & ~half),
            items.where((F.col("snapshot_day") < 3) | (F.col("snapshot_day") == 3) & half)]
    rest = items.where((F.col("snapshot_day") > 3) | (F.col("snapshot_day") == 3) & ~half)
    for side, part in zip("hi", early):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, side, "a", "f0"))
    got = upserts.joined_upsert(spark, *paths, state)
    assert got.columns == loads.JOINED_COLUMNS and got.count() == 0
    for side, part in zip("hi", late):
        land(part, os.path.join(scratch_dir, side, "b"), 1)
    upserts.joined_upsert(spark, *paths, state, max_files_per_trigger=1)
    land(rest, os.path.join(scratch_dir, "i", "c"), 1)
    got = upserts.joined_upsert(spark, *paths, state)
    assert rows(got) == rows(loads.joined_incremental_load(headers, items))


def test_region_month_stream_and_ingest(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "sf0.001")
    facts = read_table(spark, d, "sales_facts").withColumn("_chunk", (F.rand(7) * 4).cast("int"))
    land(facts, os.path.join(scratch_dir, "facts"), 1, order_col="_chunk")
    state = os.path.join(scratch_dir, "totals")
    got = reports.region_month_revenue_stream(spark, os.path.join(scratch_dir, "facts", "*"), state,
                                             max_files_per_trigger=1)
    want = reports.region_month_totals(facts.drop("_chunk"))
    assert rows(got) == rows(want)
    lines = read_table(spark, d, "upload_lines").withColumn("_chunk", (F.rand(3) * 3).cast("int"))
    land(lines, os.path.join(scratch_dir, "lines"), 1, order_col="_chunk")
    out = os.path.join(scratch_dir, "ingest")
    got = reports.revenue_ingest_stream(spark, os.path.join(scratch_dir, "lines", "*"), out, 1)
    again = reports.revenue_ingest_stream(spark, os.path.join(scratch_dir, "lines", "*"), out, 1)
    want = rows(accepted_rows(lines.drop("_chunk"), REVENUE_FILES))
    assert rows(got) == want and rows(again) == want


def test_item_stream_with_compaction_and_restart(spark, data_root, scratch_dir):
    items = read_table(spark, os.path.join(data_root, "sf0.001"), "item_snapshots")
    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    land(items.where("snapshot_day <= 2"), os.path.join(landing, "a"), 2)
    upserts.item_upsert(spark, os.path.join(landing, "*", "*"), state, max_files_per_trigger=1, compact_every=2)
    land(items.where("snapshot_day > 2"), os.path.join(landing, "b"), 3)
    got = upserts.item_upsert(spark, os.path.join(landing, "*", "*"), state, max_files_per_trigger=1,
                              compact_every=2)
    assert rows(got) == rows(loads.item_incremental_load(items))
