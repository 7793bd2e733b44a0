"""The command line runs a named job over a table folder and writes its result."""

import os

import pytest

from martkit.__main__ import find_job, job_names, main
from martkit.plans import loads, merges
from martkit.sources.tables import read_table
from tests.conftest import rows


def test_job_lookup():
    names = job_names()
    assert "region_year_profit" in names and "streaming_header_upsert" in names and len(names) >= 70
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_main_writes_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["snapshot_row_count", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).collect()[0].row_count > 0


def test_merge_goes_on_from_its_state_folder(spark, data_root, scratch_dir):
    data, state = os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "state")
    headers = read_table(spark, data, "header_snapshots")
    merges.header_model_daily_merge(spark, headers, state, stop_after=2)
    before = spark.read.parquet(f"{state}/_commits").count()
    main(["header_model_daily_merge", data, f"{scratch_dir}/out", "--state-dir", state])
    days = headers.select("snapshot_day").distinct().count()
    assert before == 2 and spark.read.parquet(f"{state}/_commits").count() == days
    assert rows(spark.read.parquet(f"{scratch_dir}/out")) == rows(loads.header_incremental_load(headers))


def test_state_folder_needs_a_job_that_keeps_state(scratch_dir):
    with pytest.raises(SystemExit):
        main(["snapshot_row_count", scratch_dir, f"{scratch_dir}/out", "--state-dir", scratch_dir])


def test_daily_csv_files_become_snapshots(spark, scratch_dir):
    # Made-up extracts of two days.
    for day, ship in ((1, 3), (12, 4)):
        with open(f"{scratch_dir}/hd{day}_orders.csv", "w") as f:
            f.write(f"head\n5,2024-01-01,1,\\N,{ship},c,u\n")
    main(["load_header_files", scratch_dir, f"{scratch_dir}/header_snapshots.parquet"])
    got = rows(read_table(spark, scratch_dir, "header_snapshots"))
    assert got == [(1, 5, "2024-01-01", 1, None, 3, "c", "u"), (12, 5, "2024-01-01", 1, None, 4, "c", "u")]
