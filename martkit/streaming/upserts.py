"""Maintain the loaded order models continuously from streams of daily extracts.

Every row of an extract day arrives after all rows of earlier days, in
batches of any size.  Each micro-batch is applied with ``foreachBatch``:

* the per-day marks (greatest ``updated_on``) are updated with the batch;
* batch rows of day ``d`` are filtered against the final mark of ``d - 1``
  (complete, since day ``d`` rows have started to arrive);
* the filtered rows, reduced to one winner per key, are appended as the
  batch's changes and committed with the marks and the batch id; every few
  batches the base model and the pending changes are compacted into a new
  base version.

The streaming checkpoint records which files were read; the commit log records
which batch the model includes, so a batch replayed after a failure is
skipped instead of applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from martkit.operators.partitions import joined_partition_count
from martkit.operators.versions import changed_since, greatest_stamps
from martkit.plans.loads import (
    HEADER_COLUMNS,
    ITEM_COLUMNS,
    JOINED_COLUMNS,
    collapse_headers,
    collapse_items,
    collapse_joined,
)
from martkit.plans.merges import joined_day_changes, joined_model_schema, merge_days, model_schema
from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS
from martkit.sources.store import ModelStore, new_table_dir, open_folders, read_written
from martkit.streaming.sources import held, landing_path, read_stream

# Micro-batches between two compactions of the stored model.
COMPACT_EVERY = 8

MARKS_SCHEMA = StructType([StructField("snapshot_day", IntegerType(), True),
                           StructField("mark", StringType(), True)])


def _merge_marks(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    fresh = greatest_stamps(batch)
    both = fresh if previous is None else previous.unionByName(fresh)
    return both.groupBy("snapshot_day").agg(F.max("mark").alias("mark"))


def apply_batch(store: ModelStore, batch: DataFrame, batch_id: int,
                collapse: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY) -> None:
    """Apply one micro-batch of extract rows to the stored model (idempotent per batch id).

    The batch's changes are appended on their own; every ``compact_every``
    batches the base model and the pending changes are reduced into a new
    base version.
    """
    last = store.last_commit()
    if last is not None and last["batch_id"] is not None and batch_id <= last["batch_id"]:
        return
    previous_marks = store.read(last, "marks", MARKS_SCHEMA) if last else None
    marks = _merge_marks(previous_marks, batch)
    first_day = marks.select(F.min("snapshot_day")).scalar()
    prev = F.broadcast(marks.select((F.col("snapshot_day") + 1).alias("snapshot_day"),
                                    F.col("mark").alias("_prev_mark")))  # a row per extract day
    rows = batch.join(prev, "snapshot_day", "left")
    keep = (F.col("snapshot_day") == first_day) | changed_since(F.col("updated_on"), F.col("_prev_mark"))
    changes = rows.where(keep).drop("_prev_mark")
    base_batch = -1 if last is None or last["base_batch"] is None else last["base_batch"]
    if last is None or batch_id - base_batch >= compact_every:
        current = store.model(collapse, last)
        merged = changes if current is None else current.unionByName(changes)
        store.commit(collapse(merged), None, batch_id, previous=last, extras={"marks": marks})
    else:
        store.append_changes(collapse(changes), batch_id, previous=last, extras={"marks": marks})


def _run_upsert(spark: SparkSession, source: DataFrame, store: ModelStore, collapse, checkpoint: str,
                columns: list[str], compact_every: int) -> DataFrame:
    def handle(df: DataFrame, batch_id: int) -> None:
        with held(df) as batch:
            apply_batch(store, batch, batch_id, collapse, compact_every)

    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    model = store.model(collapse)
    if model is None:
        return spark.createDataFrame([], store.schema).select(*columns)
    return model.select(*columns)


def header_upsert(spark: SparkSession, source_path: str, state_dir: str,
                  max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the header stream over everything that has landed; return the stored model."""
    source = read_stream(spark, source_path, HEADER_SNAPSHOTS, max_files_per_trigger)
    store = ModelStore(spark, f"{state_dir}/model", model_schema(HEADER_SNAPSHOTS, HEADER_COLUMNS))
    return _run_upsert(spark, source, store, collapse_headers, f"{state_dir}/checkpoint", HEADER_COLUMNS,
                       compact_every)


def item_upsert(spark: SparkSession, source_path: str, state_dir: str,
                max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the item stream over everything that has landed; return the stored model."""
    source = read_stream(spark, source_path, ITEM_SNAPSHOTS, max_files_per_trigger)
    store = ModelStore(spark, f"{state_dir}/model", model_schema(ITEM_SNAPSHOTS, ITEM_COLUMNS))
    return _run_upsert(spark, source, store, collapse_items, f"{state_dir}/checkpoint", ITEM_COLUMNS,
                       compact_every)


# --- joined model from two streams ------------------------------------------------


DAYS_SCHEMA = StructType([StructField("snapshot_day", IntegerType(), True)])


def _stage(batch: DataFrame, batch_id: int, staging: str) -> None:
    """Write one batch of one side under its batch id, by extract day, plus the days it holds.

    A replay of the same batch overwrites its own folders.  The day list is a
    tiny table, so finding complete days never rescans the staged rows.
    """
    with open_folders(batch.sparkSession):
        batch.write.mode("overwrite").partitionBy("snapshot_day").parquet(f"{staging}/rows/batch={batch_id}")
    batch.select("snapshot_day").distinct().write.mode("overwrite").parquet(f"{staging}/days/batch={batch_id}")


def _staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return read_written(spark, path, schema)
    except AnalysisException:
        return None


def _days(spark: SparkSession, staging: str) -> set[int]:
    days = _staged(spark, f"{staging}/days", DAYS_SCHEMA)
    if days is None:
        return set()
    return {r[0] for r in days.distinct().collect() if r[0] is not None}


def merge_complete_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Join and merge every staged day that is complete on both sides; return the model so far.

    A day is complete on a side once a later day has arrived on it.  Only such
    days are committed, so rows that arrive after a stop in the middle of a day
    still count.  The days that are open are joined anew for each returned model
    and leave no trace in the store.  Merging goes through the same per-day
    commit log as the batch merge job, so it resumes after a stop; staged rows
    are partitioned by day, so each merge reads its day only.
    """
    seen_h, seen_i = _days(spark, f"{state_dir}/headers"), _days(spark, f"{state_dir}/items")
    empty = [spark.createDataFrame([], s) for s in (HEADER_SNAPSHOTS, ITEM_SNAPSHOTS)]
    store = ModelStore(spark, f"{state_dir}/model", joined_model_schema(*empty))
    if not seen_h or not seen_i:
        return spark.createDataFrame([], store.schema)
    headers = _staged(spark, f"{state_dir}/headers/rows", HEADER_SNAPSHOTS)
    items = _staged(spark, f"{state_dir}/items/rows", ITEM_SNAPSHOTS)
    days = sorted(seen_h | seen_i)
    complete = [d for d in days if d < min(max(seen_h), max(seen_i))]
    parts = joined_partition_count(headers, items)
    changes = lambda d: joined_day_changes(headers, items, d, days[0], parts)
    merge_days(store, complete, changes, collapse_joined)
    stored = store.model(lambda rows: rows)
    merged = [] if stored is None else [stored.repartition(parts, "order_no")]
    still_open = [changes(d) for d in days if d not in complete]
    return collapse_joined(reduce(DataFrame.unionByName, [*merged, *still_open]))


def joined_upsert(spark: SparkSession, header_path: str, item_path: str, state_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run both extract streams, staging rows and merging days complete on both sides."""
    def handler(side: str):
        def run(df: DataFrame, batch_id: int) -> None:
            with held(df) as batch:
                _stage(batch, batch_id, f"{state_dir}/{side}")
            merge_complete_days(spark, state_dir)
        return run

    for side, path, schema in (("headers", header_path, HEADER_SNAPSHOTS), ("items", item_path, ITEM_SNAPSHOTS)):
        query = (
            read_stream(spark, path, schema, max_files_per_trigger)
            .writeStream.foreachBatch(handler(side))
            .option("checkpointLocation", f"{state_dir}/checkpoint-{side}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return merge_complete_days(spark, state_dir).select(*JOINED_COLUMNS)


# --- jobs over a folder of tables -------------------------------------------------


def run_streaming_header_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return header_upsert(spark, landing_path(data_dir, "header_snapshots"),
                         state_dir or new_table_dir(spark, "header_stream"))


def run_streaming_item_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return item_upsert(spark, landing_path(data_dir, "item_snapshots"),
                       state_dir or new_table_dir(spark, "item_stream"))


def run_streaming_joined_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return joined_upsert(spark, landing_path(data_dir, "header_snapshots"),
                         landing_path(data_dir, "item_snapshots"),
                         state_dir or new_table_dir(spark, "joined_stream"))
