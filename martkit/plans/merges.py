"""Keep stored header, item and joined models current, one extract day per run.

Each day appends its changed rows (the same change filter as the incremental
loads) to the stored model and commits them together with the merged day (see
``ModelStore``); now and then the model is written whole, so that a day's work
follows the day's changes and not the size of the model.  A stopped job
resumes after the last committed day; rerunning a merged day is a no-op.
Because the reduction is a max over a total order, merging day by day gives
exactly the result of the one-shot incremental load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from martkit.operators.versions import changed_since
from martkit.plans.loads import (
    HEADER_COLUMNS,
    ITEM_COLUMNS,
    JOINED_COLUMNS,
    collapse_headers,
    collapse_items,
    collapse_joined,
    join_by_order,
)
from martkit.sources.store import ModelStore, new_table_dir
from martkit.sources.tables import read_table

# Extract days between two whole versions of a stored model.
COMPACT_EVERY_DAYS = 8


def model_schema(snapshots_schema: StructType, columns: list[str]) -> StructType:
    """Stored model schema: ``snapshot_day`` of each winning row, then the model columns."""
    by_name = {f.name: f for f in snapshots_schema.fields}
    return StructType([StructField("snapshot_day", IntegerType(), True)] + [by_name[c] for c in columns])


def extract_days(*snapshots: DataFrame) -> list[int]:
    """The extract days present, ascending (one small value per extract)."""
    days = snapshots[0].select("snapshot_day")
    for s in snapshots[1:]:
        days = days.unionByName(s.select("snapshot_day"))
    return sorted(r[0] for r in days.distinct().collect() if r[0] is not None)


def previous_mark(snapshots: DataFrame, day: int):
    """Greatest stamp of extract ``day - 1`` as a scalar subquery (NULL if empty)."""
    return snapshots.where(F.col("snapshot_day") == day - 1).select(F.max("updated_on")).scalar()


def day_changes(snapshots: DataFrame, day: int, first_day: int) -> DataFrame:
    """Rows of one extract that pass the incremental change filter."""
    rows = snapshots.where(F.col("snapshot_day") == day)
    if day == first_day:
        return rows
    return rows.where(changed_since(F.col("updated_on"), F.lit(previous_mark(snapshots, day))))


def joined_day_changes(headers: DataFrame, items: DataFrame, day: int, first_day: int, parts: int | None = None) -> DataFrame:
    """Joined rows of one extract day that the joined load takes, partitioned by order number alone."""
    h = headers.where(F.col("snapshot_day") == day).select(
        "snapshot_day", "order_no", "order_date", "order_type", "customer_id", "shipping_type",
        F.col("created_on").alias("head_created"), F.col("updated_on").alias("head_updated"),
    )
    j = join_by_order(h, items.where(F.col("snapshot_day") == day), parts)
    if day != first_day:
        keep = changed_since(F.col("head_updated"), F.lit(previous_mark(headers, day))) | changed_since(
            F.col("updated_on"), F.lit(previous_mark(items, day))
        )
        j = j.where(keep)
    return j.select("snapshot_day", *JOINED_COLUMNS)


def merge_days(store: ModelStore, days: list[int], changes_for: Callable[[int], DataFrame],
               collapse: Callable[[DataFrame], DataFrame], stop_after: int | None = None,
               compact_every: int = COMPACT_EVERY_DAYS) -> dict | None:
    """Merge each not-yet-committed day into the store, committing after every day.

    The first day, and each that comes ``compact_every`` days after the last whole
    version, writes a whole version; the others append their changes.
    ``stop_after`` ends the run after that many days (a planned stop); the next
    run resumes from the commit log.
    """
    last = store.last_commit()
    merged_now = 0
    for day in days:
        if last is not None and last["day"] is not None and day <= last["day"]:
            continue
        if stop_after is not None and merged_now >= stop_after:
            break
        changes = changes_for(day)
        if last is None or last["base_batch"] is None or day - last["base_batch"] >= compact_every:
            current = store.model(collapse, last)
            rows = changes if current is None else current.unionByName(changes)
            last = store.commit(collapse(rows), day, batch_id=day, previous=last)
        else:
            last = store.append_changes(collapse(changes), day, previous=last, day=day)
        merged_now += 1
    return last


def _run(spark: SparkSession, store: ModelStore, days, changes_for, collapse, columns,
         stop_after: int | None) -> DataFrame:
    merge_days(store, days, changes_for, collapse, stop_after)
    model = store.model(collapse)
    if model is None:
        schema = store.schema
        return spark.createDataFrame([], schema).select(*columns)
    return model.select(*columns)


def header_model_daily_merge(spark: SparkSession, headers: DataFrame, store_dir: str,
                             stop_after: int | None = None) -> DataFrame:
    """Merge header extracts day by day into the model stored at ``store_dir``."""
    days = extract_days(headers)
    store = ModelStore(spark, store_dir, model_schema(headers.schema, HEADER_COLUMNS))
    first = days[0] if days else None
    return _run(spark, store, days, lambda d: day_changes(headers, d, first),
                collapse_headers, HEADER_COLUMNS, stop_after)


def item_model_daily_merge(spark: SparkSession, items: DataFrame, store_dir: str,
                           stop_after: int | None = None) -> DataFrame:
    """Merge item extracts day by day into the model stored at ``store_dir``."""
    days = extract_days(items)
    store = ModelStore(spark, store_dir, model_schema(items.schema, ITEM_COLUMNS))
    first = days[0] if days else None
    return _run(spark, store, days, lambda d: day_changes(items, d, first),
                collapse_items, ITEM_COLUMNS, stop_after)


def joined_model_schema(headers: DataFrame, items: DataFrame) -> StructType:
    h = {f.name: f for f in headers.schema.fields}
    i = {f.name: f for f in items.schema.fields}
    fields = [StructField("snapshot_day", IntegerType(), True)]
    for c in JOINED_COLUMNS:
        if c == "head_created":
            fields.append(StructField(c, h["created_on"].dataType, True))
        elif c == "head_updated":
            fields.append(StructField(c, h["updated_on"].dataType, True))
        elif c in i:
            fields.append(i[c])
        else:
            fields.append(h[c])
    return StructType(fields)


def joined_model_daily_merge(spark: SparkSession, headers: DataFrame, items: DataFrame,
                             store_dir: str, stop_after: int | None = None) -> DataFrame:
    """Merge joined header-item rows day by day into the model stored at ``store_dir``."""
    days = extract_days(headers, items)
    store = ModelStore(spark, store_dir, joined_model_schema(headers, items))
    first = days[0] if days else None
    return _run(spark, store, days, lambda d: joined_day_changes(headers, items, d, first),
                collapse_joined, JOINED_COLUMNS, stop_after)


# --- jobs over a folder of tables -------------------------------------------------


def run_header_model_daily_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    headers = read_table(spark, data_dir, "header_snapshots")
    return header_model_daily_merge(spark, headers, store_dir or new_table_dir(spark, "header_model_store"))


def run_item_model_daily_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    items = read_table(spark, data_dir, "item_snapshots")
    return item_model_daily_merge(spark, items, store_dir or new_table_dir(spark, "item_model_store"))


def run_joined_model_daily_merge(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    headers = read_table(spark, data_dir, "header_snapshots")
    items = read_table(spark, data_dir, "item_snapshots")
    return joined_model_daily_merge(spark, headers, items,
                                    store_dir or new_table_dir(spark, "joined_model_store"))
