"""Nightly run over the header, item and joined models, with a log of what each day changed.

A day's changes meet the stored model in one grouping by key, which gives the new rows and
tells which keys are new or changed.  The model is stored in buckets by order number, so that
only the day's changes are shuffled: a whole version, and beside it the rows changed since, which
each day replaces.  Once these are many, the whole is written anew.  Rows and the log up to their
day become current with one commit row, so a run stopped anywhere goes on after the
last recorded day, in any process.  Versions that the run itself replaces are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from martkit.operators.partitions import joined_partition_count, partition_count
from martkit.operators.versions import latest_per_key
from martkit.plans.loads import (
    HEADER_COLUMNS,
    HEADER_KEY,
    HEADER_ORDER,
    ITEM_COLUMNS,
    ITEM_KEY,
    ITEM_ORDER,
    JOINED_COLUMNS,
    JOINED_KEY,
    JOINED_ORDER,
)
from martkit.plans.merges import day_changes, extract_days, joined_day_changes, joined_model_schema, model_schema
from martkit.sources.store import ModelStore, new_table_dir, read_buckets, read_written, write_buckets, write_table
from martkit.sources.tables import read_tables

# A model is written whole again once the rows changed since the last whole version exceed this share of it.
MOST_CHANGED = 0.5
RUN_LOG = "model string, snapshot_day int, rows_taken long, inserted long, updated long, model_rows long"


@dataclass(frozen=True)
class DailyModel:
    """A stored model: its key, the order in which later rows win, and the changes of each day.

    ``changes`` gives a day's changes in as many partitions by order number as it is told, by
    default ``parts``.  Stored rows are laid out likewise, so that both meet without another shuffle.
    """

    name: str
    schema: StructType
    keys: list[str]
    order: list[str]
    columns: list[str]
    days: list[int]
    parts: int
    changes: Callable[..., DataFrame]


def daily_models(headers: DataFrame, items: DataFrame) -> list[DailyModel]:
    header_days, item_days = extract_days(headers), extract_days(items)
    days = sorted({*header_days, *item_days})
    joined_parts = joined_partition_count(headers, items)
    header_parts, item_parts = partition_count(headers), partition_count(items)
    return [
        DailyModel("header", model_schema(headers.schema, HEADER_COLUMNS), HEADER_KEY, HEADER_ORDER, HEADER_COLUMNS, header_days, header_parts,
                   lambda day, parts=header_parts: day_changes(headers, day, header_days[0]).repartition(parts, "order_no")),
        DailyModel("item", model_schema(items.schema, ITEM_COLUMNS), ITEM_KEY, ITEM_ORDER, ITEM_COLUMNS, item_days, item_parts,
                   lambda day, parts=item_parts: day_changes(items, day, item_days[0]).repartition(parts, "order_no")),
        DailyModel("joined", joined_model_schema(headers, items), JOINED_KEY, JOINED_ORDER, JOINED_COLUMNS, days, joined_parts,
                   lambda day, parts=joined_parts: joined_day_changes(headers, items, day, days[0], parts)),
    ]


def merged_version(model: DailyModel, stored: DataFrame | None, changes: DataFrame, laid_out: bool = False) -> DataFrame:
    """The model after ``changes``, with each key's ``taken`` rows and whether it was 'inserted' or 'updated'.

    ``stored`` may hold older rows of a key too.  ``laid_out`` says that it lies in partitions like the changes.
    """
    names = model.schema.names
    rows = changes.select(*names, F.lit(False).alias("_stored"))
    if stored is not None:
        before = stored.select(*names, F.lit(True).alias("_stored"))
        rows = rows.unionByName(before if laid_out else before.repartition(model.parts, "order_no"))
    others = [*model.order, *[c for c in model.columns if c not in model.keys + model.order]]
    row = F.struct(*others)
    merged = rows.groupBy(*model.keys).agg(
        F.max(row).alias("_new"), F.max(F.when(F.col("_stored"), row)).alias("_old"), F.count_if(~F.col("_stored")).alias("taken"))
    values = lambda side: F.struct(*[F.col(f"{side}.{c}") for c in others if c != "snapshot_day"])
    change = F.when(F.col("_old").isNull(), "inserted").when(~values("_new").eqNullSafe(values("_old")), "updated")
    return merged.select(*[F.col(c) if c in model.keys else F.col(f"_new.{c}").alias(c) for c in names], "taken", change.alias("change"))


def stored_tables(last: dict) -> list[str]:
    """The last whole version and, if later days were merged, the rows changed since."""
    return [f"{path}/model" for path in dict.fromkeys([last["model_path"], last["extras_path"]])]


def run_model_days(spark: SparkSession, model: DailyModel, store_dir: str, stop_after: int | None = None) -> DataFrame:
    """Merge the days not yet recorded and return the log of all recorded days.

    ``stop_after`` ends the run after that many days, and the next run goes on from there.
    """
    schema = StructType(model.schema.fields + [StructField("taken", LongType()), StructField("change", StringType())])
    store = ModelStore(spark, store_dir, schema)
    last = store.last_commit()
    log_schema = spark.createDataFrame([], RUN_LOG).schema
    for day in [d for d in model.days if last is None or d > last["day"]][:stop_after]:
        log = store.read(last, "log", log_schema) if last else spark.createDataFrame([], log_schema)
        stored, whole = None, True
        if last:
            # Models stored without buckets are shuffled once more and then written whole.
            tables = [read_buckets(spark, path, schema, "order_no", last["buckets"]) if last["buckets"] else read_written(spark, path, schema)
                      for path in stored_tables(last)]
            stored = reduce(DataFrame.unionByName, tables)
            whole = not last["buckets"] or len(tables) > 1 and tables[1].count() > MOST_CHANGED * tables[0].count()
        buckets, base_day = (model.parts, day) if whole else (last["buckets"], last["base_batch"])
        version = merged_version(model, stored, model.changes(day, buckets), laid_out=bool(last) and last["buckets"] == buckets)
        if not whole:
            # Winners of days after the whole version, and all keys that the log counts.
            version = version.where((F.col("snapshot_day") > base_day) | (F.col("taken") > 0))
        path = store.new_version("v" if whole else "changes")
        counts = write_buckets(version, f"{path}/model", "order_no", buckets).agg(
            F.lit(model.name).alias("model"), F.lit(day).alias("snapshot_day"), F.coalesce(F.sum("taken"), F.lit(0)).alias("rows_taken"),
            F.count_if(F.col("change") == "inserted").alias("inserted"), F.count_if(F.col("change") == "updated").alias("updated"))
        rows_before = F.coalesce(log.select(F.max("model_rows")).scalar(), F.lit(0))
        log.unionByName(counts.withColumn("model_rows", rows_before + F.col("inserted"))).coalesce(1).write.parquet(f"{path}/log")
        replaced, last = last, store.record(last, day=day, batch_id=None, model_path=path if whole else last["model_path"],
                                            extras_path=path, base_batch=base_day, buckets=buckets)
        store.remove_replaced(replaced, last)
    return store.read(last, "log", log_schema) if last else spark.createDataFrame([], RUN_LOG)


def stored_model(spark: SparkSession, model: DailyModel, store_dir: str) -> DataFrame | None:
    """The current rows of a model, or None before its first day."""
    last = ModelStore(spark, store_dir, model.schema).last_commit()
    if last is None:
        return None
    stored = reduce(DataFrame.unionByName, [read_written(spark, path, model.schema) for path in stored_tables(last)])
    return latest_per_key(stored, model.keys, model.order, [c for c in model.columns if c not in model.keys]).select(*model.columns)


def order_models_nightly_run(spark: SparkSession, headers: DataFrame, items: DataFrame, state_dir: str, stop_after: int | None = None) -> DataFrame:
    """Bring all three models below ``state_dir`` up to date and return their log."""
    logs = [run_model_days(spark, model, f"{state_dir}/{model.name}", stop_after) for model in daily_models(headers, items)]
    return reduce(DataFrame.unionByName, logs)


def run_order_models_nightly_run(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One row per model and extract day: rows taken, keys inserted and updated, and the model's size.

    The log is also written as a table of its own, a new one in every run.
    """
    headers, items = read_tables(spark, data_dir, "header_snapshots", "item_snapshots")
    log = order_models_nightly_run(spark, headers, items, state_dir or new_table_dir(spark, "order_models"))
    return write_table(log.coalesce(1), new_table_dir(spark, "order_models_log"))
