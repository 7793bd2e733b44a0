"""Stored copies of extracts compared with their source, and repairs after a second delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.compare import differ, paired_rows
from martkit.operators.joins import bounded_broadcast
from martkit.operators.partitions import partition_count
from martkit.plans.loads import JOINED_COLUMNS, JOINED_KEY, joined_incremental_load
from martkit.sources.store import write_table

# Order numbers that share a digest.
ORDERS_PER_RANGE = 1000
RANGE = ["snapshot_day", "order_range"]


def _ranged(items: DataFrame) -> DataFrame:
    return items.withColumn("order_range", F.floor(F.col("order_no") / ORDERS_PER_RANGE))


def range_digests(items: DataFrame) -> DataFrame:
    """``(snapshot_day, order_range, n, digest)``: rows and a sum of row hashes per day and range of order numbers.

    Hashing skips NULLs, so which columns are NULL is hashed too.  A sum doesn't depend on the
    order of the rows or their files, and repeats change it.
    """
    row = F.xxhash64(*items.columns, *[F.col(c).isNull() for c in items.columns])
    return _ranged(items).groupBy(*RANGE).agg(F.count("*").alias("n"), F.sum(row.cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest"))


def copy_differences(source: DataFrame, copy: DataFrame, work_dir: str) -> DataFrame:
    """Orders whose rows of a day, repeats counted, differ between two tables of item extracts.

    Digests of both sides are stored below ``work_dir``, and only ranges whose digests differ are
    compared row by row.  Equal rows are paired one to one; the rest is left over.  All rows
    of an order meet in one partition, so they are shuffled once.
    """
    digests = [write_table(range_digests(items), f"{work_dir}/digests/{name}") for name, items in (("source", source), ("copy", copy))]
    suspect = write_table(paired_rows(*digests, RANGE).where(differ(["n", "digest"])).select(*RANGE), f"{work_dir}/suspect_ranges")
    known = bounded_broadcast(suspect.select(*[F.col(c).alias(f"_{c}") for c in RANGE]))
    same = F.col("snapshot_day").eqNullSafe(F.col("_snapshot_day")) & F.col("order_range").eqNullSafe(F.col("_order_range"))
    sides = [_ranged(items).join(known, same, "left_semi").select(*source.columns, F.lit(sign).alias("in_source")) for items, sign in ((source, True), (copy, False))]
    rows = sides[0].unionByName(sides[1]).repartition(partition_count(source, copy), "order_no")
    counts = rows.groupBy(*source.columns).agg(F.count_if("in_source").alias("s"), F.count_if(~F.col("in_source")).alias("c"))
    orders = counts.groupBy("snapshot_day", "order_no").agg(
        F.sum("s").alias("source_rows"), F.sum("c").alias("copy_rows"), F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))).alias("source_only"),
        F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))).alias("copy_only"))
    return write_table(orders.where("source_only + copy_only > 0"), f"{work_dir}/differences")


def redelivered_extract_repair(headers: DataFrame, items: DataFrame, delivered: DataFrame, work_dir: str) -> DataFrame:
    """Rebuild the joined model with the item extracts ``delivered`` again, and list the rows that this changes.

    The days in ``delivered`` replace the same days of ``items``.  A day's greatest stamp also
    decides what the next day contributes, so the model is built anew from all extracts.  The
    models before and after and the changes are written below ``work_dir``.
    """
    before = write_table(joined_incremental_load(headers, items), f"{work_dir}/model_before")
    days = [r.snapshot_day for r in delivered.select("snapshot_day").distinct().collect()]  # one value per extract
    repaired = items.where(~F.col("snapshot_day").isin(days)).unionByName(delivered)
    after = write_table(joined_incremental_load(headers, repaired), f"{work_dir}/model")
    others = [c for c in JOINED_COLUMNS if c not in JOINED_KEY]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(differ(others), "changed")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("quantity", "updated_on") for side in ("old", "new")]
    parts = partition_count(before, after)
    models = [model.repartition(parts, "order_no") for model in (before, after)]
    changes = paired_rows(*models, JOINED_KEY).select(*JOINED_KEY, change.alias("change"), *values).where("change is not null")
    return write_table(changes, f"{work_dir}/changes")
