"""Tell from the header and item streams which orders got their items in time, late or not at all.

An order waits for its items until the end of the day after its header's.  A streaming
aggregate keeps each order's first day on either stream, a row per order.  Each batch
reports the orders on which it found a new first day, and as missing those whose wait it
ended: a day is over once both streams have gone beyond it, so a stream that runs ahead
ends no wait.  Reports are only ever added, and the last one of an order holds, so items
that come after all turn a missing order into a late one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from martkit.sources.schemas import HEADER_SNAPSHOTS, ITEM_SNAPSHOTS
from martkit.sources.store import read_written
from martkit.streaming.sources import held, read_stream

# Days after the header's on which items are still in time.
WAIT_DAYS = 1

REPORT_COLUMNS = ["order_no", "header_day", "items_day", "status"]
REPORTS = (StructType().add("order_no", LongType()).add("header_day", IntegerType()).add("items_day", IntegerType())
           .add("status", StringType()).add("batch", LongType()))
PROGRESS = StructType().add("header_day", IntegerType()).add("items_day", IntegerType()).add("batch", LongType())


def arrival_status(over: Column) -> Column:
    """Status of an order by its ``header_day`` and ``items_day``, when all days up to ``over`` have passed."""
    last = F.col("header_day") + WAIT_DAYS
    return (F.when(F.col("items_day") <= last, "complete").when(F.col("items_day") > last, "late")
            .when(last <= over, "missing").otherwise("open"))


def first_days(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's first and latest day on both streams, with the time of the batch that brought the first."""
    side = lambda rows, name: rows.select(F.col("order_no").cast("long").alias("order_no"), F.lit(name).alias("side"),
                                          F.col("snapshot_day").alias("day"), F.current_timestamp().alias("seen"))
    day = lambda name: F.when(F.col("side") == name, F.col("day"))
    days = side(headers, "header").unionByName(side(items, "items")).where("day is not null")
    return days.groupBy("order_no").agg(
        *[F.min(day(name)).alias(f"{name}_day") for name in ("header", "items")],
        *[F.min_by("seen", day(name)).alias(f"{name}_seen") for name in ("header", "items")],
        *[F.max(day(name)).alias(f"last_{name}") for name in ("header", "items")],
        F.max("seen").alias("now"))


def latest_reports(reports: DataFrame) -> DataFrame:
    """The last report of each order."""
    return reports.groupBy("order_no").agg(F.max_by(F.struct(*REPORT_COLUMNS[1:]), "batch").alias("last")).select("order_no", "last.*")


def _days_over(progress: DataFrame) -> int:
    """The last day that both streams have gone beyond; -1 before there is one."""
    header_day, items_day = progress.agg(F.max("header_day"), F.max("items_day")).first()
    return -1 if header_day is None or items_day is None else min(header_day, items_day) - 1


def report_batch(found: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the reports of one batch of ``first_days``; a replayed batch replaces its own.

    Earlier reports are read only for header days whose wait may have ended with this batch.
    """
    spark = found.sparkSession
    found.agg(F.max("last_header").alias("header_day"), F.max("last_items").alias("items_day")).write.mode("overwrite").parquet(
        f"{state_dir}/progress/batch={batch_id}")
    progress = read_written(spark, f"{state_dir}/progress", PROGRESS)
    before, over = _days_over(progress.where(F.col("batch") < batch_id)), _days_over(progress.where(F.col("batch") <= batch_id))
    reports = (found.where("header_day is not null and (header_seen = now or items_seen = now)")
               .select("order_no", "header_day", "items_day", arrival_status(F.lit(over)).alias("status")))
    if over > before and batch_id > 0:
        ended = F.col("header_day").between(before + 1 - WAIT_DAYS, over - WAIT_DAYS)
        earlier = read_written(spark, f"{state_dir}/reports", REPORTS).where((F.col("batch") < batch_id) & ended)
        missing = latest_reports(earlier).where("status = 'open'").join(reports, "order_no", "left_anti")
        reports = reports.unionByName(missing.withColumn("status", F.lit("missing")))
    reports.write.mode("overwrite").parquet(f"{state_dir}/reports/batch={batch_id}")


def watch_order_items(spark: SparkSession, header_path: str, item_path: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all that has landed on both streams and return every order's status.

    ``snapshot_day`` is the day on which a row came; rows without one are left out.  Repeated
    rows change nothing.  A later call with the same ``state_dir`` goes on where this one
    ended.  The returned statuses take the latest header day for over.  The reports
    stay in ``state_dir/reports``, by batch.
    """
    headers = read_stream(spark, header_path, HEADER_SNAPSHOTS, max_files_per_trigger)
    items = read_stream(spark, item_path, ITEM_SNAPSHOTS, max_files_per_trigger)

    def report(df: DataFrame, batch_id: int) -> None:
        # Rebalanced, so that the number of files doesn't follow the number of state partitions.
        with held(df.hint("rebalance")) as found:
            report_batch(found, batch_id, state_dir)

    query = (first_days(headers, items).writeStream.outputMode("update").foreachBatch(report)
             .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        progress, reports = read_written(spark, f"{state_dir}/progress", PROGRESS), read_written(spark, f"{state_dir}/reports", REPORTS)
    except AnalysisException:
        return spark.createDataFrame([], REPORTS).select(*REPORT_COLUMNS)
    last_day = progress.agg(F.max("header_day")).scalar()
    return latest_reports(reports).withColumn("status", arrival_status(F.lit(last_day))).select(*REPORT_COLUMNS)
