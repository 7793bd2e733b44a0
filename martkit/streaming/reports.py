"""Streaming sales jobs: running region-month totals and continuous revenue-file ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.sources.schemas import SALES_FACTS, UPLOAD_LINES
from martkit.sources.store import ModelStore, new_table_dir, read_written
from martkit.sources.uploads import REVENUE_FILES, parse_lines, parsed_once
from martkit.streaming.sources import held, landing_path, read_stream

REGION_MONTH_KEYS = ["region_code", "year", "month"]


def region_month_totals(facts: DataFrame) -> DataFrame:
    """Revenue, quantity and row totals per region and month (a streaming aggregation).

    No watermark: a fact for an old month updates that month's row.  The state
    holds one row per region-month, which stays small as facts grow.
    """
    return facts.groupBy(*REGION_MONTH_KEYS).agg(
        F.sum("revenue_m").cast("decimal(38,6)").alias("revenue_m"),
        F.sum("quantity").cast("decimal(38,0)").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
    )


def region_month_revenue_stream(spark: SparkSession, source_path: str, state_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the totals over all landed facts; the output table is replaced per batch.

    Aggregation state lives in the streaming checkpoint, so a restart neither
    loses nor double counts facts; each batch's complete result is committed
    as a new table version tagged with the batch id.
    """
    totals = region_month_totals(read_stream(spark, source_path, SALES_FACTS, max_files_per_trigger))
    store = ModelStore(spark, f"{state_dir}/output", None)

    def publish(df: DataFrame, batch_id: int) -> None:
        last = store.last_commit()
        if last is not None and last["batch_id"] is not None and batch_id <= last["batch_id"]:
            return
        store.schema = df.schema
        store.commit(df, None, batch_id, previous=last)

    query = (
        totals.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = region_month_totals(spark.createDataFrame([], SALES_FACTS)).schema
    store.schema = schema
    out = store.read()
    return out if out is not None else spark.createDataFrame([], schema)


def revenue_ingest_stream(spark: SparkSession, source_path: str, output_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse revenue-file lines as they arrive into typed facts plus a quarantine.

    Line 1 of a file is recognised by its number, so lines may arrive in any
    order.  Each batch writes its accepted and rejected lines under its batch
    id; a replayed batch overwrites its own folders, so nothing is duplicated.
    """
    parsed = parsed_once(parse_lines(read_stream(spark, source_path, UPLOAD_LINES, max_files_per_trigger),
                                     REVENUE_FILES))

    def write(df: DataFrame, batch_id: int) -> None:
        with held(df) as batch:
            batch.where(F.col("reason").isNull()).drop("line", "reason").write.mode("overwrite").parquet(
                f"{output_dir}/accepted/batch={batch_id}")
            batch.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
                "overwrite").parquet(f"{output_dir}/quarantine/batch={batch_id}")

    query = (
        parsed.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    schema = parse_lines(spark.createDataFrame([], UPLOAD_LINES), REVENUE_FILES).drop("line", "reason").schema
    try:
        return read_written(spark, f"{output_dir}/accepted", schema)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_streaming_region_month_revenue(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return region_month_revenue_stream(spark, landing_path(data_dir, "sales_facts"),
                                       state_dir or new_table_dir(spark, "region_month_stream"))


def run_streaming_revenue_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    return revenue_ingest_stream(spark, landing_path(data_dir, "upload_lines"),
                                 output_dir or new_table_dir(spark, "revenue_ingest_stream"))
