"""Jobs that load the raw extract files: typed tables, quarantine and end-to-end reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.plans.loads import joined_incremental_load
from martkit.plans.sales import region_year_profit
from martkit.sources.store import new_table_dir, write_table
from martkit.sources.tables import read_table
from martkit.sources.uploads import (
    FILE_KINDS,
    HEADER_FILES,
    ITEM_FILES,
    PRICE_FILES,
    REVENUE_FILES,
    FileKind,
    parse_lines,
)


def parsed_table(lines: DataFrame, kind: FileKind, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Parse the lines of one file kind once into a table with the folders ``accepted=true`` and ``accepted=false``.

    Rejected rows keep their line as it came, with the reason.  Rows are gathered by
    partition before the write, so that the number of files follows the size of the data.
    """
    accepted = F.col("reason").isNull()
    parsed = parse_lines(lines, kind).withColumns(
        {c: F.when(accepted, F.col(c)) for c in partition_by}
        | {"line": F.when(~accepted, F.col("line")), "accepted": accepted})
    folders = ("accepted", *partition_by)
    return write_table(parsed.hint("rebalance", *folders), path, folders)


def write_parsed(lines: DataFrame, kind: FileKind, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The accepted rows of one file kind, stored together with its rejected lines."""
    return parsed_table(lines, kind, path, partition_by).where("accepted").drop("line", "reason", "accepted")


def _ingest(spark: SparkSession, data_dir: str, kind: FileKind, name: str, partition_by: tuple[str, ...],
            output_dir: str | None) -> DataFrame:
    lines = read_table(spark, data_dir, "upload_lines")
    return write_parsed(lines, kind, output_dir or new_table_dir(spark, name), partition_by)


def run_ingest_revenue_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed monthly sales facts from the revenue files, partitioned by year."""
    return _ingest(spark, data_dir, REVENUE_FILES, "revenue_files", ("year",), output_dir)


def run_ingest_price_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed effective-dated price rows from the price-master files."""
    return _ingest(spark, data_dir, PRICE_FILES, "price_files", (), output_dir)


def run_ingest_header_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed order header snapshot rows tagged with their extract day."""
    return _ingest(spark, data_dir, HEADER_FILES, "header_files", ("snapshot_day",), output_dir)


def run_ingest_item_files(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed order item snapshot rows tagged with their extract day."""
    return _ingest(spark, data_dir, ITEM_FILES, "item_files", ("snapshot_day",), output_dir)


def run_upload_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every rejected line of the four file kinds with its reason, in a table beside the accepted rows.

    Each kind's rows are parsed once into a table of their own, from which the quarantine is taken.
    """
    lines = read_table(spark, data_dir, "upload_lines")
    root = output_dir or new_table_dir(spark, "upload_quarantine")
    tables = [parsed_table(lines, kind, f"{root}/{kind.name}") for kind in FILE_KINDS]
    rejected = [table.where("not accepted").select("file_name", "line_no", "line", "reason") for table in tables]
    return write_table(reduce(DataFrame.unionByName, rejected), f"{root}/quarantine")


def run_sales_report_from_uploads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse revenue and price files, store them typed, then write the region-year profit report."""
    lines = read_table(spark, data_dir, "upload_lines")
    root = output_dir or new_table_dir(spark, "sales_from_uploads")
    facts = write_parsed(lines, REVENUE_FILES, f"{root}/sales_facts", ("year",))
    prices = write_parsed(lines, PRICE_FILES, f"{root}/price_history")
    regions = read_table(spark, data_dir, "sales_regions")
    report = region_year_profit(facts.drop("file_name", "line_no"), prices.drop("file_name", "line_no"), regions)
    return write_table(report, f"{root}/region_year_profit")


def run_order_load_from_uploads(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse header and item files into daily snapshots, then write the joined order model."""
    lines = read_table(spark, data_dir, "upload_lines")
    root = output_dir or new_table_dir(spark, "orders_from_uploads")
    headers = write_parsed(lines, HEADER_FILES, f"{root}/header_snapshots", ("snapshot_day",))
    items = write_parsed(lines, ITEM_FILES, f"{root}/item_snapshots", ("snapshot_day",))
    model = joined_incremental_load(
        headers.drop("file_name", "line_no").where(F.col("snapshot_day").isNotNull()),
        items.drop("file_name", "line_no").where(F.col("snapshot_day").isNotNull()),
    )
    return write_table(model, f"{root}/joined_model")
