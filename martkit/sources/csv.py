"""Comma-separated extract files with a header line, read by position with a declared schema.

``load_csv`` reads plain files without quoting: quote characters are data, ``\\N`` or an
empty field is NULL, and lines end in CR LF or LF.

``save_csv`` and ``load_quoted_csv`` keep every value exactly.  Text that holds a comma, a
quote or a line break stands in quotes, with its quotes doubled; an empty text is a pair of
quotes and a NULL is an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.store import open_folders


def load_csv(spark: SparkSession, path: str | Sequence[str], schema: StructType,
             mode: str = "FAILFAST") -> DataFrame:
    """Read extract files; ``mode='PERMISSIVE'`` turns malformed fields into NULLs instead of failing."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", "")
        .option("nullValue", "\\N")
        .option("enforceSchema", True)
        .option("mode", mode)
        .csv(path if isinstance(path, str) else list(path))
    )


# No text equals it, so only an empty field without quotes is read as NULL.
NO_TEXT = "\x00NULL\x00"


def save_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as quoted, compressed files, in a folder for each value of the columns ``partition_by``."""
    writer = df.write.partitionBy(*partition_by).options(
        header=True, escape='"', nullValue="", emptyValue='""', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, compression="gzip")
    with open_folders(df.sparkSession):
        writer.csv(path)


def load_quoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read quoted files; a field that doesn't fit its declared type stops the load.

    Columns that the folders name (``snapshot_day=2``) are taken from there.  As values may
    hold line breaks, one task reads a whole file: large extracts should come as several.
    """
    rows = (spark.read.schema(schema)
            .options(header=True, multiLine=True, lineSep="\n", escape='"', nullValue=NO_TEXT, emptyValue="", enforceSchema=True, mode="FAILFAST")
            .csv(path))
    return rows.select(*schema.names)
