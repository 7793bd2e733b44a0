"""Streaming readers for extract files landing in a folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_path(data_dir: str, name: str) -> str:
    """Path pattern for every file of one table: ``<dir>/<name>.parquet`` plus later arrivals."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Keep a micro-batch while its handler uses it several times, so its files are read once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet file stream with a declared schema; files are taken in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
