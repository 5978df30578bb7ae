"""Parquet files that land in a folder, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def arriving_files(
    spark: SparkSession, schema: str, landing: str, bytes_per_batch: int, files_per_batch: int | None = None
) -> DataFrame:
    """The rows of the files under ``landing``, earliest file first.

    A batch takes files up to ``bytes_per_batch``, so a backlog of many small files costs few batches
    and each has work for all tasks. ``files_per_batch`` sets a number of files in its place.
    """
    limit = ("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(landing)
