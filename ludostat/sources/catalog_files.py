"""Catalog files in a storage folder, one JSON object per file.

A file is named ``<export time>-<file id>.json``, its export time in microseconds since
1970 (UTC), for example ``1791763200000000-17.json``. Sub-folders are only for order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.sources.files import empty_files

_NAME = r"/([0-9]+)-([0-9]+)\.json$"


def read_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """All ``.json`` files under ``folder`` as shard_id, file_name, exported_at and body.

    Bodies are whole and unchanged, empty files included. A file whose name tells no export
    time and id stops the job, since its games could not be ranked among the versions.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .load(folder)
        .select("path", F.col("content").cast("string").alias("body"))
    )
    if empty := empty_files(spark, folder, ".json"):
        files = files.unionByName(spark.createDataFrame([(path, "") for path in empty], "path string, body string"))
    named = F.when(F.col("path").rlike(_NAME), F.col("path")).otherwise(
        F.raise_error(F.concat(F.lit("no export time and file id in the name of "), "path"))
    )
    part = lambda i: F.regexp_extract(named, _NAME, i).cast("long")
    return files.select(
        part(2).alias("shard_id"),
        F.col("path").alias("file_name"),
        F.timestamp_micros(part(1)).alias("exported_at"),
        "body",
    )
