"""A stored table with one row per key, the newest, kept up to date by a stream's batches.

Each batch merges its rows into the table and writes the result to a new folder named after the
batch. Readers take the last folder whose write finished, so they always see one row per key. A
batch that runs again after a stop finds its folder finished, or merges the same rows anew; both
give the same table, in whatever order the rows arrive. The table holds keys, not events, so it
stays small next to what streams through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.sources.files import is_committed, list_folders, new_folder


def _newest(spark: SparkSession, folder: str) -> str | None:
    for name in sorted(list_folders(spark, folder), reverse=True):
        if is_committed(spark, f"{folder}/{name}"):
            return name
    return None


def newest_rows(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table as the last finished batch left it; None before the first."""
    name = _newest(spark, folder)
    return None if name is None else spark.read.parquet(f"{folder}/{name}")


def merge_batch(rows: DataFrame, folder: str, batch_id: int, key: str, order: list[str]) -> None:
    """Keep for each ``key`` the row that is greatest by ``order``, of those stored and those in ``rows``."""
    spark = rows.sparkSession
    last, batch = _newest(spark, folder), f"{batch_id:012d}"
    if last is not None and last.partition("-")[0] >= batch:
        return
    if last is not None:
        rows = spark.read.parquet(f"{folder}/{last}").unionByName(rows)
    others = F.struct(*[c for c in rows.columns if c != key])
    newest = rows.groupBy(key).agg(F.max_by(others, F.struct(*order)).alias("_row")).select(key, "_row.*")
    newest.write.parquet(new_folder(folder, batch))
