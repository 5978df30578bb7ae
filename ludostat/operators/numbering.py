"""Dense numbering and running offsets over a global order, without a one-partition window.

A global ``row_number()`` window pulls every row into one task. Here the rows are
range-partitioned on the order keys instead, each row takes its index inside its
sorted partition, and that layout is checkpointed so the indexes stay fixed. Per
partition totals (one row per partition, a size bounded by the partition count) give
each partition's starting offset, which is broadcast back.
"""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PID = "_part"
_IDX = "_idx"
_W = "_w"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's checkpoint folder; pick a fresh one only for a local session.

    On a cluster the folder must be shared storage, so a missing setting is an error
    rather than a silent local fallback.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludostat-ckpt-"))
        return
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def _indexed(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partitioned, sorted rows with their partition and in-partition index, frozen.

    The input is persisted for the duration, so sampling the range bounds and
    writing the checkpoint evaluate it once.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partitions(spark, partitions)
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    laid_out = (
        source.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id() - (F.col(_PID).cast("long") * F.lit(1 << 33)))
    )
    frozen = laid_out.checkpoint(eager=True)
    source.unpersist()
    return frozen


def running_offset(
    df: DataFrame,
    order: list[Column | str],
    out: str,
    weight: Column | str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` (1 per row by default) over all earlier rows.

    The order must be total (no ties) for the result to be deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    base = df.withColumn(_W, F.coalesce(w.cast("long"), F.lit(0).cast("long")))
    laid = _indexed(base, order_cols, partitions)
    per_part = laid.groupBy(_PID).agg(F.sum(_W).alias("_total"))
    starts = per_part.select(
        _PID,
        F.coalesce(
            F.sum("_total").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_start"),
    )
    within = F.coalesce(
        F.sum(_W).over(Window.partitionBy(_PID).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0).cast("long"),
    )
    return (
        laid.join(F.broadcast(starts), _PID)
        .withColumn(out, F.col("_start") + within)
        .drop(_PID, _IDX, _W, "_start")
    )


def dense_number(
    df: DataFrame,
    order: list[Column | str],
    out: str,
    partitions: int | None = None,
    out_type: str = "int",
) -> DataFrame:
    """Add ``out`` = 1..n following ``order`` (which must be total), with no gaps.

    Unit weights need no window: the row's index inside its sorted partition is
    already its offset there.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid = _indexed(df, order_cols, partitions)
    per_part = laid.groupBy(_PID).agg(F.count(F.lit(1)).alias("_total"))
    starts = per_part.select(
        _PID,
        F.coalesce(
            F.sum("_total").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_start"),
    )
    return (
        laid.join(F.broadcast(starts), _PID)
        .withColumn(out, (F.col("_start") + F.col(_IDX) + F.lit(1)).cast(out_type))
        .drop(_PID, _IDX, "_start")
    )


def dense_number_by_position(df: DataFrame, key: str, out: str, width: int = 1 << 20) -> DataFrame:
    """Add ``out`` = 1..n in order of ``key``, a unique non-negative integer position.

    Keys fall into fixed-width buckets (``key div width``), so a bucket holds at most
    ``width`` rows whatever the data, and the bucket totals (one row per bucket) are
    small enough to broadcast. Each row's id is its bucket's starting offset plus its
    rank inside the bucket. Every step is a pure function of the data, so nothing
    needs freezing and no range bounds need sampling.
    """
    bucket = F.floor(F.col(key) / F.lit(width)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    totals = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_total"))
    starts = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long"),
        ).alias("_start"),
    )
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
    return (
        keyed.join(F.broadcast(starts), "_bucket")
        .withColumn(out, (F.col("_start") + rank).cast("int"))
        .drop("_bucket", "_start")
    )
