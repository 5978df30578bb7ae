"""Hourly player-count peaks from a stream of sample files, restartable at any point.

Samples land as Parquet files in a folder, in arrival (received_at) order. The stream
drops redelivered messages, sets aside failed and too-late samples, and writes each
micro-batch's totals per game and hour of sampled_at into a folder named after the batch
id. A window's contents are its totals over all batches.

A sample is too late when it was received more than three days after sampling. The
watermark, which only bounds how long message ids are remembered, follows the earlier of
the two times: a poller whose clock runs ahead cannot push it past samples still on
their way. A replayed batch finds its folder committed and writes nothing; files that a
crash left without a commit marker repeat equal rows, which reading collapses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludostat.plans.ccu import is_late
from ludostat.sources.files import is_committed, path_exists
from ludostat.streaming.arriving_files import arriving_files

SAMPLE_SCHEMA = (
    "msg_id long, game_id long, sampled_at timestamp, received_at timestamp, players int, collector string"
)
# Three days of allowed lateness and an hour for files out of order.
WATERMARK_DELAY = "73 hours"

# The message ids of a batch are all remembered until the next, so a batch is kept small.
BATCH_BYTES = 128 << 20


def _counted():
    """A sample counts when its player count is real and it arrived at most 3 days late."""
    good_players = F.col("players").isNotNull() & (F.col("players") >= 0)
    return F.coalesce(good_players & ~is_late(), F.lit(False))


def first_deliveries(samples: DataFrame) -> DataFrame:
    """The samples that count, each message once."""
    return (
        samples.filter(_counted())
        .withColumn("seen_at", F.least("sampled_at", "received_at"))
        .withWatermark("seen_at", WATERMARK_DELAY)
        .dropDuplicates(["msg_id", "seen_at"])
    )


def _hour_totals(batch: DataFrame) -> DataFrame:
    return batch.groupBy("game_id", F.window("sampled_at", "1 hour").alias("w")).agg(
        F.max("players").alias("max_players"),
        F.count(F.lit(1)).alias("samples"),
        F.sum("players").alias("players"),
        F.max("seen_at").alias("seen_at"),
    ).select(
        "game_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "max_players",
        "samples",
        "players",
        "seen_at",
    )


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        if is_committed(batch.sparkSession, target):
            return
        _hour_totals(batch).write.mode("append").parquet(target)

    return write


def start_hourly_peaks(
    spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the window and quarantine streams over the landing folder.

    ``hour_totals`` holds every batch's share of every window; ``quarantine`` gets the
    samples that do not count.
    """
    root = state_root.rstrip("/")
    windows = (
        first_deliveries(arriving_files(spark, SAMPLE_SCHEMA, landing, BATCH_BYTES, files_per_batch))
        .writeStream.outputMode("append")
        .foreachBatch(_batch_writer(f"{root}/hour_totals"))
        .option("checkpointLocation", f"{root}/checkpoints/windows")
    )
    quarantine = (
        arriving_files(spark, SAMPLE_SCHEMA, landing, BATCH_BYTES, files_per_batch)
        .filter(~_counted())
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/checkpoints/quarantine")
    )
    if available_now:
        windows = windows.trigger(availableNow=True)
        quarantine = quarantine.trigger(availableNow=True)
    return [windows.start(), quarantine.start()]


def _totals(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/hour_totals")


def _windows(totals: DataFrame) -> DataFrame:
    # Dealt out by window once, for both the repeated rows and the sums.
    return (
        totals.repartition("game_id", "window_start")
        .distinct()
        .groupBy("game_id", "window_start", "window_end")
        .agg(
            F.max("max_players").alias("max_players"),
            F.sum("samples").alias("samples"),
            (F.sum("players") / F.sum("samples")).alias("avg_players"),
        )
    )


def current_windows(spark: SparkSession, state_root: str) -> DataFrame:
    """Every window with the samples received so far, the table's current contents."""
    return _windows(_totals(spark, state_root))


def finished_windows(spark: SparkSession, state_root: str) -> DataFrame:
    """The table of windows that no sample on time can change any more, each stored once."""
    return spark.read.parquet(f"{state_root.rstrip('/')}/finished_windows")


def _closed(totals: DataFrame) -> Column:
    """Whether a window ended so long before the newest sample that none on time can still fall into it."""
    newest = totals.agg(F.unix_micros(F.max("seen_at"))).first()[0]
    bound = F.timestamp_micros(F.lit(newest).cast("long")) - F.expr(f"interval {WATERMARK_DELAY}")
    return F.coalesce(F.col("window_end") <= bound, F.lit(False))


def append_finished_windows(spark: SparkSession, state_root: str) -> None:
    """Add the windows that have closed since the last call; a call cut off is completed by the next."""
    totals = _totals(spark, state_root)
    windows = _windows(totals.where(_closed(totals)))
    table = f"{state_root.rstrip('/')}/finished_windows"
    if path_exists(spark, table):
        stored = spark.read.schema(windows.schema).parquet(table).select("game_id", "window_start")
        windows = windows.join(stored, ["game_id", "window_start"], "left_anti")
    windows.write.mode("append").parquet(table)


def run_hourly_peaks(spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    """Process everything in the landing folder now and return the current windows."""
    for q in start_hourly_peaks(spark, landing, state_root, files_per_batch):
        q.awaitTermination()
    append_finished_windows(spark, state_root)
    # Finished windows are stored whole; only the others are still to be summed up.
    totals = _totals(spark, state_root)
    still_open = _windows(totals.where(~_closed(totals)))
    return spark.read.schema(still_open.schema).parquet(f"{state_root.rstrip('/')}/finished_windows").unionByName(still_open)
