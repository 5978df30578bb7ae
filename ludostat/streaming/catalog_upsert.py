"""Upserting arriving catalog files into a games table, newest export winning.

Catalog files land as Parquet rows (shard_id, file_name, exported_at, body) in a
folder. Each micro-batch parses its files in all tasks, once, sets aside unreadable files
and bad keys, and merges the other records into the stored games table, which keeps each
game's best one (greatest exported_at, then shard_id, then position). The result does not
depend on the order in which files arrive, and an older file never replaces a newer version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludostat.functions.json_values import scalar_field
from ludostat.functions.numbers import text_to_double, text_to_int
from ludostat.sources.files import is_committed
from ludostat.sources.keyed_json import parse_catalog_files, spread_files, with_game_key
from ludostat.streaming.arriving_files import arriving_files
from ludostat.streaming.newest_rows import merge_batch, newest_rows

SHARD_SCHEMA = "shard_id long, file_name string, exported_at timestamp, body string"
GAMES_SCHEMA = (
    "game_id long, name string, price double, discount int, peak_ccu int, shard_id long, exported_at timestamp, pos int"
)

# Every batch writes the games table anew, so a batch takes much more than that table holds.
BATCH_BYTES = 512 << 20

# What makes a record newer: the later export, then the greater shard id, then the later position.
NEWEST = ["exported_at", "shard_id", "pos"]


def batch_records(files: DataFrame) -> DataFrame:
    """One row per record of a batch's files with its cleaned fields; unreadable files have one row without ``pos``."""
    parsed = parse_catalog_files(spread_files(files))
    pairs = parsed.select(
        "shard_id", "file_name", "exported_at", "readable", F.posexplode_outer("_entries").alias("_p", "_kv")
    ).select("*", F.col("_kv.key").alias("record_key"), F.try_parse_json("_kv.value").alias("_v"))
    return with_game_key(pairs).select(
        "game_id",
        F.coalesce(scalar_field(F.col("_v"), "name"), F.lit("Unknown")).alias("name"),
        text_to_double(scalar_field(F.col("_v"), "price")).alias("price"),
        text_to_int(scalar_field(F.col("_v"), "discount")).alias("discount"),
        text_to_int(scalar_field(F.col("_v"), "peak_ccu")).alias("peak_ccu"),
        "shard_id",
        "exported_at",
        (F.col("_p") + 1).cast("int").alias("pos"),
        "file_name",
        "readable",
        "record_key",
        "key_ok",
    )


def _set_aside(records: DataFrame) -> DataFrame:
    bad_key = F.col("pos").isNotNull() & ~F.col("key_ok")
    reason = F.when(~F.col("readable"), F.lit("bad_json")).when(bad_key, F.lit("bad_key"))
    return records.select("shard_id", "file_name", reason.alias("reason"), "record_key").where("reason IS NOT NULL")


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Only the few cleaned fields are held, so that both outputs come from one parse.
        records = batch_records(batch).persist()
        try:
            quarantine = f"{root}/quarantine/batch_id={batch_id}"
            if not is_committed(batch.sparkSession, quarantine):
                _set_aside(records).write.mode("append").parquet(quarantine)
            games = records.where("key_ok").drop("file_name", "readable", "record_key", "key_ok")
            merge_batch(games, f"{root}/games", batch_id, "game_id", NEWEST)
        finally:
            records.unpersist()

    return write


def start_catalog_upsert(
    spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start merging the files under ``landing``; a batch takes ``BATCH_BYTES`` of them, or ``files_per_batch``."""
    root = state_root.rstrip("/")
    writer = (
        arriving_files(spark, SHARD_SCHEMA, landing, BATCH_BYTES, files_per_batch)
        .writeStream.foreachBatch(_batch_writer(root))
        .option("checkpointLocation", f"{root}/checkpoints/catalog")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_games(spark: SparkSession, state_root: str) -> DataFrame:
    """The games table as the last finished batch left it."""
    games = newest_rows(spark, f"{state_root.rstrip('/')}/games")
    return (spark.createDataFrame([], GAMES_SCHEMA) if games is None else games).drop("pos")


def run_catalog_upsert(spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None) -> DataFrame:
    start_catalog_upsert(spark, landing, state_root, files_per_batch).awaitTermination()
    return current_games(spark, state_root)
