"""Every game's current player count, kept up to date while samples arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludostat.streaming.arriving_files import arriving_files
from ludostat.streaming.ccu_hourly import SAMPLE_SCHEMA
from ludostat.streaming.newest_rows import merge_batch, newest_rows

# Every batch writes all games' counts anew, so a batch takes much more than those.
BATCH_BYTES = 512 << 20

_COUNTS = "game_id long, players int, sampled_at timestamp, msg_id long"


def start_current_players(
    spark: SparkSession, landing: str, state_root: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start keeping each game's last valid sample by sampling time, ties to the greater msg_id.

    A failed sample leaves the earlier count in place, and a late one never replaces a newer one.
    """
    root = state_root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where("players >= 0").select("game_id", "players", "sampled_at", "msg_id")
        merge_batch(counts, f"{root}/players", batch_id, "game_id", ["sampled_at", "msg_id"])

    samples = arriving_files(spark, SAMPLE_SCHEMA, landing, BATCH_BYTES, files_per_batch)
    writer = samples.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoints/players")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_players(games: DataFrame, state_root: str) -> DataFrame:
    """The cleaned catalog's games with name, price and current players; null for games never sampled."""
    spark = games.sparkSession
    counts = newest_rows(spark, f"{state_root.rstrip('/')}/players")
    if counts is None:
        counts = spark.createDataFrame([], _COUNTS)
    return games.select("game_id", "name", "price").join(counts.drop("msg_id"), "game_id", "left")
