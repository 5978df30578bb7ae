"""Live calls to the store's achievement-percentage API, each recorded before its answer is used.

Lookups are side effects, so they are never part of a plan that Spark may evaluate again. Every
call is a task of its own whose record reaches storage when that task ends, whatever becomes of
the others. Later steps read those records, and a restart calls only games without one.

The store allows one call in half a second. Tasks take turns by the clock: the n-th call starts
no sooner than n pauses after the first, on however many machines they run.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludostat.sources.files import path_exists

# The global achievement-percentage endpoint; %d takes the game id.
ACHIEVEMENT_URL = (
    "https://api.steampowered.com/ISteamUserStats/GetGlobalAchievementPercentagesForApp/v0002/?gameid=%d"
)
PAUSE_SECONDS = 0.5
THROTTLED_PAUSE_SECONDS = 10.0
TIMEOUT_SECONDS = 10.0

CALL_SCHEMA = (
    "request_id long, game_id long, requested_at timestamp, status int, body string, error string, elapsed_ms int, attempt int"
)
CALL_TYPES = {
    "request_id": pa.int64(), "game_id": pa.int64(), "requested_at": pa.timestamp("us", "UTC"), "status": pa.int32(),
    "body": pa.string(), "error": pa.string(), "elapsed_ms": pa.int32(), "attempt": pa.int32(),
}

Transport = Callable[[str, float], tuple[int | None, str | None, str | None]]


def http_get(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One GET: (status, body, None), or (None, None, error text) on a transport failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace"), None
    except Exception as e:
        return None, None, f"{type(e).__name__}: {e}"


def achievement_urls(games: DataFrame) -> DataFrame:
    """Add ``url``, the store's address for each game's achievement percentages."""
    return games.withColumn("url", F.format_string(ACHIEVEMENT_URL, F.col("game_id").cast("long")))


def recorded_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Every call recorded in ``folder``, those of a run that was stopped included."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], CALL_SCHEMA)
    return spark.read.schema(CALL_SCHEMA).parquet(folder)


def look_up(
    games: DataFrame, folder: str, transport: Transport = http_get, sleep: Callable[[float], None] = time.sleep
) -> DataFrame:
    """Call the store once for every game of ``games`` (game_id, rank, url) without a record in ``folder``.

    Returns all recorded calls. A throttled call (HTTP 429) is recorded as such and not repeated.
    A task that fails takes only its own call with it. The number of games is the caller's top k.
    """
    spark = games.sparkSession
    done = recorded_calls(spark, folder).select("game_id")
    turn = F.row_number().over(Window.orderBy("rank")).cast("long")
    waiting = games.join(done, "game_id", "left_anti").select(turn.alias("turn"), F.col("game_id").cast("long"), "url").persist()
    calls = waiting.count()
    if calls:
        started = time.time()

        def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for turn, game, url in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    sleep(max(0.0, started + (turn - 1) * PAUSE_SECONDS - time.time()))
                    at = time.time()
                    status, body, error = transport(url, TIMEOUT_SECONDS)
                    elapsed = int((time.time() - at) * 1000)
                    sleep(THROTTLED_PAUSE_SECONDS if status == 429 else PAUSE_SECONDS)
                    # A game is called once, so its id also tells the call.
                    row = (game, game, int(at * 1_000_000), status, body, error, elapsed, 1)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, CALL_TYPES.values(), strict=True)], list(CALL_TYPES))

        one_each = spark.range(1, calls + 1, 1, calls).withColumnRenamed("id", "turn")
        made = one_each.join(F.broadcast(waiting), "turn").mapInArrow(call, CALL_SCHEMA)
        # This way of committing moves a task's file into the folder as soon as the task ends.
        made.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(folder)
    waiting.unpersist()
    return recorded_calls(spark, folder)
