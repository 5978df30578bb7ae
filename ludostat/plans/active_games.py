"""How many different games had players in the last days, from one stored summary per day.

A day's summary is a sketch of its games of a fixed size. Sketches of several days merge into one
that counts a game once, so every period is answered without the samples. New samples are merged
into the sketches of their days, which changes nothing where a sample was counted before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.plans.ccu import utc_day
from ludostat.sources.files import is_committed, list_folders, new_folder

# Registers of a sketch as a power of two: 16 KB a day and a standard error of 0.8 %.
PRECISION = 14
PERIODS = (7, 28)


def _newest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and path of the last complete set of summaries."""
    for name in sorted(list_folders(spark, folder), reverse=True):
        if is_committed(spark, f"{folder}/{name}"):
            return int(name.partition("-")[0]), f"{folder}/{name}"
    return 0, None


def daily_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """``day, games``: the stored sketch of every day with a valid sample."""
    _, path = _newest(spark, folder)
    return spark.read.parquet(path) if path else spark.createDataFrame([], "day date, games binary")


def add_samples(samples: DataFrame, folder: str) -> None:
    """Merge new player-count samples into the summaries in ``folder``.

    Reads the new samples and the summaries only. Readers see the summaries before or after, never a mix.
    """
    spark, folder = samples.sparkSession, folder.rstrip("/")
    new = (
        samples.where("players >= 0")
        .groupBy(utc_day().alias("day"))
        .agg(F.hll_sketch_agg("game_id", F.lit(PRECISION)).alias("games"))
    )
    merged = daily_summaries(spark, folder).unionByName(new).groupBy("day").agg(F.hll_union_agg("games").alias("games"))
    number, _ = _newest(spark, folder)
    merged.write.parquet(new_folder(folder, f"{number + 1:012d}"))


def active_games(summaries: DataFrame) -> DataFrame:
    """Per day with samples, the estimated number of games active in the 7 and 28 days that end with it."""
    reach = summaries.select(
        F.col("day").alias("sampled"), "games", F.explode(F.expr(f"sequence(day, date_add(day, {max(PERIODS) - 1}))")).alias("day")
    )
    return (
        reach.join(summaries.select("day"), "day", "left_semi")
        .groupBy("day")
        .agg(*[
            F.expr(f"hll_sketch_estimate(hll_union_agg(games) filter (where datediff(day, sampled) < {n}))").alias(f"active_{n}d")
            for n in PERIODS
        ])
    )


# Exact counts in SQL (DuckDB), which the estimates may leave by 5 %.
EXACT_ACTIVE_GAMES_SQL = """
WITH active AS (SELECT DISTINCT game_id, CAST(floor(epoch_us(sampled_at) / 86400000000) AS BIGINT) AS n
  FROM ccu_samples WHERE players >= 0),
days AS (SELECT DISTINCT n FROM active)
SELECT DATE '1970-01-01' + CAST(d.n AS INTEGER) AS day,
       count(DISTINCT a.game_id) FILTER (WHERE a.n > d.n - 7) AS active_7d, count(DISTINCT a.game_id) AS active_28d
FROM days d JOIN active a ON a.n BETWEEN d.n - 27 AND d.n GROUP BY d.n
"""
