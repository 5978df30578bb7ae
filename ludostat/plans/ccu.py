"""Live player-count samples: daily peaks, feed quality, rankings and estimates.

Samples are skewed (one game can hold a large share of rows), so every aggregate
here combines map-side before its shuffle, and de-duplication of redelivered
messages is keyed on msg_id, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.plans.views import top_n_per_group
from ludostat.sources.keyed_json import CATALOG_GAME_IDS_SQL

# Three times 24 hours, whatever the session time zone does in between.
LATE_AFTER_MICROS = 3 * 86_400_000_000


def valid_samples(samples: DataFrame) -> DataFrame:
    """One row per msg_id (copies are equal) with a real player count (not null, >= 0)."""
    return samples.filter(F.col("players").isNotNull() & (F.col("players") >= 0)).dropDuplicates(["msg_id"])


def utc_day(ts: str = "sampled_at"):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def ccu_daily_peaks(samples: DataFrame) -> DataFrame:
    return (
        valid_samples(samples)
        .groupBy("game_id", utc_day().alias("day"))
        .agg(
            F.max("players").alias("max_players"),
            F.min("players").alias("min_players"),
            F.avg("players").alias("avg_players"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def is_late(received: str = "received_at", sampled: str = "sampled_at"):
    """Received more than three days after it was sampled."""
    return F.unix_micros(F.col(received)) - F.unix_micros(F.col(sampled)) > LATE_AFTER_MICROS


def ccu_sample_quality(samples: DataFrame) -> DataFrame:
    """Per game: rows, distinct messages, redeliveries, failed and late messages.

    Copies of a message are equal, so one (game_id, msg_id) group describes a message;
    the per-game roll-up then combines those groups map-side.
    """
    per_msg = samples.groupBy("game_id", "msg_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("players").isNull() | (F.col("players") < 0)).alias("_failed"),
        F.max(is_late()).alias("_late"),
        F.max("sampled_at").alias("_sampled"),
    )
    return per_msg.groupBy("game_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_msgs"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count_if("_failed").alias("failed"),
        F.count_if("_late").alias("late"),
        F.max("_sampled").alias("last_sampled_at"),
    )


def ccu_top_games_daily(daily: DataFrame, n: int = 10) -> DataFrame:
    """Each day's n games with the highest daily peak (ties by game_id)."""
    return top_n_per_group(daily, "day", [F.desc("max_players"), F.asc("game_id")], n).select(
        "day", "rank", "game_id", "max_players"
    )


def daily_active_games(samples: DataFrame) -> DataFrame:
    """Distinct games with a valid sample per day.

    The (day, game) pairs are few next to the samples (days times active games), so
    a two-level aggregation counts them exactly at the cost of a sketch: the first
    level drops repeats of a pair inside each task before anything is shuffled.
    """
    ok = samples.filter(F.col("players").isNotNull() & (F.col("players") >= 0))
    pairs = ok.select(utc_day().alias("day"), "game_id").distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_games"))


def ccu_percentiles(samples: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per game: valid sample count and approximate median and 95th percentile.

    ``percentile_approx`` keeps a mergeable quantile summary per game and task; its
    rank error is at most n / accuracy.
    """
    pct = F.percentile_approx("players", [0.5, 0.95], accuracy)
    return (
        valid_samples(samples)
        .groupBy("game_id")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select("game_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"))
    )


def heavy_games(samples: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Games holding at least ``min_share`` of all valid samples, with their share.

    Per-game counts combine map-side into one partial count per game and task, so
    even the hottest key adds one row per task to the shuffle.
    """
    counts = valid_samples(samples).groupBy("game_id").agg(F.count(F.lit(1)).alias("samples"))
    total = counts.agg(F.sum("samples").alias("_n")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .withColumn("share", F.col("samples") / F.col("_n"))
        .filter(F.col("share") >= F.lit(min_share))
        .select("game_id", "samples", "share")
    )


def orphan_references(clean: DataFrame, responses: DataFrame, samples: DataFrame) -> DataFrame:
    """(source, game_id) pairs whose game is missing from the cleaned catalog, with row counts."""
    games = clean.select("game_id").distinct()

    def orphans(df: DataFrame, source: str) -> DataFrame:
        counts = df.groupBy(F.col("game_id").cast("long").alias("game_id")).agg(F.count(F.lit(1)).alias("rows"))
        return counts.join(games, "game_id", "left_anti").select(F.lit(source).alias("source"), "game_id", "rows")

    return orphans(responses, "store_responses").unionByName(orphans(samples, "ccu_samples"))


def peak_ccu_merge(fact: DataFrame, samples: DataFrame) -> DataFrame:
    """Each fact game's catalog peak, observed peak, and the greater of the two."""
    observed = valid_samples(samples).groupBy("game_id").agg(F.max("players").alias("observed_peak"))
    merged = fact.select("game_id", F.col("peak_ccu").alias("catalog_peak_ccu")).join(observed, "game_id", "left")
    return merged.select(
        "game_id",
        "catalog_peak_ccu",
        "observed_peak",
        F.greatest("catalog_peak_ccu", "observed_peak").alias("peak_ccu"),
    )


# Reference SQL (DuckDB) over the raw ccu_samples table, used to test the plans above.
VALID_SAMPLES_SQL = """
SELECT DISTINCT msg_id, game_id, sampled_at, players
FROM ccu_samples WHERE players IS NOT NULL AND players >= 0
"""

DAILY_PEAKS_SQL = f"""
WITH v AS ({VALID_SAMPLES_SQL})
SELECT game_id, CAST(timezone('UTC', sampled_at) AS DATE) AS day,
       max(players) AS max_players, min(players) AS min_players,
       avg(players) AS avg_players, CAST(count(*) AS BIGINT) AS samples
FROM v GROUP BY 1, 2
"""

SAMPLE_QUALITY_SQL = """
WITH per_msg AS (
  SELECT game_id, msg_id, count(*) AS copies,
         bool_or(players IS NULL OR players < 0) AS failed,
         bool_or(epoch_us(received_at) - epoch_us(sampled_at) > CAST(259200000000 AS BIGINT)) AS late,
         max(sampled_at) AS sampled
  FROM ccu_samples GROUP BY game_id, msg_id)
SELECT game_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_msgs,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late,
       max(sampled) AS last_sampled_at
FROM per_msg GROUP BY game_id
"""

TOP_GAMES_DAILY_SQL = f"""
WITH d AS ({DAILY_PEAKS_SQL}),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY max_players DESC, game_id) AS INTEGER) AS rank,
             game_id, max_players FROM d)
SELECT * FROM r WHERE rank <= 10
"""

DAILY_ACTIVE_GAMES_SQL = f"""
WITH v AS ({VALID_SAMPLES_SQL})
SELECT CAST(timezone('UTC', sampled_at) AS DATE) AS day, CAST(count(DISTINCT game_id) AS BIGINT) AS active_games
FROM v GROUP BY 1
"""

HEAVY_GAMES_SQL = f"""
WITH v AS ({VALID_SAMPLES_SQL}),
c AS (SELECT game_id, count(*) AS samples FROM v GROUP BY 1),
t AS (SELECT sum(samples) AS n FROM c)
SELECT game_id, CAST(samples AS BIGINT) AS samples, samples / t.n AS share
FROM c, t WHERE samples / t.n >= 0.01
"""

ORPHAN_REFERENCES_SQL = """
WITH games AS ({catalog_game_ids}),
counted AS (
  SELECT 'store_responses' AS source, game_id, count(*) AS n FROM store_responses GROUP BY game_id
  UNION ALL
  SELECT 'ccu_samples' AS source, game_id, count(*) AS n FROM ccu_samples GROUP BY game_id)
SELECT source, game_id, CAST(n AS BIGINT) AS rows FROM counted
WHERE game_id NOT IN (SELECT game_id FROM games)
""".format(catalog_game_ids=CATALOG_GAME_IDS_SQL)


def _fact_sql() -> str:
    from ludostat.plans.star import FACT_GAME_STATISTICS_SQL

    return FACT_GAME_STATISTICS_SQL


PEAK_CCU_MERGE_SQL = f"""
WITH fact AS ({_fact_sql()}),
v AS ({VALID_SAMPLES_SQL}),
observed AS (SELECT game_id, max(players) AS observed_peak FROM v GROUP BY game_id)
SELECT f.game_id, f.peak_ccu AS catalog_peak_ccu, o.observed_peak,
       CASE WHEN f.peak_ccu IS NULL THEN o.observed_peak WHEN o.observed_peak IS NULL THEN f.peak_ccu
            ELSE greatest(f.peak_ccu, o.observed_peak) END AS peak_ccu
FROM fact f LEFT JOIN observed o USING (game_id)
"""
