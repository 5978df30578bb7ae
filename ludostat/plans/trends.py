"""How live player counts move with genres and with prices over time.

Samples are reduced before they meet the catalog, or meet only a few narrow rows per
game, so the most sampled game costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.json_values import accept_repeated_keys, scalar_field
from ludostat.functions.numbers import text_to_double
from ludostat.plans.catalog import record_price_sql
from ludostat.plans.ccu import VALID_SAMPLES_SQL, utc_day, valid_samples
from ludostat.plans.star import BRIDGE_GAME_GENRES_SQL, DIM_GENRES_SQL
from ludostat.sources.keyed_json import KEYED_RECORDS_SQL


def genre_player_trend(clean: DataFrame, samples: DataFrame) -> DataFrame:
    """Players per genre and week (Monday to Monday, UTC), and the change from the week before.

    A game adds the mean of its valid samples in a week, once to each of its genres.
    """
    day = utc_day()
    weekly = (
        valid_samples(samples)
        .groupBy("game_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(F.avg("players").alias("_players"))
    )
    genres = clean.select("game_id", F.explode(F.array_distinct("genres")).alias("genre_name"))
    trend = (
        weekly.join(genres, "game_id")
        .groupBy("genre_name", "week_start")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("_players").alias("players"))
    )
    weeks = Window.partitionBy("genre_name").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return trend.withColumn("previous_players", F.when(follows, F.lag("players").over(weeks))).withColumn(
        "ratio", F.try_divide("players", "previous_players")
    )


def price_periods(keyed: DataFrame) -> DataFrame:
    """Each game's catalog prices over time: game_id, valid_from, valid_to, price.

    ``keyed`` holds every catalog record with a valid game id. Exports that repeat the
    price before them extend its period; ``valid_to`` is null for the current price.
    """
    accept_repeated_keys(keyed.sparkSession)
    price = text_to_double(scalar_field(F.try_parse_json("record"), "price"))
    versions = (
        keyed.select("game_id", "exported_at", "src_pos", price.alias("price"))
        .groupBy("game_id", "exported_at")
        .agg(F.max_by("price", "src_pos").alias("price"))
    )
    exports = Window.partitionBy("game_id").orderBy("exported_at")
    repeats = F.lag("exported_at").over(exports).isNotNull() & F.lag("price").over(exports).eqNullSafe(F.col("price"))
    starts = versions.withColumn("_repeats", repeats).where("not _repeats")
    return starts.select(
        "game_id",
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(exports).alias("valid_to"),
        "price",
    )


def players_by_price_period(periods: DataFrame, samples: DataFrame) -> DataFrame:
    """Valid samples, mean and greatest players of every game while each price held."""
    inside = (F.col("sampled_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("sampled_at") < F.col("valid_to"))
    )
    played = (
        valid_samples(samples)
        .select("game_id", "sampled_at", "players")
        .join(periods, "game_id")
        .where(inside)
        .groupBy("game_id", "valid_from")
        .agg(
            F.count(F.lit(1)).alias("_samples"),
            F.avg("players").alias("avg_players"),
            F.max("players").alias("max_players"),
        )
    )
    return periods.join(played, ["game_id", "valid_from"], "left").select(
        "game_id",
        "valid_from",
        "valid_to",
        "price",
        F.coalesce("_samples", F.lit(0)).alias("samples"),
        "avg_players",
        "max_players",
    )


# Reference SQL (DuckDB) over the raw tables, used to test the plans above.
GENRE_PLAYER_TREND_SQL = f"""
WITH weekly AS (
  SELECT game_id, CAST(date_trunc('week', timezone('UTC', sampled_at)) AS DATE) AS week_start, avg(players) AS p
  FROM ({VALID_SAMPLES_SQL}) GROUP BY 1, 2),
trend AS (
  SELECT n.genre_name, w.week_start, count(*) AS games, sum(w.p) AS players
  FROM weekly w JOIN ({BRIDGE_GAME_GENRES_SQL}) b USING (game_id) JOIN ({DIM_GENRES_SQL}) n USING (genre_id)
  GROUP BY 1, 2)
SELECT t.genre_name, t.week_start, t.games, t.players, l.players AS previous_players,
       t.players / nullif(l.players, 0) AS ratio
FROM trend t LEFT JOIN trend l ON l.genre_name = t.genre_name AND l.week_start = t.week_start - 7
"""

PLAYERS_BY_PRICE_PERIOD_SQL = f"""
WITH versions AS (
  SELECT game_id, exported_at, {record_price_sql()} AS price FROM ({KEYED_RECORDS_SQL})
  QUALIFY row_number() OVER (PARTITION BY game_id, exported_at ORDER BY src_pos DESC) = 1),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(price) OVER w AS before FROM versions
  WINDOW w AS (PARTITION BY game_id ORDER BY exported_at)),
periods AS (
  SELECT game_id, exported_at AS valid_from, price,
         lead(exported_at) OVER (PARTITION BY game_id ORDER BY exported_at) AS valid_to
  FROM marked WHERE n = 1 OR price IS DISTINCT FROM before)
SELECT p.game_id, p.valid_from, any_value(p.valid_to) AS valid_to, any_value(p.price) AS price,
       count(s.msg_id) AS samples, avg(s.players) AS avg_players, max(s.players) AS max_players
FROM periods p LEFT JOIN ({VALID_SAMPLES_SQL}) s
  ON s.game_id = p.game_id AND s.sampled_at >= p.valid_from AND (p.valid_to IS NULL OR s.sampled_at < p.valid_to)
GROUP BY p.game_id, p.valid_from
"""
