"""Price versus players: correlation, a least-squares line and price bands.

All three are single aggregation passes over the game fact; the moments combine
map-side, so the result costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.plans.views import from_raw_tables


def _pairs(fact: DataFrame) -> DataFrame:
    return fact.select(F.col("price").alias("x"), F.col("peak_ccu").cast("double").alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )


def price_vs_players(fact: DataFrame) -> DataFrame:
    """Pearson correlation of price and peak_ccu over games with both; null when undefined."""
    m = _pairs(fact).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("x", "y").alias("cov"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
    )
    denom = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("sx") * F.col("sy"))
    corr = F.when(F.col("n") >= 2, F.try_divide(F.col("cov"), denom))
    return m.select("n", corr.alias("corr"))


def players_price_fit(fact: DataFrame) -> DataFrame:
    """Ordinary least squares peak_ccu = intercept + slope * price, with its r2."""
    m = _pairs(fact).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    fit = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    intercept = F.when(fit, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx"))
    r2 = F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return m.select("n", slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))


PRICE_BANDS = ["free", "under_5", "5_to_10", "10_to_20", "20_to_40", "40_plus", "unknown"]


def price_band(price):
    return (
        F.when(price.isNull(), "unknown")
        .when(price == 0, "free")
        .when(price < 5, "under_5")
        .when(price < 10, "5_to_10")
        .when(price < 20, "10_to_20")
        .when(price < 40, "20_to_40")
        .otherwise("40_plus")
    )


def price_band_players(fact: DataFrame) -> DataFrame:
    """Games, mean and total peak players, and share with zero peak, per price band.

    Negative prices have no band of their own and fall under "under_5".
    """
    peak = F.col("peak_ccu")
    return fact.groupBy(price_band(F.col("price")).alias("band")).agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(peak).alias("avg_peak_ccu"),
        F.sum(peak.cast("long")).alias("total_peak_ccu"),
        F.try_divide(F.count_if(peak == 0).cast("double"), F.when(F.count(peak) > 0, F.count(peak))).alias(
            "share_zero_peak"
        ),
    )


# Reference SQL (DuckDB) over a fact_game_statistics table, used to test the plans above.
PRICE_VS_PLAYERS_SQL = """
WITH p AS (SELECT price AS x, CAST(peak_ccu AS DOUBLE) AS y FROM fact_game_statistics
           WHERE price IS NOT NULL AND peak_ccu IS NOT NULL),
m AS (SELECT count(*) AS n, covar_samp(x, y) AS c, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM p)
SELECT CAST(n AS BIGINT) AS n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS corr FROM m
"""

PLAYERS_PRICE_FIT_SQL = """
WITH p AS (SELECT price AS x, CAST(peak_ccu AS DOUBLE) AS y FROM fact_game_statistics
           WHERE price IS NOT NULL AND peak_ccu IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
      FROM p)
SELECT CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
"""

PRICE_BAND_PLAYERS_SQL = """
WITH b AS (
  SELECT CASE WHEN price IS NULL THEN 'unknown' WHEN price = 0 THEN 'free' WHEN price < 5 THEN 'under_5'
              WHEN price < 10 THEN '5_to_10' WHEN price < 20 THEN '10_to_20' WHEN price < 40 THEN '20_to_40'
              ELSE '40_plus' END AS band, peak_ccu
  FROM fact_game_statistics)
SELECT band, count(*) AS games, avg(peak_ccu) AS avg_peak_ccu, CAST(sum(peak_ccu) AS BIGINT) AS total_peak_ccu,
       CASE WHEN count(peak_ccu) > 0
            THEN CAST(count(*) FILTER (WHERE peak_ccu = 0) AS DOUBLE) / count(peak_ccu) END AS share_zero_peak
FROM b GROUP BY band
"""

PRICE_VS_PLAYERS_FROM_RAW_SQL = from_raw_tables(PRICE_VS_PLAYERS_SQL)
PLAYERS_PRICE_FIT_FROM_RAW_SQL = from_raw_tables(PLAYERS_PRICE_FIT_SQL)
PRICE_BAND_PLAYERS_FROM_RAW_SQL = from_raw_tables(PRICE_BAND_PLAYERS_SQL)
