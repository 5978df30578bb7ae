"""Analytical views over the warehouse tables.

Joins on game_id go first, so the fact, the game dimension, the bridge and the
achievement fact share one hash partitioning; the small dimensions are joined after
a size check. Bridge pairs are de-duplicated before any aggregate, which keeps
"distinct games" exact without a distinct aggregate per genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.schemas import LOAD_ORDER


DASHBOARD_GROUP = [
    "game_name", "developer_name", "publisher_name", "release_date", "release_year", "release_month",
    "release_day", "price", "achievements", "peak_ccu", "average_playtime_forever", "discount", "avg_ach_pct",
]
DASHBOARD_COLUMNS = [
    "game_name", "developer_name", "publisher_name", "release_date", "release_year", "release_month",
    "release_day", "genres", "price", "achievements", "peak_ccu", "average_playtime_forever", "discount",
    "avg_ach_pct",
]


def _games_with_facts(t: dict[str, DataFrame]) -> DataFrame:
    games = t["dim_games"].select("game_id", F.col("name").alias("game_name"))
    return t["fact_game_statistics"].join(games, "game_id", "inner")


def _with_completion(df: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    return df.join(t["fact_achievements"].select("game_id", "avg_ach_pct"), "game_id", "left")


def _game_genres(t: dict[str, DataFrame]) -> DataFrame:
    """Each game once per genre name, also where a name belongs to several ids."""
    named = t["bridge_game_genres"].join(t["dim_genres"], "genre_id", "inner")
    return named.select("game_id", "genre_name").dropDuplicates()


def dashboard_view(t: dict[str, DataFrame]) -> DataFrame:
    """Wide row per group of games equal on the 13 descriptive columns, genres as text.

    Games need resolving developer, publisher and date ids. Games equal on every
    column merge into one row and pool their genres (distinct, code-point order,
    joined by ", "; null when there are none).
    """
    base = _with_completion(_games_with_facts(t), t)
    base = base.join(t["dim_developers"], "developer_id", "inner")
    base = base.join(t["dim_publishers"], "publisher_id", "inner")
    base = base.join(t["dim_date"], "date_id", "inner")
    rows = base.join(_game_genres(t), "game_id", "left")
    genres = F.array_sort(F.collect_set("genre_name"))
    return (
        rows.groupBy(*DASHBOARD_GROUP)
        .agg(genres.alias("_g"))
        .withColumn("genres", F.when(F.size("_g") > 0, F.array_join("_g", ", ")))
        .select(*DASHBOARD_COLUMNS)
    )


def genre_view(t: dict[str, DataFrame]) -> DataFrame:
    """Per genre: distinct games, mean price, total peak players, mean completion."""
    games = _with_completion(_games_with_facts(t), t)
    per_pair = _game_genres(t).join(games, "game_id", "inner")
    return (
        per_pair.groupBy("genre_name")
        .agg(
            F.count(F.lit(1)).alias("game_count"),
            F.avg("price").alias("avg_price"),
            F.sum(F.col("peak_ccu").cast("long")).alias("total_peak_ccu"),
            F.avg("avg_ach_pct").alias("avg_achievement_pct"),
        )
        .orderBy(F.desc_nulls_first("total_peak_ccu"))
    )


def popularity_view(t: dict[str, DataFrame]) -> DataFrame:
    return (
        _games_with_facts(t)
        .select("game_id", "game_name", "peak_ccu", "average_playtime_forever", "price")
        .orderBy(F.desc_nulls_first("peak_ccu"))
    )


def achievements_view(t: dict[str, DataFrame]) -> DataFrame:
    ach = t["fact_achievements"].select("game_id", "avg_ach_pct")
    return (
        _games_with_facts(t)
        .join(ach, "game_id", "inner")
        .select("game_id", "game_name", "avg_ach_pct", "achievements", "average_playtime_forever", "peak_ccu")
        .orderBy(F.desc_nulls_first("avg_ach_pct"))
    )


VIEW_ROW_COLUMNS = ["game_id", *DASHBOARD_COLUMNS, "genre_name", "game_count", "avg_price", "total_peak_ccu", "avg_achievement_pct"]


def analytical_views(t: dict[str, DataFrame]) -> DataFrame:
    """The rows of all four analytical views in one table, told apart by ``view_name``."""
    built = {
        "dashboard_view": dashboard_view(t),
        "genre_view": genre_view(t),
        "popularity_view": popularity_view(t),
        "achievements_view": achievements_view(t),
    }
    named = [rows.withColumn("view_name", F.lit(name)) for name, rows in built.items()]
    together = named[0]
    for rows in named[1:]:
        together = together.unionByName(rows, allowMissingColumns=True)
    return together.select("view_name", *VIEW_ROW_COLUMNS)


def developer_view(t: dict[str, DataFrame]) -> DataFrame:
    facts = _with_completion(t["fact_game_statistics"], t)
    facts = facts.join(t["dim_developers"], "developer_id", "inner")
    return facts.groupBy("developer_name").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("price").alias("avg_price"),
        F.sum(F.col("peak_ccu").cast("long")).alias("total_peak_ccu"),
        F.avg("avg_ach_pct").alias("avg_ach_pct"),
    )


def publisher_view(t: dict[str, DataFrame]) -> DataFrame:
    facts = t["fact_game_statistics"].join(t["dim_publishers"], "publisher_id", "inner")
    return facts.groupBy("publisher_name").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("price").alias("avg_price"),
        F.sum(F.col("peak_ccu").cast("long")).alias("total_peak_ccu"),
        F.avg("discount").alias("avg_discount"),
    )


def release_year_view(t: dict[str, DataFrame]) -> DataFrame:
    facts = t["fact_game_statistics"].join(t["dim_date"].select("date_id", "release_year"), "date_id", "inner")
    priced = F.count("price")
    return facts.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.avg("price").alias("avg_price"),
        F.try_divide(F.count_if(F.col("price") == 0).cast("double"), F.when(priced > 0, priced)).alias("free_share"),
        F.sum(F.col("peak_ccu").cast("long")).alias("total_peak_ccu"),
    )


def genre_year_trend(t: dict[str, DataFrame]) -> DataFrame:
    facts = t["fact_game_statistics"].select("game_id", "date_id", "peak_ccu").join(
        t["dim_date"].select("date_id", "release_year"), "date_id"
    )
    pairs = _game_genres(t).join(facts, "game_id", "inner")
    return pairs.groupBy("genre_name", "release_year").agg(
        F.count(F.lit(1)).alias("game_count"),
        F.sum(F.col("peak_ccu").cast("long")).alias("total_peak_ccu"),
    )


def top_games_per_genre(t: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The n most played games of each genre (peak_ccu desc, nulls last, then game_id).

    A ranking window filtered to rank <= n plans a partial per-group limit before the
    shuffle, so each task sends at most n rows per genre, however large the genre.
    """
    games = _games_with_facts(t).select("game_id", "game_name", "peak_ccu")
    pairs = _game_genres(t).join(games, "game_id", "inner")
    return top_n_per_group(
        pairs, "genre_name", [F.desc_nulls_last("peak_ccu"), F.asc("game_id")], n
    ).select("genre_name", "rank", "game_id", "game_name", "peak_ccu")


def top_n_per_group(df: DataFrame, group: str | list[str], order: list, n: int) -> DataFrame:
    """Rows ranked 1..n inside each group by a total order, with a ``rank`` column."""
    keys = [group] if isinstance(group, str) else group
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= n)


# Reference SQL (DuckDB) for the views, over the eight warehouse tables, used in tests.
GAME_GENRE_NAMES_SQL = """
SELECT DISTINCT b.game_id, n.genre_name
FROM bridge_game_genres b JOIN dim_genres n ON n.genre_id = b.genre_id
"""

DASHBOARD_VIEW_SQL = f"""
WITH rows AS (
  SELECT g.name AS game_name, dv.developer_name, pb.publisher_name, dt.release_date, dt.release_year,
         dt.release_month, dt.release_day, f.price, f.achievements, f.peak_ccu,
         f.average_playtime_forever, f.discount, ac.avg_ach_pct, gg.genre_name
  FROM fact_game_statistics f
  JOIN dim_games g USING (game_id)
  JOIN dim_developers dv USING (developer_id)
  JOIN dim_publishers pb USING (publisher_id)
  JOIN dim_date dt USING (date_id)
  LEFT JOIN fact_achievements ac USING (game_id)
  LEFT JOIN ({GAME_GENRE_NAMES_SQL}) gg USING (game_id))
SELECT game_name, developer_name, publisher_name, release_date, release_year, release_month, release_day,
       string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres,
       price, achievements, peak_ccu, average_playtime_forever, discount, avg_ach_pct
FROM rows
GROUP BY game_name, developer_name, publisher_name, release_date, release_year, release_month, release_day,
         price, achievements, peak_ccu, average_playtime_forever, discount, avg_ach_pct
"""

GENRE_VIEW_SQL = f"""
SELECT gg.genre_name, count(*) AS game_count, avg(f.price) AS avg_price,
       CAST(sum(f.peak_ccu) AS BIGINT) AS total_peak_ccu, avg(ac.avg_ach_pct) AS avg_achievement_pct
FROM ({GAME_GENRE_NAMES_SQL}) gg
JOIN dim_games g USING (game_id)
JOIN fact_game_statistics f USING (game_id)
LEFT JOIN fact_achievements ac USING (game_id)
GROUP BY gg.genre_name
"""

POPULARITY_VIEW_SQL = """
SELECT f.game_id, g.name AS game_name, f.peak_ccu, f.average_playtime_forever, f.price
FROM fact_game_statistics f JOIN dim_games g USING (game_id)
"""

ACHIEVEMENTS_VIEW_SQL = """
SELECT f.game_id, g.name AS game_name, ac.avg_ach_pct, f.achievements, f.average_playtime_forever, f.peak_ccu
FROM fact_game_statistics f JOIN dim_games g USING (game_id) JOIN fact_achievements ac USING (game_id)
"""

_ALL_VIEWS_SQL = "\nUNION ALL BY NAME\n".join(
    f"SELECT '{name}' AS view_name, * FROM ({sql})"
    for name, sql in [
        ("dashboard_view", DASHBOARD_VIEW_SQL),
        ("genre_view", GENRE_VIEW_SQL),
        ("popularity_view", POPULARITY_VIEW_SQL),
        ("achievements_view", ACHIEVEMENTS_VIEW_SQL),
    ]
)
# The same over the tables of a stored warehouse.
ANALYTICAL_VIEWS_SQL = (
    "WITH " + ", ".join(f"{t} AS (SELECT * FROM stored_{t})" for t in LOAD_ORDER) + f"\n{_ALL_VIEWS_SQL}"
)

DEVELOPER_VIEW_SQL = """
SELECT dv.developer_name, count(*) AS game_count, avg(f.price) AS avg_price,
       CAST(sum(f.peak_ccu) AS BIGINT) AS total_peak_ccu, avg(ac.avg_ach_pct) AS avg_ach_pct
FROM fact_game_statistics f JOIN dim_developers dv USING (developer_id)
LEFT JOIN fact_achievements ac USING (game_id)
GROUP BY dv.developer_name
"""

PUBLISHER_VIEW_SQL = """
SELECT pb.publisher_name, count(*) AS game_count, avg(f.price) AS avg_price,
       CAST(sum(f.peak_ccu) AS BIGINT) AS total_peak_ccu, avg(f.discount) AS avg_discount
FROM fact_game_statistics f JOIN dim_publishers pb USING (publisher_id)
GROUP BY pb.publisher_name
"""

RELEASE_YEAR_VIEW_SQL = """
SELECT dt.release_year, count(*) AS game_count, avg(f.price) AS avg_price,
       CASE WHEN count(f.price) > 0
            THEN CAST(count(*) FILTER (WHERE f.price = 0) AS DOUBLE) / count(f.price) END AS free_share,
       CAST(sum(f.peak_ccu) AS BIGINT) AS total_peak_ccu
FROM fact_game_statistics f JOIN dim_date dt USING (date_id)
GROUP BY dt.release_year
"""

GENRE_YEAR_TREND_SQL = f"""
SELECT gg.genre_name, dt.release_year, count(*) AS game_count, CAST(sum(f.peak_ccu) AS BIGINT) AS total_peak_ccu
FROM ({GAME_GENRE_NAMES_SQL}) gg
JOIN fact_game_statistics f USING (game_id)
JOIN dim_date dt USING (date_id)
GROUP BY gg.genre_name, dt.release_year
"""

TOP_GAMES_PER_GENRE_SQL = f"""
WITH ranked AS (
  SELECT gg.genre_name, f.game_id, g.name AS game_name, f.peak_ccu,
         row_number() OVER (PARTITION BY gg.genre_name ORDER BY f.peak_ccu DESC NULLS LAST, f.game_id) AS rank
  FROM ({GAME_GENRE_NAMES_SQL}) gg JOIN dim_games g USING (game_id) JOIN fact_game_statistics f USING (game_id))
SELECT genre_name, CAST(rank AS INTEGER) AS rank, game_id, game_name, peak_ccu FROM ranked WHERE rank <= 10
"""


def _warehouse_from_raw_sql() -> str:
    """CTEs that define the eight warehouse tables from the raw tables, for the SQL above."""
    from ludostat.plans import catalog, enrichment, star

    return f"""
WITH dim_games AS (SELECT game_id, name, required_age, about_the_game FROM ({catalog.FILL_UNKNOWN_SQL})),
dim_developers AS ({star.DIM_DEVELOPERS_SQL}),
dim_publishers AS ({star.DIM_PUBLISHERS_SQL}),
dim_date AS ({star.DIM_DATE_SQL}),
dim_genres AS ({star.DIM_GENRES_SQL}),
bridge_game_genres AS ({star.BRIDGE_GAME_GENRES_SQL}),
fact_game_statistics AS ({star.FACT_GAME_STATISTICS_SQL}),
fact_achievements AS ({enrichment.FACT_ACHIEVEMENTS_SQL})"""


def from_raw_tables(view_sql: str) -> str:
    """A view's SQL run over warehouse tables derived in SQL from the raw tables."""
    return f"{_warehouse_from_raw_sql()},\nresult AS ({view_sql})\nSELECT * FROM result"


DIM_GAMES_SQL = from_raw_tables("SELECT * FROM dim_games")
DASHBOARD_VIEW_FROM_RAW_SQL = from_raw_tables(DASHBOARD_VIEW_SQL)
GENRE_VIEW_FROM_RAW_SQL = from_raw_tables(GENRE_VIEW_SQL)
POPULARITY_VIEW_FROM_RAW_SQL = from_raw_tables(POPULARITY_VIEW_SQL)
ACHIEVEMENTS_VIEW_FROM_RAW_SQL = from_raw_tables(ACHIEVEMENTS_VIEW_SQL)
DEVELOPER_VIEW_FROM_RAW_SQL = from_raw_tables(DEVELOPER_VIEW_SQL)
PUBLISHER_VIEW_FROM_RAW_SQL = from_raw_tables(PUBLISHER_VIEW_SQL)
RELEASE_YEAR_VIEW_FROM_RAW_SQL = from_raw_tables(RELEASE_YEAR_VIEW_SQL)
GENRE_YEAR_TREND_FROM_RAW_SQL = from_raw_tables(GENRE_YEAR_TREND_SQL)
TOP_GAMES_PER_GENRE_FROM_RAW_SQL = from_raw_tables(TOP_GAMES_PER_GENRE_SQL)
