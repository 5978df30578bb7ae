"""The star schema built from the cleaned catalog: five dimensions, a bridge and a fact.

Dimension ids are dense 1..n. Developers, publishers and dates are numbered by first
appearance (the smallest src_pos of a game holding the value), genres alphabetically
by code point. Distinct values are found with map-side combining aggregations, so a
value shared by a large share of games (a prolific developer, "Unknown") never
gathers its games in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.operators.numbering import dense_number, dense_number_by_position
from ludostat.sources.files import is_committed, kept, list_folders, new_folder, write_table

STAR_TABLES = [
    "dim_games",
    "dim_developers",
    "dim_publishers",
    "dim_date",
    "dim_genres",
    "bridge_game_genres",
    "fact_game_statistics",
]


def dim_games(clean: DataFrame) -> DataFrame:
    return clean.select("game_id", "name", "required_age", "about_the_game")


def first_seen_dimension(clean: DataFrame, value: str, id_col: str, name_col: str) -> DataFrame:
    """Distinct non-null values of ``value``, numbered by their first src_pos.

    First positions are unique integers, so position buckets number them exactly.
    """
    firsts = clean.filter(F.col(value).isNotNull()).groupBy(value).agg(F.min("src_pos").alias("_first"))
    numbered = dense_number_by_position(firsts, "_first", id_col)
    return numbered.select(id_col, F.col(value).alias(name_col))


def dim_developers(clean: DataFrame) -> DataFrame:
    return first_seen_dimension(clean, "developer_name", "developer_id", "developer_name")


def dim_publishers(clean: DataFrame) -> DataFrame:
    return first_seen_dimension(clean, "publisher_name", "publisher_id", "publisher_name")


def dim_date(clean: DataFrame) -> DataFrame:
    d = first_seen_dimension(clean, "release_date", "date_id", "release_date")
    return d.select(
        "date_id",
        "release_date",
        F.year("release_date").alias("release_year"),
        F.month("release_date").alias("release_month"),
        F.dayofmonth("release_date").alias("release_day"),
    )


def _game_genres(clean: DataFrame) -> DataFrame:
    """Distinct (game_id, genre_name) pairs; each game's list is de-duplicated in place."""
    return clean.select("game_id", F.explode(F.array_distinct("genres")).alias("genre_name")).filter(
        F.col("genre_name").isNotNull()
    )


def dim_genres(clean: DataFrame) -> DataFrame:
    names = _game_genres(clean).select("genre_name").distinct()
    return dense_number(names, ["genre_name"], "genre_id").select("genre_id", "genre_name")


def bridge_game_genres(clean: DataFrame, genres: DataFrame) -> DataFrame:
    return _game_genres(clean).join(genres, "genre_name", "inner").select("game_id", "genre_id")


def fact_game_statistics(
    clean: DataFrame, developers: DataFrame, publishers: DataFrame, dates: DataFrame
) -> DataFrame:
    f = clean.select(
        "game_id", "developer_name", "publisher_name", "release_date", "price", "achievements",
        "peak_ccu", "average_playtime_forever", "discount",
    )
    f = f.join(developers, "developer_name", "left")
    f = f.join(publishers, "publisher_name", "left")
    f = f.join(dates.select("release_date", "date_id"), "release_date", "left")
    return f.select(
        "game_id",
        "developer_id",
        "publisher_id",
        "date_id",
        "price",
        "achievements",
        "peak_ccu",
        "average_playtime_forever",
        (F.col("discount") * F.lit(0.01)).alias("discount"),
    )


def build_star(clean: DataFrame) -> dict[str, DataFrame]:
    """All seven tables from one cleaned catalog.

    The cleaned catalog feeds every table, so it is stored once and each table reads only
    its columns; the small dimensions are worked out again where the fact needs them.
    """
    clean = kept(clean, "clean-catalog")
    developers = dim_developers(clean)
    publishers = dim_publishers(clean)
    dates = dim_date(clean)
    genres = dim_genres(clean)
    return {
        "dim_games": dim_games(clean),
        "dim_developers": developers,
        "dim_publishers": publishers,
        "dim_date": dates,
        "dim_genres": genres,
        "bridge_game_genres": bridge_game_genres(clean, genres),
        "fact_game_statistics": fact_game_statistics(clean, developers, publishers, dates),
    }


def extend_first_seen_dimension(
    stored: DataFrame, clean: DataFrame, value: str, id_col: str, name_col: str
) -> DataFrame:
    """Add the new catalog's unseen values to a stored dimension, keeping stored ids.

    New values take ids m+1, m+2, ... (m the largest stored id) in order of their first
    src_pos in the new catalog; stored values keep their ids even when unused now.
    """
    firsts = clean.filter(F.col(value).isNotNull()).groupBy(F.col(value).alias(name_col)).agg(
        F.min("src_pos").alias("_first")
    )
    unseen = firsts.join(stored.select(name_col), name_col, "left_anti")
    numbered = dense_number_by_position(unseen, "_first", "_n")
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_m")).withColumn("_one", F.lit(1))
    added = (
        numbered.withColumn("_one", F.lit(1))
        .join(F.broadcast(top), "_one")
        .select((F.col("_m") + F.col("_n")).cast("int").alias(id_col), name_col)
    )
    return stored.select(F.col(id_col).cast("int").alias(id_col), name_col).unionByName(added)


def merge_into_dimension(folder: str, clean: DataFrame, value: str, id_col: str, name_col: str) -> DataFrame:
    """Add the catalog's new names to the dimension stored in ``folder``, which may not exist yet; all its rows.

    Only the new rows are written, as one commit, so ids never change and a repeated or stopped
    merge adds each name once.
    """
    spark = clean.sparkSession

    def stored() -> DataFrame:
        commits = [f"{folder}/{name}" for name in list_folders(spark, folder) if is_committed(spark, f"{folder}/{name}")]
        schema = f"{id_col} int, `{name_col}` string"
        return spark.read.schema(schema).parquet(*commits) if commits else spark.createDataFrame([], schema)

    before = stored()
    merged = extend_first_seen_dimension(before, clean, value, id_col, name_col)
    added = kept(merged.join(before.select(id_col), id_col, "left_anti"), "new-names")
    if not added.isEmpty():
        write_table(added, new_folder(folder, "names"))
    return stored()


# Reference SQL (DuckDB) over the raw catalog_shards table, used to test the star schema.
def _clean_core_sql() -> str:
    from ludostat.plans.catalog import CLEAN_CORE_SQL

    return CLEAN_CORE_SQL


DIM_DEVELOPERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS developer_id, developer_name
FROM ({_clean_core_sql()}) GROUP BY developer_name
"""

DIM_PUBLISHERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS publisher_id, publisher_name
FROM ({_clean_core_sql()}) GROUP BY publisher_name
"""

DIM_DATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min(src_pos)) AS INTEGER) AS date_id, release_date,
       CAST(year(release_date) AS INTEGER) AS release_year, CAST(month(release_date) AS INTEGER) AS release_month,
       CAST(day(release_date) AS INTEGER) AS release_day
FROM ({_clean_core_sql()}) WHERE release_date IS NOT NULL GROUP BY release_date
"""

DIM_GENRES_SQL = f"""
WITH names AS (SELECT DISTINCT unnest(genres) AS genre_name FROM ({_clean_core_sql()}))
SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS genre_id, genre_name FROM names
"""

BRIDGE_GAME_GENRES_SQL = f"""
WITH pairs AS (SELECT DISTINCT game_id, unnest(genres) AS genre_name FROM ({_clean_core_sql()}))
SELECT p.game_id, g.genre_id FROM pairs p JOIN ({DIM_GENRES_SQL}) g USING (genre_name)
"""

FACT_GAME_STATISTICS_SQL = f"""
SELECT c.game_id, dv.developer_id, pb.publisher_id, dt.date_id, c.price, c.achievements, c.peak_ccu,
       c.average_playtime_forever, c.discount * 0.01::DOUBLE AS discount
FROM ({_clean_core_sql()}) c
LEFT JOIN ({DIM_DEVELOPERS_SQL}) dv USING (developer_name)
LEFT JOIN ({DIM_PUBLISHERS_SQL}) pb USING (publisher_name)
LEFT JOIN ({DIM_DATE_SQL}) dt USING (release_date)
"""
