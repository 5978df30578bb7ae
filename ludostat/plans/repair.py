"""Repairing a stored warehouse that repeated appending loads left with double names and lost references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.plans import refresh
from ludostat.schemas import UNIQUE_NAMES

# The dimensions a game refers to, by the column that holds the reference.
GAME_REFERENCES = {"developer_id": "dim_developers", "publisher_id": "dim_publishers", "date_id": "dim_date"}


def kept_ids(dim: DataFrame, key: str, name: str | None) -> DataFrame:
    """``key, _kept``: for every id of a dimension the id that stays, the smallest of those with exactly its name."""
    if name is None:
        return dim.select(key, F.col(key).alias("_kept")).distinct()
    smallest = dim.groupBy(name).agg(F.min(key).alias("_kept"))
    return dim.join(smallest, name).groupBy(key).agg(F.min("_kept").alias("_kept"))


def _marked(rows: DataFrame, games: DataFrame) -> DataFrame:
    return rows.join(games.select("game_id", F.lit(True).alias("_game")), "game_id", "left")


def repaired_tables(tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """The eight repaired tables, and the rows set aside as (table_name, game_id, genre_id, reason).

    References to a repeated name lead to its smallest id; references to nothing become null. Facts
    and genre links whose game is gone, and links whose genre is gone, are set aside.
    """
    keys = {t: tables[t].columns[0] for t in [*UNIQUE_NAMES, "dim_date"]}
    ids = {t: refresh.kept(kept_ids(tables[t], key, UNIQUE_NAMES.get(t)), f"ids-{t}") for t, key in keys.items()}
    out = {"dim_games": tables["dim_games"], "dim_date": tables["dim_date"]}
    for t in UNIQUE_NAMES:
        out[t] = tables[t].join(ids[t].where(f"{keys[t]} = _kept").select(keys[t]), keys[t], "left_semi")

    games = tables["dim_games"].select("game_id").distinct()
    facts = _marked(tables["fact_game_statistics"], games)
    for column, t in GAME_REFERENCES.items():
        facts = facts.join(ids[t], column, "left").withColumn(column, F.col("_kept")).drop("_kept")
    completion = _marked(tables["fact_achievements"], games)
    links = _marked(tables["bridge_game_genres"], games).join(ids["dim_genres"], "genre_id", "left")

    out["fact_game_statistics"] = facts.where("_game").select(*tables["fact_game_statistics"].columns)
    out["fact_achievements"] = completion.where("_game").select(*tables["fact_achievements"].columns)
    out["bridge_game_genres"] = (
        links.where("_game and _kept is not null").select("game_id", F.col("_kept").alias("genre_id")).distinct()
    )
    no_genre = F.lit(None).cast("long").alias("genre_id")
    lost = [
        rows.where("_game is null").select(F.lit(t).alias("table_name"), "game_id", no_genre, F.lit("lost_game").alias("reason"))
        for t, rows in (("fact_game_statistics", facts), ("fact_achievements", completion))
    ]
    reason = F.when(F.col("_game").isNull(), "lost_game").otherwise("lost_genre").alias("reason")
    lost_links = links.where("_game is null or _kept is null").select(
        F.lit("bridge_game_genres").alias("table_name"), "game_id", F.col("genre_id").cast("long"), reason
    )
    return out, lost[0].unionByName(lost[1]).unionByName(lost_links)


def repair_warehouse(wh: refresh.Warehouse, tables: dict[str, DataFrame], run_id: str) -> DataFrame:
    """Repair ``tables``, check the result and publish it as one switch; each game's references after it.

    The rows set aside are staged with the run as ``lost_references``. Tables that still fail a check
    raise ``IntegrityError``, and what was published before stays.
    """
    repaired, lost = repaired_tables(tables)
    for t, df in repaired.items():
        wh.stage(run_id, t, df)
    wh.stage(run_id, "lost_references", lost)
    refresh.integrity_gate(wh, run_id)
    refresh.warehouse_reload(wh, run_id)
    return game_references(wh.current_tables())


def game_references(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per game of the fact: its three ids, its genres' ids in order and its mean completion."""
    genres = tables["bridge_game_genres"].groupBy("game_id").agg(F.array_sort(F.collect_set(F.col("genre_id").cast("long"))).alias("genre_ids"))
    return (
        tables["fact_game_statistics"]
        .join(genres, "game_id", "left")
        .join(tables["fact_achievements"], "game_id", "left")
        .select(
            "game_id",
            *[F.col(c).cast("long").alias(c) for c in GAME_REFERENCES],
            F.coalesce("genre_ids", F.expr("cast(array() as array<bigint>)")).alias("genre_ids"),
            "avg_ach_pct",
        )
    )


# Reference SQL (DuckDB) for the repaired references over the stored tables.
REPAIRED_REFERENCES_SQL = """
WITH developers AS (SELECT developer_id AS id, min(developer_id) OVER (PARTITION BY developer_name) AS new_id FROM stored_dim_developers),
publishers AS (SELECT publisher_id AS id, min(publisher_id) OVER (PARTITION BY publisher_name) AS new_id FROM stored_dim_publishers),
genres AS (SELECT genre_id AS id, min(genre_id) OVER (PARTITION BY genre_name) AS new_id FROM stored_dim_genres),
links AS (SELECT b.game_id, list_sort(list(DISTINCT g.new_id)) AS genre_ids
  FROM stored_bridge_game_genres b JOIN genres g ON g.id = b.genre_id GROUP BY b.game_id)
SELECT f.game_id, d.new_id AS developer_id, p.new_id AS publisher_id, t.date_id AS date_id,
       coalesce(l.genre_ids, CAST([] AS BIGINT[])) AS genre_ids, a.avg_ach_pct
FROM stored_fact_game_statistics f
SEMI JOIN stored_dim_games s ON s.game_id = f.game_id
LEFT JOIN developers d ON d.id = f.developer_id
LEFT JOIN publishers p ON p.id = f.publisher_id
LEFT JOIN stored_dim_date t ON t.date_id = f.date_id
LEFT JOIN links l ON l.game_id = f.game_id
LEFT JOIN stored_fact_achievements a ON a.game_id = f.game_id
"""
