"""Top-k enrichment with achievement completion, replayed from recorded API calls.

The lookups are side effects, so they are recorded once (see ``sources.store_api``)
and everything here derives from that record: the final call per game, its mean
completion, and the achievement fact for the k most played games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.functions.json_values import accept_repeated_keys, mean_completion_pct

DEFAULT_K = 500


def top_k_games(fact: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k games with the highest peak_ccu (nulls last, ties by game_id), ranked.

    ``limit`` after an ordering plans as a per-task top-k followed by one merge of at
    most k rows per task, so the ranking never sorts the whole fact.
    """
    top = fact.select("game_id", "peak_ccu").orderBy(F.desc_nulls_last("peak_ccu"), F.asc("game_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("peak_ccu"), F.asc("game_id")))
    return top.select(rank.cast("int").alias("rank"), F.col("game_id").cast("long"), "peak_ccu")


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per recorded call; replayed log lines repeat the whole row."""
    return responses.dropDuplicates(["request_id"])


def final_response(responses: DataFrame) -> DataFrame:
    """Each game's last call (latest requested_at, then greatest request_id) and call count."""
    calls = distinct_calls(responses)
    last = F.max_by(
        F.struct("request_id", "requested_at", "status", "body", "error"),
        F.struct("requested_at", "request_id"),
    )
    return (
        calls.groupBy("game_id")
        .agg(last.alias("_l"), F.count(F.lit(1)).cast("int").alias("calls"))
        .select(
            F.col("game_id").cast("long").alias("game_id"),
            F.col("_l.request_id").alias("request_id"),
            F.col("_l.requested_at").alias("requested_at"),
            F.col("_l.status").alias("status"),
            F.col("_l.body").alias("body"),
            F.col("_l.error").alias("error"),
            "calls",
        )
    )


def mean_completion(finals: DataFrame) -> DataFrame:
    """Mean completion per game whose final call was not throttled (HTTP 429)."""
    accept_repeated_keys(finals.sparkSession)
    kept = finals.filter(~F.col("status").eqNullSafe(429))
    return kept.select("game_id", mean_completion_pct(F.col("status"), F.col("body")).alias("avg_ach_pct"))


def fact_achievements(top: DataFrame, completion: DataFrame) -> DataFrame:
    """Completion for the top-k games that have a usable final call.

    The top-k side holds at most k rows, so it is broadcast by construction.
    """
    return completion.join(F.broadcast(top.select("game_id")), "game_id", "inner").select(
        "game_id", "avg_ach_pct"
    )


def enrichment_outcomes(responses: DataFrame) -> DataFrame:
    """Calls and games per outcome ("200", "429", ..., or "transport_error")."""

    def outcome(c):
        return F.coalesce(c.cast("string"), F.lit("transport_error"))

    calls = distinct_calls(responses).groupBy(outcome(F.col("status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("calls")
    )
    games = final_response(responses).groupBy(outcome(F.col("status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("games")
    )
    return calls.join(games, "outcome", "left").select(
        "outcome", "calls", F.coalesce("games", F.lit(0).cast("long")).alias("games")
    )


# Reference SQL (DuckDB) over the raw store_responses table, used to test the plans above.
FINAL_RESPONSE_SQL = """
WITH calls AS (SELECT DISTINCT * FROM store_responses),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY requested_at DESC, request_id DESC) AS rn,
         count(*) OVER (PARTITION BY game_id) AS n_calls
  FROM calls)
SELECT game_id, request_id, requested_at, status, body, error, CAST(n_calls AS INTEGER) AS calls
FROM ranked WHERE rn = 1
"""

ENRICHMENT_OUTCOMES_SQL = f"""
WITH calls AS (SELECT DISTINCT * FROM store_responses),
fin AS ({FINAL_RESPONSE_SQL}),
c AS (SELECT coalesce(CAST(status AS VARCHAR), 'transport_error') AS outcome, count(*) AS calls FROM calls GROUP BY 1),
g AS (SELECT coalesce(CAST(status AS VARCHAR), 'transport_error') AS outcome, count(*) AS games FROM fin GROUP BY 1)
SELECT c.outcome, CAST(c.calls AS BIGINT) AS calls, CAST(coalesce(g.games, 0) AS BIGINT) AS games
FROM c LEFT JOIN g USING (outcome)
"""

_PERCENT_SQL = """
CASE
  WHEN json_type(e, '$.percent') IS NULL OR json_type(e, '$.percent') = 'NULL' THEN 0.0
  WHEN json_type(e, '$.percent') = 'BOOLEAN' THEN
    CASE WHEN json_extract_string(e, '$.percent') = 'true' THEN 1.0 ELSE 0.0 END
  WHEN json_type(e, '$.percent') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(e, '$.percent') AS DOUBLE)
  WHEN json_type(e, '$.percent') = 'VARCHAR' THEN
    CASE
      WHEN regexp_full_match(json_extract_string(e, '$.percent'), '\\s*[+-]?[nN][aA][nN]\\s*') THEN CAST('nan' AS DOUBLE)
      WHEN regexp_full_match(json_extract_string(e, '$.percent'),
                             '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
        THEN CAST(trim(json_extract_string(e, '$.percent')) AS DOUBLE)
      ELSE 0.0
    END
  ELSE 0.0
END
"""

MEAN_COMPLETION_SQL = f"""
WITH fin AS ({FINAL_RESPONSE_SQL}),
kept AS (SELECT game_id, status, body FROM fin WHERE status IS NULL OR status <> 429),
shaped AS (
  SELECT game_id,
    CASE WHEN status = 200 AND json_valid(body)
              AND json_type(body, '$.achievementpercentages') = 'OBJECT'
              AND json_type(body, '$.achievementpercentages.achievements') = 'ARRAY'
         THEN json_extract(body, '$.achievementpercentages.achievements[*]') END AS items
  FROM kept),
scored AS (
  SELECT game_id, items,
    CASE WHEN items IS NOT NULL AND len(items) > 0
              AND list_bool_and(list_transform(items, lambda e: json_type(e) = 'OBJECT'))
         THEN list_reduce(list_transform(items, lambda e: {_PERCENT_SQL.strip()}), lambda a, b: a + b) / len(items)
    END AS mean
  FROM shaped)
SELECT game_id,
  CASE WHEN mean IS NULL THEN 0.0
       WHEN isnan(mean) THEN NULL
       ELSE CAST(printf('%.2f', mean) AS DOUBLE) END AS avg_ach_pct
FROM scored
"""


def _catalog_fields_sql() -> str:
    from ludostat.plans.catalog import FILL_UNKNOWN_SQL

    return FILL_UNKNOWN_SQL


TOP_K_GAMES_SQL = f"""
WITH games AS (SELECT game_id, peak_ccu FROM ({_catalog_fields_sql()})),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY peak_ccu DESC NULLS LAST, game_id) AS INTEGER) AS rank, game_id, peak_ccu
  FROM games)
SELECT rank, game_id, peak_ccu FROM ranked WHERE rank <= {DEFAULT_K}
"""

FACT_ACHIEVEMENTS_SQL = f"""
WITH top AS ({TOP_K_GAMES_SQL}), mc AS ({MEAN_COMPLETION_SQL})
SELECT mc.game_id, mc.avg_ach_pct FROM mc JOIN top USING (game_id)
"""
