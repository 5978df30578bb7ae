"""The whole warehouse from one record per game and the recorded API calls."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludostat.plans import catalog, enrichment, star


def warehouse_from_versions(
    versions: DataFrame, responses: DataFrame, k: int = enrichment.DEFAULT_K
) -> dict[str, DataFrame]:
    """Clean (game_id, src_pos, record) rows, model the star, and add the achievement fact.

    ``responses`` needs game_id, status and body, plus request_id and requested_at
    when a game may have several calls.
    """
    tables = star.build_star(catalog.clean_versions(versions))
    top = enrichment.top_k_games(tables["fact_game_statistics"], k)
    finals = enrichment.final_response(responses)
    tables["fact_achievements"] = enrichment.fact_achievements(top, enrichment.mean_completion(finals))
    return tables
