"""Queries against their DuckDB reference SQL on the sf0.01 tables."""

import os

import pytest

from ludostat import jobs
from ludostat.operators import quality
from ludostat.plans import analysis, catalog, ccu, enrichment, repair, star, trends, views
from ludostat.schemas import LOAD_ORDER
from ludostat.sources import keyed_json
from oracle import same_rows

CASES = [
    (jobs.ccu_daily_peaks, ccu.DAILY_PEAKS_SQL, ["ccu_samples"]),
    (jobs.ccu_sample_quality, ccu.SAMPLE_QUALITY_SQL, ["ccu_samples"]),
    (jobs.ccu_top_games_daily, ccu.TOP_GAMES_DAILY_SQL, ["ccu_samples"]),
    (jobs.approx_daily_active_games, ccu.DAILY_ACTIVE_GAMES_SQL, ["ccu_samples"]),
    (jobs.approx_heavy_games, ccu.HEAVY_GAMES_SQL, ["ccu_samples"]),
    (jobs.final_response, enrichment.FINAL_RESPONSE_SQL, ["store_responses"]),
    (jobs.enrichment_outcomes, enrichment.ENRICHMENT_OUTCOMES_SQL, ["store_responses"]),
    (jobs.mean_completion, enrichment.MEAN_COMPLETION_SQL, ["store_responses"]),
    (jobs.top_k_games, enrichment.TOP_K_GAMES_SQL, ["catalog_shards"]),
    (jobs.fact_achievements, enrichment.FACT_ACHIEVEMENTS_SQL, ["catalog_shards", "store_responses"]),
    (jobs.scan_keyed_json, keyed_json.SCAN_KEYED_JSON_SQL, ["catalog_shards"]),
    (jobs.latest_game_versions, keyed_json.LATEST_GAME_VERSIONS_SQL, ["catalog_shards"]),
    (jobs.game_key_column, keyed_json.GAME_KEY_COLUMN_SQL, ["catalog_shards"]),
    (jobs.fill_unknown, catalog.FILL_UNKNOWN_SQL, ["catalog_shards"]),
    (jobs.zero_scores_to_null, catalog.ZERO_SCORES_TO_NULL_SQL, ["catalog_shards"]),
    (jobs.parse_release_date, catalog.PARSE_RELEASE_DATE_SQL, ["catalog_shards"]),
    (jobs.clean_list_fields, catalog.CLEAN_LIST_FIELDS_SQL, ["catalog_shards"]),
    (jobs.first_developer_publisher, catalog.FIRST_DEVELOPER_PUBLISHER_SQL, ["catalog_shards"]),
    (jobs.dim_developers, star.DIM_DEVELOPERS_SQL, ["catalog_shards"]),
    (jobs.dim_publishers, star.DIM_PUBLISHERS_SQL, ["catalog_shards"]),
    (jobs.dim_date, star.DIM_DATE_SQL, ["catalog_shards"]),
    (jobs.dim_genres, star.DIM_GENRES_SQL, ["catalog_shards"]),
    (jobs.bridge_game_genres, star.BRIDGE_GAME_GENRES_SQL, ["catalog_shards"]),
    (jobs.fact_game_statistics, star.FACT_GAME_STATISTICS_SQL, ["catalog_shards"]),
    (jobs.dim_games, views.DIM_GAMES_SQL, ["catalog_shards", "store_responses"]),
    (jobs.clean_catalog, catalog.CLEAN_CATALOG_SQL, ["catalog_shards"]),
    (jobs.head_rows, catalog.HEAD_ROWS_SQL, ["catalog_shards"]),
    (jobs.null_counts, catalog.NULL_COUNTS_SQL, ["catalog_shards"]),
    (jobs.null_fractions, catalog.NULL_FRACTIONS_SQL, ["catalog_shards"]),
    (jobs.peak_ccu_merge, ccu.PEAK_CCU_MERGE_SQL, ["catalog_shards", "ccu_samples"]),
    (jobs.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL, ["catalog_shards", "store_responses"]),
    (jobs.check_unique_names, quality.CHECK_UNIQUE_NAMES_SQL, ["catalog_shards", "store_responses"]),
    (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL, ["catalog_shards", "store_responses"]),
    (jobs.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL, ["catalog_shards", "store_responses"]),
    (jobs.warehouse_integrity_report, quality.WAREHOUSE_INTEGRITY_REPORT_SQL, ["catalog_shards", "store_responses"]),
    (jobs.genre_view, views.GENRE_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.dashboard_view, views.DASHBOARD_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.popularity_view, views.POPULARITY_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.achievements_view, views.ACHIEVEMENTS_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.developer_view, views.DEVELOPER_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.publisher_view, views.PUBLISHER_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.release_year_view, views.RELEASE_YEAR_VIEW_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.genre_year_trend, views.GENRE_YEAR_TREND_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.top_games_per_genre, views.TOP_GAMES_PER_GENRE_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.price_vs_players, analysis.PRICE_VS_PLAYERS_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.players_price_fit, analysis.PLAYERS_PRICE_FIT_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.price_band_players, analysis.PRICE_BAND_PLAYERS_FROM_RAW_SQL, ["catalog_shards", "store_responses"]),
    (jobs.genre_player_trend, trends.GENRE_PLAYER_TREND_SQL, ["catalog_shards", "ccu_samples"]),
    (jobs.players_by_price_period, trends.PLAYERS_BY_PRICE_PERIOD_SQL, ["catalog_shards", "ccu_samples"]),
    (jobs.stored_warehouse_views, views.ANALYTICAL_VIEWS_SQL, [f"stored_{t}" for t in LOAD_ORDER]),
    (jobs.warehouse_repair, repair.REPAIRED_REFERENCES_SQL, [f"stored_{t}" for t in LOAD_ORDER]),
    (jobs.catalog_quarantine, keyed_json.CATALOG_QUARANTINE_SQL, ["catalog_shards"]),
    (jobs.orphan_references, ccu.ORPHAN_REFERENCES_SQL, ["catalog_shards", "store_responses", "ccu_samples"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql, tables):
    root = os.path.join(data_dir, scale)
    ok, why = same_rows(job(spark, root), sql, root, tables)
    assert ok, why
