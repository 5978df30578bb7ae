"""The six-game catalog with hand-derived tables and views."""

import pytest
from pyspark.sql import functions as F

from catalog_rows import RESPONSE_SCHEMA, SHARD_SCHEMA, golden_catalog_body, golden_responses, shard_rows
from ludostat.plans import catalog, enrichment, star, views
from ludostat.operators import quality


@pytest.fixture(scope="module")
def tables(spark):
    files = spark.createDataFrame(shard_rows([golden_catalog_body()]), SHARD_SCHEMA)
    t = star.build_star(catalog.clean_catalog(files))
    responses = spark.createDataFrame(golden_responses(), RESPONSE_SCHEMA)
    top = enrichment.top_k_games(t["fact_game_statistics"], 4)
    t["fact_achievements"] = enrichment.fact_achievements(
        top, enrichment.mean_completion(enrichment.final_response(responses))
    )
    t["_top"] = top
    return t


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dim_games(tables):
    got = {r["game_id"]: r["name"] for r in tables["dim_games"].collect()}
    assert len(got) == 6 and got[20] == "Unknown" and got[50] == got[60] == "Twin"


def test_first_seen_dimensions(tables):
    assert rows(tables["dim_developers"], "developer_id", "developer_name") == [
        (1, "Zed Works"), (2, "Acme"), (3, "Unknown"), (4, "Solo")]
    assert rows(tables["dim_publishers"], "publisher_id", "publisher_name") == [
        (1, "Pub B"), (2, "Unknown"), (3, "Pub A")]
    assert [(r[0], str(r[1])) for r in rows(tables["dim_date"], "date_id", "release_date")] == [
        (1, "2008-10-21"), (2, "2015-03-03")]


def test_genres_and_bridge(tables):
    assert rows(tables["dim_genres"], "genre_id", "genre_name") == [
        (1, "Action"), (2, "Indie"), (3, "RPG"), (4, "Unknown")]
    assert rows(tables["bridge_game_genres"], "game_id", "genre_id") == sorted(
        [(30, 3), (30, 1), (10, 1), (20, 4), (40, 2), (50, 2), (60, 3)])


def test_fact(tables):
    got = rows(tables["fact_game_statistics"], "game_id", "developer_id", "publisher_id", "date_id", "discount")
    assert got == sorted([
        (30, 1, 1, 1, 0.35000000000000003), (10, 2, 2, 2, 0.0), (20, 3, 3, 1, 0.0),
        (40, 4, 1, None, 0.5), (50, 2, 3, 2, 0.0), (60, 2, 3, 2, 0.0)])


def test_top_k_and_achievements(tables):
    assert [r["game_id"] for r in tables["_top"].orderBy("rank").collect()] == [30, 40, 10, 20]
    assert rows(tables["fact_achievements"], "game_id", "avg_ach_pct") == [(10, 0.0), (20, 5.0), (30, 25.17)]


def test_dashboard_view(tables):
    got = rows(views.dashboard_view(tables), "game_name", "genres", "avg_ach_pct")
    assert got == sorted([("Alpha", "Action, RPG", 25.17), ("Beta", "Action", 0.0),
                          ("Unknown", "Unknown", 5.0), ("Twin", "Indie, RPG", None)])


def test_genre_view_in_order(tables):
    got = [tuple(r) for r in views.genre_view(tables).collect()]
    assert got[0] == ("Action", 2, 15.0, 1400, 12.585)
    assert got[1] == ("RPG", 2, 11.0, 900, 25.17)
    assert got[2] == ("Indie", 2, 3.5, 700, None)
    assert got[3] == ("Unknown", 1, 0.0, 500, 5.0)


def test_popularity_and_achievements_order(tables):
    names = [r["game_name"] for r in views.popularity_view(tables).collect()]
    assert names[0:2] == ["Alpha", "Delta"] and sorted(names[2:4]) == ["Beta", "Unknown"]
    assert names[4:] == ["Twin", "Twin"]
    got = [(r["game_name"], r["avg_ach_pct"]) for r in views.achievements_view(tables).collect()]
    assert got == [("Alpha", 25.17), ("Unknown", 5.0), ("Beta", 0.0)]


def test_clean_build_passes_checks(tables):
    t = {k: v for k, v in tables.items() if not k.startswith("_")}
    assert quality.check_primary_key(t).count() == 0
    assert quality.check_unique_names(t).count() == 0
    assert quality.check_not_null(t).count() == 0
    assert quality.check_foreign_key(t).count() == 0
    report = quality.integrity_report(t)
    assert report.count() == 30 and report.filter(~F.col("passed")).count() == 0
