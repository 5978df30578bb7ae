"""Views over a built warehouse against DuckDB SQL over the same stored tables."""

import os

import pytest

from ludostat import jobs
from ludostat.plans import views
from ludostat.schemas import LOAD_ORDER
from oracle import same_rows

VIEWS = [
    (views.dashboard_view, views.DASHBOARD_VIEW_SQL),
    (views.genre_view, views.GENRE_VIEW_SQL),
    (views.popularity_view, views.POPULARITY_VIEW_SQL),
    (views.achievements_view, views.ACHIEVEMENTS_VIEW_SQL),
    (views.developer_view, views.DEVELOPER_VIEW_SQL),
    (views.publisher_view, views.PUBLISHER_VIEW_SQL),
    (views.release_year_view, views.RELEASE_YEAR_VIEW_SQL),
    (views.genre_year_trend, views.GENRE_YEAR_TREND_SQL),
    (views.top_games_per_genre, views.TOP_GAMES_PER_GENRE_SQL),
]


@pytest.fixture(scope="module")
def stored(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    built = jobs.warehouse(spark, os.path.join(data_dir, "sf0.01"))
    for name in LOAD_ORDER:
        built[name].write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in LOAD_ORDER}


@pytest.mark.parametrize("build,sql", VIEWS, ids=[v[0].__name__ for v in VIEWS])
def test_view_matches_sql(stored, build, sql):
    folder, tables = stored
    ok, why = same_rows(build(tables), sql, folder, LOAD_ORDER)
    assert ok, why


def test_ordered_views_sort_nulls_first(stored):
    _, tables = stored
    for build, col in ((views.genre_view, "total_peak_ccu"), (views.popularity_view, "peak_ccu"),
                       (views.achievements_view, "avg_ach_pct")):
        values = [r[col] for r in build(tables).select(col).collect()]
        nulls = [v for v in values if v is None]
        rest = [v for v in values if v is not None]
        assert values[: len(nulls)] == nulls and rest == sorted(rest, reverse=True)
