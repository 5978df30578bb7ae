"""The refresh: repeatable, resumable, and never publishing a failed build."""

import pytest

from catalog_rows import RESPONSE_SCHEMA, SHARD_SCHEMA, golden_catalog_body, golden_responses, shard_rows
from ludostat.plans import refresh


def _inputs(spark):
    files = spark.createDataFrame(shard_rows([golden_catalog_body()]), SHARD_SCHEMA)
    responses = spark.createDataFrame(golden_responses(), RESPONSE_SCHEMA)
    return files, responses


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in df.collect()) for t, df in wh.current_tables().items()}


def test_refresh_twice_and_resume(spark, tmp_path):
    files, responses = _inputs(spark)
    wh = refresh.Warehouse(spark, str(tmp_path / "a"))
    report = [tuple(r) for r in refresh.full_refresh(wh, files, responses, "2026-11-01", k=4).collect()]
    assert [r[2] for r in report] == ["loaded"] * 8
    assert dict((r[0], r[3]) for r in report)["fact_achievements"] == 3
    first = _snapshot(wh)
    again = refresh.Warehouse(spark, str(tmp_path / "a"))
    refresh.full_refresh(again, files, responses, "2026-11-02", k=4)
    assert _snapshot(again) == first
    assert spark.table("genre_view").count() == 4

    stopped = refresh.Warehouse(spark, str(tmp_path / "b"))
    refresh.full_refresh(stopped, files, responses, "2026-11-01", k=4, stop_after="achievement_enrichment")
    assert stopped.manifest_versions() == []
    resumed = [tuple(r) for r in refresh.full_refresh(stopped, files, responses, "2026-11-01", k=4).collect()]
    assert resumed == report and _snapshot(stopped) == first


def test_failed_check_keeps_previous_tables(spark, tmp_path):
    files, responses = _inputs(spark)
    wh = refresh.Warehouse(spark, str(tmp_path / "c"))
    refresh.full_refresh(wh, files, responses, "v1", k=4)
    before = _snapshot(wh)
    # A genre table with a repeated id, staged before the build so the build reuses it.
    dup = spark.createDataFrame([(1, "Action"), (1, "RPG")], "genre_id int, genre_name string")
    wh.stage("v2", "dim_genres", dup)
    with pytest.raises(refresh.IntegrityError):
        refresh.full_refresh(wh, files, responses, "v2", k=4)
    assert wh.manifest_versions() == ["v1"]
    assert _snapshot(wh) == before


def test_reload_aborts_on_missing_table(spark, tmp_path):
    files, responses = _inputs(spark)
    wh = refresh.Warehouse(spark, str(tmp_path / "d"))
    refresh.catalog_star_build(wh, files, "v1")
    with pytest.raises(refresh.ReloadError):
        refresh.warehouse_reload(wh, "v1")
    assert wh.manifest_versions() == []
    report = {r["table_name"]: r["status"] for r in refresh.warehouse_reload(wh, "v1", continue_on_error=True).collect()}
    assert report["fact_achievements"] == "missing" and report["dim_games"] == "loaded"
    assert wh.current_tables()["fact_achievements"].count() == 0


def test_truncate_reload_repeats(spark, tmp_path):
    wh = refresh.Warehouse(spark, str(tmp_path / "e"))
    genres = spark.createDataFrame([(1, "Action"), (2, "RPG")], "genre_id int, genre_name string")
    refresh.truncate_reload(wh, "dim_genres", genres, "v1")
    again = refresh.truncate_reload(wh, "dim_genres", genres, "v2")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "Action"), (2, "RPG")]
    assert wh.current_tables()["bridge_game_genres"].count() == 0
    with pytest.raises(ValueError):
        refresh.truncate_reload(wh, "dim_genres", spark.createDataFrame([("x", "y")], "genre_id string, genre_name string"), "v3")
    assert wh.current_tables()["dim_genres"].count() == 2


def test_observed_peaks_rewrite_only_their_buckets(spark, tmp_path):
    from datetime import datetime

    wh = refresh.Warehouse(spark, str(tmp_path / "f"))
    layout = "game_id long, developer_id int, publisher_id int, date_id int, price double, achievements int, peak_ccu int, average_playtime_forever int, discount double"
    rows = {g: (g, 1, None, 2, 9.5, 3, None if g == 7 else g, 4, 0.5) for g in range(1, 101)}
    refresh.truncate_reload(wh, "fact_game_statistics", spark.createDataFrame(list(rows.values()), layout), "v1")

    def files():
        return set(wh.current_tables()["fact_game_statistics"].inputFiles())

    t = datetime(2026, 12, 1)
    schema = "msg_id long, game_id long, sampled_at timestamp, received_at timestamp, players int, collector string"
    samples = spark.createDataFrame(
        [(1, 30, t, t, 5000, "p"), (2, 10, t, t, 9, "p"), (3, 999, t, t, 9, "p"), (4, 7, t, t, 0, "p"), (5, 50, t, t, -1, "p")], schema
    )
    before = files()
    merged = {r["game_id"]: tuple(r)[1:] for r in refresh.merge_observed_peaks(wh, samples, "v2").collect()}
    assert len(merged) == 100 and merged[30] == (30, 5000, 5000) and merged[10] == (10, 9, 10) and merged[7] == (None, 0, 0) and merged[50] == (50, None, 50)
    after = files()
    # Two games have a new peak, so at most two buckets are new and all others keep their files.
    assert len(before) > 8 and 1 <= len(after - before) <= 2 and len(before & after) == len(before) - len(after - before)
    expected = rows | {g: rows[g][:6] + (peak,) + rows[g][7:] for g, peak in ((30, 5000), (7, 0))}
    assert {r["game_id"]: tuple(r) for r in wh.current_tables()["fact_game_statistics"].collect()} == expected
    refresh.merge_observed_peaks(wh, samples, "v3")
    assert files() == after and wh.manifest_versions() == ["v1", "v2", "v3"]
