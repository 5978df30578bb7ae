"""Live lookups against a made-up store, which notes every call it gets."""

import json
import os

import pytest

from catalog_rows import SHARD_SCHEMA, golden_catalog_body, shard_rows
from ludostat.plans import refresh
from ludostat.sources import store_api


def store(folder, broken=()):
    """A store that answers by game id; ``broken`` games bring down the task that asks for them."""

    def answer(url, timeout):
        game = int(url.rsplit("=", 1)[1])
        with open(f"{folder}/made.txt", "a") as log:
            log.write(f"{game}\n")
        if game in broken:
            raise RuntimeError("the machine went down during this call")
        if game % 30 == 0:
            return 429, "", None
        if game % 50 == 0:
            return None, None, "TimeoutError: timed out"
        return 200, json.dumps({"achievementpercentages": {"achievements": [{"percent": game / 10}]}}), None

    return answer


def calls_made(folder):
    return sorted(map(int, open(f"{folder}/made.txt").read().split()))


def ranked(spark, games):
    return store_api.achievement_urls(spark.createDataFrame([(g, r) for r, g in enumerate(games, 1)], "game_id long, rank int"))


no_wait = lambda seconds: None


def test_a_recorded_call_is_never_repeated(spark, tmp_path):
    folder, games = str(tmp_path / "calls"), list(range(10, 410, 10))
    with pytest.raises(Exception, match="went down"):
        store_api.look_up(ranked(spark, games), folder, store(tmp_path, broken=(200,)), no_wait)
    recorded = {r["game_id"] for r in store_api.recorded_calls(spark, folder).collect()}
    before = calls_made(tmp_path)
    assert recorded and recorded <= set(before) and 200 not in recorded
    every = {r["game_id"]: r for r in store_api.look_up(ranked(spark, games), folder, store(tmp_path), no_wait).collect()}
    made = calls_made(tmp_path)
    assert sorted(every) == games and all(made.count(g) == 1 for g in recorded)
    assert every[30]["status"] == 429 and every[50]["status"] is None and every[50]["error"].startswith("Timeout")
    store_api.look_up(ranked(spark, games), folder, store(tmp_path), no_wait)
    assert calls_made(tmp_path) == made


def test_calls_take_turns(spark, tmp_path):
    def note(seconds):
        with open(f"{tmp_path}/pauses.txt", "a") as log:
            log.write(f"{seconds}\n")

    store_api.look_up(ranked(spark, [10, 20, 30]), str(tmp_path / "calls"), store(tmp_path), note)
    pauses = sorted(float(x) for x in open(f"{tmp_path}/pauses.txt"))
    # Two pauses after answered calls, one after the throttled call, and each call's wait for its turn.
    assert len(pauses) == 6 and pauses.count(0.5) == 2 and pauses[-1] == 10.0 and all(p <= 1.0 for p in pauses[:-1])


def test_a_stopped_refresh_goes_on_where_its_records_end(spark, tmp_path):
    files = spark.createDataFrame(shard_rows([golden_catalog_body()]), SHARD_SCHEMA)

    def run(root, transport):
        wh = refresh.Warehouse(spark, str(tmp_path / root))
        refresh.refresh_with_live_lookups(wh, files, "v1", transport=transport, sleep=no_wait)
        return wh, sorted(map(tuple, spark.table("achievements_view").collect()))

    os.makedirs(tmp_path / "a")
    os.makedirs(tmp_path / "b")
    whole, rows = run("a", store(tmp_path / "a"))
    games = calls_made(tmp_path / "a")
    assert len(games) == len(set(games)) == whole.current_tables()["dim_games"].count()
    assert {r[0] for r in rows} == {g for g in games if g % 30} and (50 not in games or dict((r[0], r[2]) for r in rows)[50] == 0.0)
    with pytest.raises(Exception, match="went down"):
        run("b", store(tmp_path / "b", broken=games[-1:]))
    stopped = refresh.Warehouse(spark, str(tmp_path / "b"))
    assert stopped.manifest_versions() == []
    recorded = [r["game_id"] for r in store_api.recorded_calls(spark, f"{stopped.root}/runs/v1/calls").collect()]
    assert run("b", store(tmp_path / "b"))[1] == rows
    made = calls_made(tmp_path / "b")
    assert all(made.count(g) == 1 for g in recorded) and set(made) == set(games)
