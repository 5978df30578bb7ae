"""The two streams: results equal a brute-force answer, across a stop and restart."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

from catalog_rows import SHARD_SCHEMA
from ludostat.streaming import catalog_upsert, ccu_hourly, current_players

T0 = datetime(2026, 10, 1)


def _samples():
    """Made-up poller messages: repeats, failed counts and late arrivals included."""
    rows = []
    msg = 0
    for h in range(0, 120):
        for game in (10, 20, 30):
            msg += 1
            sampled = T0 + timedelta(hours=h, minutes=(game % 7) * 3)
            delay = timedelta(minutes=5)
            if msg % 17 == 0:
                delay = timedelta(days=2)
            if msg % 29 == 0:
                delay = timedelta(days=4)
            players = None if msg % 23 == 0 else (-1 if msg % 31 == 0 else (msg * 37) % 500)
            row = (msg, game, sampled, sampled + delay, players, "poller-test")
            rows.append(row)
            if msg % 11 == 0:
                rows.append(row)
    return sorted(rows, key=lambda r: r[3])


def _expected(rows):
    seen, acc = set(), defaultdict(list)
    for msg, game, sampled, received, players, _ in rows:
        if msg in seen or players is None or players < 0 or received - sampled > timedelta(days=3):
            continue
        seen.add(msg)
        acc[(game, sampled.replace(minute=0, second=0, microsecond=0))].append(players)
    return {k: (max(v), len(v), sum(v) / len(v)) for k, v in acc.items()}


def test_hourly_peaks_survive_a_restart(spark, tmp_path):
    rows = _samples()
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    chunks = [rows[i : i + 80] for i in range(0, len(rows), 80)]
    half = len(chunks) // 2
    for i, chunk in enumerate(chunks[:half]):
        spark.createDataFrame(chunk, ccu_hourly.SAMPLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{i:03d}")
    ccu_hourly.run_hourly_peaks(spark, f"{landing}/*", state, files_per_batch=2)
    for i, chunk in enumerate(chunks[half:], start=half):
        spark.createDataFrame(chunk, ccu_hourly.SAMPLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{i:03d}")
    got = ccu_hourly.run_hourly_peaks(spark, f"{landing}/*", state, files_per_batch=2).collect()
    got = {(r["game_id"], r["window_start"]): (r["max_players"], r["samples"], r["avg_players"]) for r in got}
    want = _expected(rows)
    assert set(got) == set(want)
    for k, (mx, n, avg) in want.items():
        assert got[k][0] == mx and got[k][1] == n and abs(got[k][2] - avg) < 1e-9
    finished = {(r["game_id"], r["window_start"]): (r["max_players"], r["samples"])
                for r in ccu_hourly.finished_windows(spark, state).collect()}
    assert finished and all(got[k][:2] == v for k, v in finished.items())
    assert ccu_hourly.finished_windows(spark, state).count() == len(finished)
    quarantined = spark.read.parquet(f"{state}/quarantine").count()
    assert quarantined == sum(
        1 for r in rows if r[4] is None or r[4] < 0 or r[3] - r[2] > timedelta(days=3)
    )


def test_a_backlog_of_small_sample_files_is_one_batch(spark, tmp_path):
    rows, landing, state = _samples(), str(tmp_path / "landing"), tmp_path / "state"
    spark.createDataFrame(rows, ccu_hourly.SAMPLE_SCHEMA).repartition(6).write.parquet(f"{landing}/p0")
    got = ccu_hourly.run_hourly_peaks(spark, f"{landing}/*", str(state)).collect()
    want = _expected(rows)
    assert len(got) == len(want)
    assert {(r["game_id"], r["window_start"]): (r["max_players"], r["samples"], r["avg_players"]) for r in got} == want
    assert spark.read.parquet(str(state / "hour_totals")).select("batch_id").distinct().count() == 1
    current_players.start_current_players(spark, f"{landing}/*", str(state)).awaitTermination()
    assert len(list((state / "players").iterdir())) == 1


def test_a_clock_running_ahead_drops_no_later_sample(spark, tmp_path):
    """Made-up samples: the first poller's clock is two months ahead."""
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, ahead in enumerate([timedelta(days=60), timedelta(0), timedelta(0)]):
        received = T0 + timedelta(hours=i)
        row = (i, 10, received + ahead, received, 5 + i, "poller-test")
        spark.createDataFrame([row], ccu_hourly.SAMPLE_SCHEMA).coalesce(1).write.parquet(f"{landing}/p{i}")
    got = ccu_hourly.run_hourly_peaks(spark, f"{landing}/*", state).collect()
    assert sorted(r["max_players"] for r in got) == [5, 6, 7]


def test_catalog_upsert_keeps_newest_version(spark, tmp_path):
    def body(pairs):
        return "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in pairs) + "}"

    files = [
        (3, "c.json", datetime(2026, 12, 1), body([("10", {"name": "new", "price": 3.0, "discount": 5, "peak_ccu": 9})])),
        (1, "a.json", datetime(2026, 10, 1), body([("10", {"name": "old", "price": 1.0}), ("20", {"name": "b"})])),
        (2, "b.json", datetime(2026, 11, 1), '{"30": {"name": "cut"'),
        (4, "d.json", datetime(2026, 12, 1), body([("20", {"name": "b2"}), ("x1", {}), ("20", {"name": "b3"})])),
    ]
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for i, f in enumerate(files[:2]):
        spark.createDataFrame([f], SHARD_SCHEMA).write.parquet(f"{landing}/p{i}")
    catalog_upsert.run_catalog_upsert(spark, f"{landing}/*", state)
    for i, f in enumerate(files[2:], start=2):
        spark.createDataFrame([f], SHARD_SCHEMA).write.parquet(f"{landing}/p{i}")
    got = {r["game_id"]: (r["name"], r["shard_id"]) for r in catalog_upsert.run_catalog_upsert(spark, f"{landing}/*", state).collect()}
    assert got == {10: ("new", 3), 20: ("b3", 4)}
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{state}/quarantine").collect())
    assert reasons == ["bad_json", "bad_key"]
    assert spark.read.parquet(f"{state}/games/*").count() > catalog_upsert.current_games(spark, state).count() == 2


def test_a_backlog_of_small_catalog_files_is_one_batch(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    files = [(i, f"{i}.json", T0 + timedelta(days=i), json.dumps({"10": {"name": f"v{i}"}, str(i): {}})) for i in range(20, 26)]
    spark.createDataFrame([*files, (30, "empty.json", T0, "{}")], SHARD_SCHEMA).repartition(7).write.parquet(f"{landing}/p0")
    got = {r["game_id"]: r["name"] for r in catalog_upsert.run_catalog_upsert(spark, f"{landing}/*", state).collect()}
    assert got == {10: "v25"} | dict.fromkeys(range(20, 26), "Unknown")
    assert len(list((tmp_path / "state" / "games").iterdir())) == 1
    assert spark.read.parquet(f"{state}/quarantine").count() == 0


def test_current_players_survive_a_restart(spark, tmp_path):
    rows = _samples()
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    games = spark.createDataFrame([(10, "a", 1.0), (20, "b", None), (99, "never sampled", 2.0)], "game_id long, name string, price double")
    assert {r["players"] for r in current_players.current_players(games, state).collect()} == {None}
    # The later half of the samples arrives first.
    for i, part in enumerate([rows[len(rows) // 2 :], rows[: len(rows) // 2]]):
        spark.createDataFrame(part, ccu_hourly.SAMPLE_SCHEMA).repartition(2).write.parquet(f"{landing}/p{i}")
        current_players.start_current_players(spark, f"{landing}/*", state).awaitTermination()
    got = {r["game_id"]: (r["players"], r["sampled_at"]) for r in current_players.current_players(games, state).collect()}
    want = {99: (None, None)}
    for game in (10, 20):
        last = max((r for r in rows if r[1] == game and r[4] is not None and r[4] >= 0), key=lambda r: (r[2], r[0]))
        want[game] = (last[4], last[2])
    assert got == want
