"""Trends, source agreement and the reduced catalog on small rows made up for the tests."""

import json
from datetime import date, datetime

from ludostat.plans import agreement, reduced, trends

SAMPLES = "msg_id long, game_id long, sampled_at timestamp, received_at timestamp, players int, collector string"


def _samples(spark, rows):
    return spark.createDataFrame([(i, g, t, t, p, "poller-test") for i, g, t, p in rows], SAMPLES)


def test_genre_trend_compares_neighbouring_weeks_only(spark):
    clean = spark.createDataFrame([(1, ["Action", "Action", "Puzzle"]), (2, ["Action"])], "game_id long, genres array<string>")
    samples = _samples(spark, [
        (1, 1, datetime(2026, 10, 5), 10),
        (1, 1, datetime(2026, 10, 5), 10),
        (2, 1, datetime(2026, 10, 11, 23, 59), 20),
        (3, 2, datetime(2026, 10, 6), 5),
        (4, 1, datetime(2026, 10, 12), 40),
        (5, 1, datetime(2026, 10, 26), 7),
        (6, 9, datetime(2026, 10, 26), 7),
        (7, 2, datetime(2026, 10, 26), None),
    ])
    got = {(r["genre_name"], r["week_start"]): tuple(r)[2:] for r in trends.genre_player_trend(clean, samples).collect()}
    assert got == {
        ("Action", date(2026, 10, 5)): (2, 20.0, None, None),
        ("Action", date(2026, 10, 12)): (1, 40.0, 20.0, 2.0),
        ("Action", date(2026, 10, 26)): (1, 7.0, None, None),
        ("Puzzle", date(2026, 10, 5)): (1, 15.0, None, None),
        ("Puzzle", date(2026, 10, 12)): (1, 40.0, 15.0, 40.0 / 15.0),
        ("Puzzle", date(2026, 10, 26)): (1, 7.0, None, None),
    }


def test_price_periods_join_repeats_and_reopen_on_return(spark):
    def day(n):
        return datetime(2026, 10, n)

    records = [
        (1, day(1), 1, '{"price": 5}'),
        (1, day(2), 2, '{"price": "5.0"}'),
        (1, day(3), 3, '{"price": 9}'),
        (1, day(3), 4, '{"price": null}'),
        (1, day(4), 5, "{}"),
        (1, day(5), 6, '{"price": 5}'),
        (2, day(1), 7, "{}"),
    ]
    keyed = spark.createDataFrame(records, "game_id long, exported_at timestamp, src_pos long, record string")
    periods = trends.price_periods(keyed)
    samples = _samples(spark, [
        (1, 1, datetime(2026, 9, 30), 99), (2, 1, day(1), 10), (3, 1, day(2), 20), (4, 1, day(3), 30), (5, 1, day(9), 1),
    ])
    got = sorted(tuple(r) for r in trends.players_by_price_period(periods, samples).collect())
    assert got == [
        (1, day(1), day(3), 5.0, 2, 15.0, 20),
        (1, day(3), day(5), None, 1, 30.0, 30),
        (1, day(5), None, 5.0, 1, 1.0, 1),
        (2, day(1), None, None, 0, None, None),
    ]


def _csv_file(file_id, exported_at, *records):
    header = "AppID,Name,Release date,Required age,Price,Discount,Peak CCU,Achievements," \
        "Average playtime forever,Developers,Publishers,Genres,About the game"
    return file_id, f"f{file_id}.csv", exported_at, "\n".join([header, *records]) + "\n"


CLEAN = (
    "game_id long, name string, about_the_game string, release_date date, required_age int, price double, "
    "discount int, peak_ccu int, achievements int, average_playtime_forever int"
)


def test_agreement_takes_the_newest_csv_record(spark):
    files = spark.createDataFrame(
        [
            _csv_file(1, datetime(2026, 10, 2), "10,New,,0,4.99,0,7,,3,D,P,G,Unknown", "30,Only CSV,,0,1,0,1,1,1,D,P,G,x"),
            _csv_file(2, datetime(2026, 10, 1), "10,Old,,0,1,0,7,,3,D,P,G,text"),
        ],
        "file_id long, file_name string, exported_at timestamp, content string",
    )
    clean = spark.createDataFrame(
        [(10, "New", "text", None, 0, 4.5, 0, 7, 12, 3), (20, "Only JSON", "x", None, 0, 1.0, 0, 1, 1, 1)], CLEAN
    )
    got = {r["field"]: tuple(r)[1:] for r in agreement.csv_json_agreement(files, clean).collect()}
    assert len(got) == 9 and all(v[0] == 1 and sum(v[1:]) == 1 for v in got.values())
    assert got["name"] == (1, 1, 0, 0, 0) and got["release_date"] == (1, 1, 0, 0, 0)
    assert got["price"] == (1, 0, 1, 0, 0)
    assert got["about_the_game"] == (1, 0, 0, 0, 1) and got["achievements"] == (1, 0, 0, 0, 1)
    none = agreement.csv_json_agreement(files, clean.where("game_id = 20")).collect()
    assert len(none) == 9 and all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in none)


def test_reduced_catalog_keeps_fields_that_over_half_of_the_games_fill(spark, tmp_path):
    records = [
        '{"name": "a", "Name": [], "half": 1, "price": "N/A", "game_id": {"b": 1, "a": 2}}',
        '{"name": "old", "name": "b", "Name": 0, "half": false, "price": 2, "game_id": 1}',
        '{"name": "c", "Name": "NaN", "half": null, "game_id": 1.50}',
        '{"Name": " NaN", "price": ""}',
        "[1]",
    ]
    versions = spark.createDataFrame(list(enumerate(records)), "game_id long, record string")
    table, names = reduced.write_reduced_catalog(versions, str(tmp_path))
    assert set(names) == {"name", "Name", "game_id"} and table.count() == 5 and len(table.columns) == 4
    got = {(r["game_id"], r["field"]): json.loads(r["value"]) for r in reduced.field_values(table, names).collect()}
    assert got == {
        (0, "name"): "a", (1, "name"): "b", (2, "name"): "c",
        (0, "Name"): [], (1, "Name"): 0, (3, "Name"): " NaN",
        (0, "game_id"): {"a": 2, "b": 1}, (1, "game_id"): 1, (2, "game_id"): 1.5,
    }


def test_reduced_catalog_of_no_games_is_empty(spark, tmp_path):
    versions = spark.createDataFrame([], "game_id long, record string")
    table, names = reduced.write_reduced_catalog(versions, str(tmp_path))
    assert names == {} and reduced.field_values(table, names).count() == 0
