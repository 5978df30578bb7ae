"""Valid files and records survive whole; near misses are rejected. All inputs are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ludostat.functions.dates import parse_release_date
from ludostat.functions.json_values import mean_completion_pct
from ludostat.functions.numbers import text_to_double
from ludostat.plans import catalog, ccu, refresh
from ludostat.sources import csv_text, keyed_json

FILES = "shard_id long, file_name string, exported_at timestamp, body string"


def _files(spark, *bodies):
    at = datetime(2026, 1, 1)
    return spark.createDataFrame([(i, f"f{i}.json", at, b) for i, b in enumerate(bodies)], FILES)


@pytest.mark.parametrize("end", ["", "\n", "\r\n", " \t\n"])
def test_white_space_after_the_object_is_fine(spark, end):
    rows = keyed_json.scan_keyed_json(_files(spark, '{"10": {"name": "A"}, "20": {"name": "B"}}' + end)).collect()
    assert sorted((r["pos"], r["record_key"], r["record"]) for r in rows) == [
        (1, "10", '{"name":"A"}'),
        (2, "20", '{"name":"B"}'),
    ]


@pytest.mark.parametrize(
    "body", ['{"10": {}} {"20": {}}', '{"10": {}}, {"20": {}}', "{'10': {}}", '{"10": NaN}', '{"10": {}', "[]", "7", "", "null"]
)
def test_anything_but_one_object_is_unreadable(spark, body):
    files = _files(spark, body)
    assert keyed_json.scan_keyed_json(files).count() == 0
    assert [r["reason"] for r in keyed_json.unreadable_files(files).collect()] == ["bad_json"]


def test_repeated_keys_and_odd_records_are_kept(spark):
    body = '{"10": {"name": "A", "price": 1.5, "tags": {"x": 1, "x": 2}, "price": 2.5}, "20": null, "30": "text", "30": {}}'
    files = _files(spark, body)
    rows = {r["pos"]: r["record"] for r in keyed_json.scan_keyed_json(files).collect()}
    assert len(rows) == 4 and rows[2] == "null" and rows[3] == '"text"'
    clean = {r["game_id"]: r for r in catalog.clean_catalog(files).collect()}
    assert clean[10]["name"] == "A" and clean[10]["price"] == 2.5
    response = '{"achievementpercentages": {"achievements": [{"percent": 10, "percent": 30}, {"percent": 50}]}}'
    df = spark.createDataFrame([(200, response)], "status int, body string")
    assert df.select(mean_completion_pct(F.col("status"), F.col("body"))).first()[0] == 40.0


def test_whole_texts_are_matched(spark):
    numbers = spark.createDataFrame([("10",), ("10\n",), (".5",), ("5.",), ("-1.5e2",)], "t string")
    assert [r[0] for r in numbers.select(text_to_double(F.col("t"))).collect()] == [10.0, None, None, None, -150.0]
    dates = spark.createDataFrame([("Mar 3, 2015",), ("Mar 3, 2015\n",), ("2015-03-03\n",)], "t string")
    assert [r[0] is None for r in dates.select(parse_release_date(F.col("t"))).collect()] == [False, True, True]
    keys = spark.createDataFrame([("14",), ("14\n",)], "record_key string")
    assert [r["key_ok"] for r in keyed_json.with_game_key(keys).collect()] == [True, False]


def test_blank_csv_lines_keep_their_number(spark):
    df = spark.createDataFrame([(1, "a,b\n1,2\n\n3,4\n")], "file_id long, content string")
    assert {r["record_no"]: len(r["fields"]) for r in csv_text.scan_csv(df).collect()} == {1: 2, 2: 1, 3: 2}
    assert [r["record_no"] for r in csv_text.check_csv_alignment(df).collect()] == [2]


def test_the_last_commit_is_current_whatever_its_name(spark, tmp_path):
    wh = refresh.Warehouse(spark, str(tmp_path))
    for run, name in (("run-9", "Action"), ("run-10", "RPG")):
        refresh.truncate_reload(wh, "dim_genres", spark.createDataFrame([(1, name)], "genre_id int, genre_name string"), run)
    assert wh.manifest_versions() == ["run-9", "run-10"]
    assert wh.current_tables()["dim_genres"].first()["genre_name"] == "RPG"
    with pytest.raises(refresh.ReloadError):
        wh.write_manifest("run-9", [])


def test_a_failed_write_is_reported(spark, tmp_path, monkeypatch):
    wh = refresh.Warehouse(spark, str(tmp_path))
    wh.stage("v1", "dim_genres", spark.createDataFrame([(1, "Action")], "genre_id int, genre_name string"))
    whole = refresh.write_table

    def failing(df, folder):
        if "dim_genres" in folder and df.count():
            raise OSError("disk full")
        whole(df, folder)

    monkeypatch.setattr(refresh, "write_table", failing)
    report = {r["table_name"]: r["status"] for r in refresh.warehouse_reload(wh, "v1", continue_on_error=True).collect()}
    assert report["dim_genres"] == "failed"


def test_three_days_are_72_hours_across_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("select timestamp '2026-10-30 12:00:00' s").select("s", F.timestamp_micros(F.unix_micros("s") + F.lit(71 * 3_600_000_000)).alias("r"))
        early = df.select(ccu.is_late("r", "s")).first()[0]
        assert not early
        after = df.withColumn("r", F.timestamp_micros(F.unix_micros("s") + F.lit(72 * 3_600_000_000 + 1)))
        assert after.select(ccu.is_late("r", "s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
