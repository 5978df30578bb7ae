"""Numbering, checked joins and integrity checks on small tables built here."""

import random

from pyspark.sql import functions as F

from ludostat.operators import profile, quality
from ludostat.operators.numbering import dense_number, running_offset


def test_dense_number_is_one_to_n_in_order(spark):
    keys = random.Random(3).sample(range(10**9), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for parts in (1, 3, 16):
        got = dense_number(df, ["k"], "id", partitions=parts).collect()
        by_key = sorted((r["k"], r["id"]) for r in got)
        assert [i for _, i in by_key] == list(range(1, 5001))


def test_running_offset_with_weights(spark):
    rows = [(i, (i * 7) % 5) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, w int")
    got = {r["k"]: r["off"] for r in running_offset(df, ["k"], "off", weight="w", partitions=5).collect()}
    total = 0
    for k, w in rows:
        assert got[k] == total
        total += w


def test_string_order_numbering(spark):
    names = ["b", "B", "a", "Action ", "action", "Action", "Ünicode"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["n"] for r in dense_number(df, ["n"], "id", partitions=3).orderBy("id").collect()]
    assert got == sorted(names)


def test_seeded_violations(spark):
    t = {
        "dim_games": spark.createDataFrame([(1, "a", 0, "x"), (1, "b", 0, "y"), (2, "c", 0, "z")],
                                           "game_id long, name string, required_age int, about_the_game string"),
        "dim_developers": spark.createDataFrame([(1, "D"), (2, None), (3, "D")], "developer_id int, developer_name string"),
        "dim_publishers": spark.createDataFrame([(1, "P")], "publisher_id int, publisher_name string"),
        "dim_date": spark.createDataFrame([], "date_id int, release_date date, release_year int, release_month int, release_day int"),
        "dim_genres": spark.createDataFrame([(1, "G")], "genre_id int, genre_name string"),
        "fact_game_statistics": spark.createDataFrame(
            [(1, 9, 1, None, 1.0, 0, 0, 0, 0.0), (2, 1, None, None, 1.0, 0, 0, 0, 0.0)],
            "game_id long, developer_id int, publisher_id int, date_id int, price double, achievements int, "
            "peak_ccu int, average_playtime_forever int, discount double"),
        "bridge_game_genres": spark.createDataFrame([(1, 1), (None, 1)], "game_id long, genre_id int"),
        "fact_achievements": spark.createDataFrame([(5, 1.0)], "game_id long, avg_ach_pct double"),
    }
    pk = sorted((r["table_name"], r["kind"], r["key_text"], r["rows"]) for r in quality.check_primary_key(t).collect())
    assert pk == [("bridge_game_genres", "null", None, 1), ("dim_games", "duplicate", "1", 2)]
    uq = [(r["table_name"], r["name"], r["rows"]) for r in quality.check_unique_names(t).collect()]
    assert uq == [("dim_developers", "D", 2)]
    nn = sorted(tuple(r) for r in quality.check_not_null(t).collect())
    assert nn == [("bridge_game_genres", "game_id", 1), ("dim_developers", "developer_name", 1)]
    fk = sorted(tuple(r) for r in quality.check_foreign_key(t).collect())
    assert fk == [("fact_achievements", "game_id", 5, 1), ("fact_game_statistics", "developer_id", 9, 1)]
    report = {r["check_name"]: r["violations"] for r in quality.integrity_report(t).collect()}
    assert report["pk:dim_games"] == 1 and report["fk:fact_game_statistics.date_id"] == 0
    assert report["unique:dim_developers.developer_name"] == 1


def test_profiles(spark):
    df = spark.createDataFrame([(1, True, False), (2, True, True), (3, False, True), (4, True, True)],
                               "game_id long, a boolean, b boolean")
    counts = {r[0]: r[1] for r in profile.null_counts_from_flags(df, ["a", "b"]).collect()}
    assert counts == {"a": 3, "b": 3}
    three = spark.createDataFrame([(True, False, True), (True, True, False), (True, True, False), (False, True, False)],
                                  "x boolean, y boolean, z boolean")
    rep = {r["column_name"]: r["kept"] for r in profile.sparse_column_report(three, ["x", "y", "z"]).collect()}
    assert rep == {"x": False, "y": False, "z": True}
    half = spark.createDataFrame([(True,), (False,)], "h boolean")
    assert profile.sparse_column_report(half, ["h"]).first()["kept"] is False
    prof = profile.table_profile(spark.createDataFrame([(1, None), (2, "x")], "a long, b string")).collect()
    assert [(r["ordinal"], r["column_name"], r["data_type"], r["non_null"], r["row_count"], r["column_count"])
            for r in prof] == [(1, "a", "bigint", 2, 2, 2), (2, "b", "string", 1, 2, 2)]


def test_position_numbering_across_buckets(spark):
    from ludostat.operators.numbering import dense_number_by_position

    keys = random.Random(5).sample(range(1, 10**6), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for width in (1, 7, 1000, 1 << 20):
        got = sorted((r["k"], r["id"]) for r in dense_number_by_position(df, "k", "id", width=width).collect())
        assert [i for _, i in got] == list(range(1, 3001))
