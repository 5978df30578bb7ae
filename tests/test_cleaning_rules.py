"""Cleaning rules on single records: sentinels, lists, numbers, scores and dates."""

import json

import pytest
from pyspark.sql import functions as F

from catalog_rows import SHARD_SCHEMA, shard_rows
from ludostat.functions.dates import parse_release_date
from ludostat.functions.numbers import round_half_even_exact, text_to_int
from ludostat.plans import catalog


def versions(spark, records):
    rows = [(i + 1, i + 1, json.dumps(r)) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "game_id long, src_pos long, record string")


def test_cell_sentinels_are_exact(spark):
    v = versions(spark, [{"name": "N/A"}, {"name": "n/a"}, {"name": " None"}, {"name": None}, {}])
    got = [r["name"] for r in catalog.fill_unknown(v).orderBy("game_id").collect()]
    assert got == ["Unknown", "n/a", " None", "Unknown", "Unknown"]


def test_real_empty_list_is_not_a_sentinel(spark):
    v = versions(spark, [{"name": []}, {"name": "[]"}])
    got = [r["name"] for r in catalog.sentinels_to_null(v).orderBy("game_id").collect()]
    assert got == ["[]", None]


def test_list_cleaning(spark):
    v = versions(spark, [
        {"developers": ["\tNONE ", " Acme "]},
        {"developers": ["nan"]},
        {"developers": None},
        {"developers": "na"},
        {"developers": "N/A"},
        {"developers": [7, None, "x", "x"]},
        {"developers": [" n/a ", "Zed"]},
    ])
    got = [r["developers"] for r in catalog.clean_list_fields(v).orderBy("game_id").collect()]
    assert got == [[" Acme "], ["Unknown"], ["Unknown"], ["na"], ["Unknown"], ["7", "x", "x"], ["Zed"]]


def test_first_developer_is_never_null(spark):
    v = versions(spark, [{"developers": [], "publishers": ["P", "Q"]}, {"developers": "Solo"}])
    got = [tuple(r)[1:] for r in catalog.first_developer_publisher(v).orderBy("game_id").collect()]
    assert got == [("Unknown", "P"), ("Solo", "Unknown")]


def test_zero_scores(spark):
    v = versions(spark, [{"metacritic_score": 0, "user_score": 80}, {"metacritic_score": "0"}, {}])
    got = [tuple(r)[1:] for r in catalog.zero_scores_to_null(v).orderBy("game_id").collect()]
    assert got == [(None, 80), (None, None), (None, None)]


def test_numbers(spark):
    v = versions(spark, [
        {"price": "4.99", "required_age": "18", "peak_ccu": "1,200", "discount": 35.0},
        {"price": " 4.99", "required_age": "18.5", "peak_ccu": "unknown", "discount": "1e1"},
        {"price": True, "required_age": 3000000000, "peak_ccu": -5, "discount": "-0"},
    ])
    got = [tuple(r) for r in catalog.fill_unknown(v).select(
        "price", "required_age", "peak_ccu", "discount").orderBy("game_id").collect()]
    assert got == [(4.99, 18, None, 35), (None, None, None, 10), (None, None, -5, 0)]


@pytest.mark.parametrize("text,expected", [
    ("Mar 3, 2015", "2015-03-03"), ("Mar 03, 2015", "2015-03-03"), ("2015-03-03", "2015-03-03"),
    ("Feb 30, 2020", None), ("Oct 2008", None), ("coming soon", None), ("Unknown", None),
    ("mar 3, 2015", None), ("Feb 29, 2020", "2020-02-29"), (None, None),
])
def test_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_release_date(F.col("t")).cast("string")).first()[0]
    assert got == expected


def test_rounding_matches_exact_binary_half_even(spark):
    values = [2.675, 0.125, 2.665, 1.005, 25.166666666666668, 0.375, -2.675, 12.585, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_rounding_random_values(spark):
    import random

    rnd = random.Random(7)
    values = [rnd.uniform(0, 100) for _ in range(3000)] + [k / 1000 for k in range(0, 20000, 5)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_exact(F.col("x"), 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_int_text(spark):
    df = spark.createDataFrame([("18",), ("18.0",), ("2147483648",), ("+7",), ("7 ",)], "t string")
    assert [r[0] for r in df.select(text_to_int(F.col("t"))).collect()] == [18, 18, None, 7, None]


def test_keys_and_latest_version(spark):
    bodies = [
        '{"10": {"name": "a", "price": 1}, "app_750": {"name": "x"}, "0750": {"name": "y"}}',
        '{"10": {"name": "b", "price": 2}, "-5": {}, "750 ": {}, "10": {"name": "c"}}',
        '{"20": {"name": "cut"',
    ]
    files = spark.createDataFrame(shard_rows(bodies), SHARD_SCHEMA)
    latest = {r["game_id"]: (r["versions"], r["src_pos"]) for r in catalog.latest_game_versions(files).collect()}
    assert latest == {10: (3, 7), 750: (1, 3)}
    from ludostat.sources.keyed_json import catalog_quarantine, scan_keyed_json

    scanned = [(r["src_pos"], r["pos"], r["record_key"]) for r in scan_keyed_json(files).orderBy("src_pos").collect()]
    assert scanned == [(1, 1, "10"), (2, 2, "app_750"), (3, 3, "0750"), (4, 1, "10"), (5, 2, "-5"),
                       (6, 3, "750 "), (7, 4, "10")]
    q = sorted((r["reason"], r["record_key"]) for r in catalog_quarantine(files).collect())
    assert q == [("bad_json", None), ("bad_key", "-5"), ("bad_key", "750 "), ("bad_key", "app_750")]
