"""Response outcomes: the lenient mean completion and the final call per game."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from catalog_rows import RESPONSE_SCHEMA, ok
from ludostat.functions.json_values import mean_completion_pct
from ludostat.plans import enrichment

CASES = [
    (200, ok([{"percent": 50.0}, {"percent": "25.5"}, {"percent": "bad"}]), 25.17),
    (200, "{}", 0.0),
    (200, ok([]), 0.0),
    (200, json.dumps({"achievementpercentages": {"achievements": None}}), 0.0),
    (200, json.dumps({"achievementpercentages": []}), 0.0),
    (200, "<html>oops</html>", 0.0),
    (200, "", 0.0),
    (200, ok([{"percent": 10}, 7]), 0.0),
    (200, ok([{"percent": True}, {"percent": None}]), 0.5),
    (200, ok([{"percent": " 12.5 "}, {"percent": ""}]), 6.25),
    (200, ok([{"percent": "NaN"}, {"percent": 3}]), None),
    (200, '{"achievementpercentages": {"achievements": [{"percent": 1}', 0.0),
    (403, ok([{"percent": 50}]), 0.0),
    (None, None, 0.0),
    (200, ok([{"percent": 2.675}]), 2.67),
]


@pytest.mark.parametrize("status,body,expected", CASES)
def test_mean_completion(spark, status, body, expected):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    got = df.select(mean_completion_pct(F.col("status"), F.col("body"))).first()[0]
    assert got == expected


def test_final_call_and_throttled_games(spark):
    t = datetime(2026, 11, 1)
    rows = [
        (1, 5, t, 429, "", None, 1, 1),
        (2, 5, t.replace(hour=1), 200, ok([{"percent": 40}]), None, 1, 2),
        (2, 5, t.replace(hour=1), 200, ok([{"percent": 40}]), None, 1, 2),
        (3, 6, t, 200, ok([{"percent": 40}]), None, 1, 1),
        (4, 6, t.replace(hour=2), 429, "", None, 1, 2),
        (5, 7, t, None, None, "timeout", 1, 1),
    ]
    calls = spark.createDataFrame(rows, RESPONSE_SCHEMA)
    finals = {r["game_id"]: (r["request_id"], r["calls"]) for r in enrichment.final_response(calls).collect()}
    assert finals == {5: (2, 2), 6: (4, 2), 7: (5, 1)}
    mc = {r["game_id"]: r["avg_ach_pct"] for r in enrichment.mean_completion(enrichment.final_response(calls)).collect()}
    assert mc == {5: 40.0, 7: 0.0}
    out = {r["outcome"]: (r["calls"], r["games"]) for r in enrichment.enrichment_outcomes(calls).collect()}
    assert out == {"429": (2, 1), "200": (2, 1), "transport_error": (1, 1)}


def test_top_k_ties_and_nulls(spark):
    fact = spark.createDataFrame([(1, 5), (2, None), (3, 9), (4, 5), (5, 9)], "game_id long, peak_ccu int")
    got = [(r["rank"], r["game_id"]) for r in enrichment.top_k_games(fact, 4).collect()]
    assert sorted(got) == [(1, 3), (2, 5), (3, 1), (4, 4)]
    assert enrichment.top_k_games(fact, 10).filter("game_id = 2").first()["rank"] == 5
