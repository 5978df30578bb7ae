"""Games of the last 7 and 28 days from daily summaries, against exact counts."""

from datetime import datetime, timedelta

import pytest

from ludostat.plans import active_games

T0 = datetime(2026, 10, 1, 12)
SAMPLES = "game_id long, sampled_at timestamp, players int"


@pytest.mark.parametrize("games,allowed", [(90, 0.0), (5000, 0.05)])
def test_days_added_one_by_one(spark, tmp_path, games, allowed):
    """Made-up samples: a gap of ten days, failed samples, and a late one for the first day."""
    played = {d: {(d * 37 + i * 11) % games for i in range(games // 3)} for d in [0, 1, 2, 13, 14, 40]}
    folder = str(tmp_path)
    for d, found in played.items():
        rows = [(g, T0 + timedelta(days=d), 5) for g in found] + [(games + 1, T0 + timedelta(days=d), -1), (games + 2, T0, None)]
        active_games.add_samples(spark.createDataFrame(rows, SAMPLES), folder)
    played[0].add(games + 5)
    for _ in range(2):
        active_games.add_samples(spark.createDataFrame([(games + 5, T0, 0)], SAMPLES), folder)

    summaries = active_games.daily_summaries(spark, folder)
    assert summaries.count() == len(played)
    assert summaries.selectExpr("max(length(games))").first()[0] <= 64 * 1024
    got = {r["day"]: (r["active_7d"], r["active_28d"]) for r in active_games.active_games(summaries).collect()}
    assert len(got) == len(played)
    for d in played:
        for value, days in zip(got[(T0 + timedelta(days=d)).date()], active_games.PERIODS):
            exact = len(set().union(*[s for e, s in played.items() if d - days < e <= d]))
            assert abs(value - exact) <= allowed * exact
