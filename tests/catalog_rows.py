"""Rows for the tests: catalog files, recorded calls and the six-game catalog."""

import json
from datetime import datetime


def shard_rows(bodies, start=datetime(2026, 10, 1)):
    """Catalog file rows (shard_id, file_name, exported_at, body), one per body."""
    rows = []
    for i, body in enumerate(bodies, start=1):
        text = body if isinstance(body, str) else json.dumps(body)
        rows.append((i, f"exports/test/games_{i:03d}.json", start.replace(day=i), text))
    return rows


SHARD_SCHEMA = "shard_id long, file_name string, exported_at timestamp, body string"
RESPONSE_SCHEMA = (
    "request_id long, game_id long, requested_at timestamp, status int, body string, error string, "
    "elapsed_ms int, attempt int"
)


def golden_catalog_body() -> str:
    """The six-game catalog whose warehouse is derived by hand; all rows are invented."""

    def game(name, date, devs, pubs, genres, price, ach, play, disc, peak, meta=0):
        return {
            "name": name, "release_date": date, "required_age": 0, "about_the_game": "text",
            "developers": devs, "publishers": pubs, "genres": genres, "price": price,
            "achievements": ach, "average_playtime_forever": play, "discount": disc,
            "peak_ccu": peak, "metacritic_score": meta, "user_score": 0,
        }

    games = [
        ("30", game("Alpha", "Oct 21, 2008", ["Zed Works", "Acme"], ["Pub B"], ["RPG", "Action"], 20.0, 3, 120, 35, 900, 80)),
        ("10", game("Beta", "Mar 3, 2015", [" n/a ", "Acme"], [], ["Action"], 10.0, 0, 0, 0, 500)),
        ("20", game("", "Oct 21, 2008", [], ["Pub A"], ["NA", None], 0.0, 2, 30, 0, 500)),
        ("40", game("Delta", "coming soon", "Solo", ["Pub B"], ["Indie"], 5.0, 1, 10, 50, 700)),
        ("50", game("Twin", "Mar 3, 2015", ["Acme"], ["Pub A"], ["Indie"], 2.0, 0, 0, 0, 0)),
        ("60", game("Twin", "Mar 3, 2015", ["Acme"], ["Pub A"], ["RPG"], 2.0, 0, 0, 0, 0)),
    ]
    return "{" + ", ".join(json.dumps(k) + ": " + json.dumps(v) for k, v in games) + "}"


def ok(items) -> str:
    """A 200 body of the achievement-percentage API holding ``items``."""
    return json.dumps({"achievementpercentages": {"achievements": items}})


def golden_responses():
    """Recorded calls for the golden catalog's top four games; made up for the test."""
    t = datetime(2026, 11, 1)
    return [
        (1, 30, t, 200, ok([{"percent": 50.0}, {"percent": "25.5"}, {"percent": "bad"}]), None, 10, 1),
        (2, 40, t, 429, "", None, 10, 1),
        (3, 10, t, 403, "<html>403</html>", None, 10, 1),
        (4, 20, t, 200, ok([{"percent": 10}, {}]), None, 10, 1),
    ]
