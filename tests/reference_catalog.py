"""A plain-Python statement of the catalog rules, for checking the Spark plans.

It reads every file body with the json module (keeping repeated keys and order) and
applies the cleaning and modelling rules record by record. It is slow and runs on
one machine: it exists only to give the tests an independent expected answer.
"""

import datetime as dt
import json
import math
import re

SENTINELS = {"", "[]", "null", "N/A", "None", "NaN"}
JUNK = {"", "[]", "null", "n/a", "none", "na", "nan"}
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
MDY = re.compile(r"^(" + "|".join(MONTHS) + r") ([0-9]{1,2}), ([0-9]{4})$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")
MISSING = object()


class Obj(list):
    """A JSON object kept as its (key, value) pairs, in order and with repeats."""


def parse_body(body):
    """Top-level (key, value) pairs in order, or None for an unreadable body."""
    try:
        return json.loads(body, object_pairs_hook=Obj)
    except ValueError:
        return None


def as_dict(pairs):
    if not isinstance(pairs, Obj):
        return {}
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def to_plain(v):
    if isinstance(v, Obj):
        return {k: to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [to_plain(x) for x in v]
    return v


def scan(shards):
    """shards: list of (shard_id, exported_at, body). Rows in src_pos order."""
    rows = []
    for shard_id, exported_at, body in sorted(shards, key=lambda s: (s[1], s[0])):
        pairs = parse_body(body)
        if not isinstance(pairs, Obj) or not body.rstrip().endswith("}"):
            continue
        for pos, (k, v) in enumerate(pairs, start=1):
            rows.append((shard_id, exported_at, pos, k, v))
    return [(i + 1,) + r for i, r in enumerate(rows)]


def game_id(key):
    if re.fullmatch(r"[0-9]+", key) and int(key) < 2**63:
        return int(key)
    return None


def latest(scanned):
    best = {}
    for src_pos, shard_id, exported_at, pos, key, value in scanned:
        gid = game_id(key)
        if gid is None:
            continue
        versions = best.get(gid, (None, 0))[1] + 1
        best[gid] = ((src_pos, as_dict(value)), versions)
    return {g: (sp, rec, n) for g, ((sp, rec), n) in best.items()}


def text_of(v):
    if v is MISSING or v is None:
        return None
    if isinstance(v, str):
        return None if v in SENTINELS else v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(to_plain(v), separators=(",", ":"))


def number(v):
    t = text_of(v)
    if t is None or not PLAIN.match(t):
        return None
    x = float(t)
    return None if math.isinf(x) or math.isnan(x) else x


def integer(v):
    x = number(v)
    if x is None or x != math.floor(x) or not (-(2**31) <= x <= 2**31 - 1):
        return None
    return int(x)


def clean_list(v):
    if isinstance(v, list) and not isinstance(v, Obj):
        kept = []
        for e in v:
            if e is None:
                continue
            s = e if isinstance(e, str) else json.dumps(to_plain(e), separators=(",", ":"))
            if s.strip().lower() in JUNK:
                continue
            kept.append(s)
        return kept or ["Unknown"]
    if v is MISSING or v is None or (isinstance(v, str) and v in SENTINELS):
        return ["Unknown"]
    return [v if isinstance(v, str) else json.dumps(to_plain(v))]


def release_date(v):
    t = text_of(v)
    if t is None:
        return None
    m = MDY.match(t)
    try:
        if m:
            return dt.date(int(m.group(3)), MONTHS.index(m.group(1)) + 1, int(m.group(2)))
        m = ISO.match(t)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None
    return None


def clean(shards):
    out = {}
    for gid, (src_pos, rec, _) in latest(scan(shards)).items():
        def g(f):
            return rec.get(f, MISSING)

        def score(f):
            n = integer(g(f))
            return None if n == 0 else n

        devs, pubs, genres = clean_list(g("developers")), clean_list(g("publishers")), clean_list(g("genres"))
        name = text_of(g("name"))
        out[gid] = {
            "game_id": gid, "src_pos": src_pos,
            "name": "Unknown" if name is None else name,
            "release_date": release_date(g("release_date")),
            "required_age": integer(g("required_age")), "price": number(g("price")),
            "about_the_game": text_of(g("about_the_game")) if text_of(g("about_the_game")) is not None else "Unknown",
            "developers": devs, "publishers": pubs, "genres": genres,
            "developer_name": devs[0], "publisher_name": pubs[0],
            "achievements": integer(g("achievements")),
            "average_playtime_forever": integer(g("average_playtime_forever")),
            "discount": integer(g("discount")), "peak_ccu": integer(g("peak_ccu")),
            "metacritic_score": score("metacritic_score"), "user_score": score("user_score"),
        }
    return out


def first_seen(games, field):
    firsts = {}
    for g in games.values():
        v = g[field]
        if v is not None and (v not in firsts or g["src_pos"] < firsts[v]):
            firsts[v] = g["src_pos"]
    return {v: i + 1 for i, (v, _) in enumerate(sorted(firsts.items(), key=lambda kv: kv[1]))}


def star(games):
    dev, pub, date = first_seen(games, "developer_name"), first_seen(games, "publisher_name"), first_seen(games, "release_date")
    names = sorted({x for g in games.values() for x in g["genres"]})
    genre = {n: i + 1 for i, n in enumerate(names)}
    bridge = {(g["game_id"], genre[x]) for g in games.values() for x in g["genres"]}
    fact = {
        g["game_id"]: (dev[g["developer_name"]], pub[g["publisher_name"]], date.get(g["release_date"]),
                       g["price"], g["achievements"], g["peak_ccu"], g["average_playtime_forever"],
                       None if g["discount"] is None else g["discount"] * 0.01)
        for g in games.values()
    }
    return dev, pub, date, genre, bridge, fact
