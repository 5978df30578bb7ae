"""Analytics against brute-force answers computed here from the same rows."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

import reference_catalog as ref
from ludostat import jobs
from ludostat.plans import analysis, catalog, ccu
from ludostat.sources.keyed_json import scan_keyed_json, with_game_key


def test_percentiles_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    samples = spark.read.parquet(os.path.join(root, "ccu_samples.parquet"))
    got = {r["game_id"]: r for r in ccu.ccu_percentiles(samples).collect()}
    values = defaultdict(dict)
    for r in samples.select("msg_id", "game_id", "players").collect():
        if r["players"] is not None and r["players"] >= 0:
            values[r["game_id"]][r["msg_id"]] = r["players"]
    assert set(got) == set(values)
    for game, msgs in values.items():
        xs = sorted(msgs.values())
        n = len(xs)
        assert got[game]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact_rank = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            v = got[game][col]
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - tol <= exact_rank <= hi + tol


def _fact(spark, rows):
    return spark.createDataFrame(rows, "game_id long, price double, peak_ccu int")


def test_price_fit_and_correlation(spark):
    pairs = [(0, 10), (5, 40), (10, 70), (20, 90), (None, 5), (3, None), (40, 400)]
    rows = [(i, None if p is None else float(p), c) for i, (p, c) in enumerate(pairs)]
    fact = _fact(spark, rows)
    xs = np.array([p for _, p, c in rows if p is not None and c is not None])
    ys = np.array([c for _, p, c in rows if p is not None and c is not None], dtype=float)
    slope, intercept = np.polyfit(xs, ys, 1)
    r = np.corrcoef(xs, ys)[0, 1]
    fit = analysis.players_price_fit(fact).first()
    assert fit["n"] == len(xs)
    assert fit["slope"] == pytest.approx(slope) and fit["intercept"] == pytest.approx(intercept)
    assert fit["r2"] == pytest.approx(r * r)
    corr = analysis.price_vs_players(fact).first()
    assert corr["n"] == len(xs) and corr["corr"] == pytest.approx(r)
    flat = _fact(spark, [(1, 5.0, 1), (2, 5.0, 9)])
    assert analysis.price_vs_players(flat).first()["corr"] is None
    assert analysis.players_price_fit(flat).first()["slope"] is None
    one = _fact(spark, [(1, 5.0, 1)])
    assert tuple(analysis.price_vs_players(one).first()) == (1, None)


def test_price_bands(spark):
    fact = _fact(spark, [(1, 0.0, 0), (2, 0.0, 10), (3, 4.99, None), (4, 5.0, 3), (5, 39.99, 0), (6, 40.0, 8), (7, None, 2)])
    got = {r["band"]: tuple(r)[1:] for r in analysis.price_band_players(fact).collect()}
    assert got == {
        "free": (2, 5.0, 10, 0.5), "under_5": (1, None, None, None), "5_to_10": (1, 3.0, 3, 0.0),
        "20_to_40": (1, 0.0, 0, 1.0), "40_plus": (1, 8.0, 8, 0.0), "unknown": (1, 2.0, 2, 0.0),
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_keys_and_null_counts(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    files = spark.read.parquet(os.path.join(root, "catalog_shards.parquet"))
    shards = [(r["shard_id"], r["exported_at"], r["body"]) for r in files.collect()]
    scanned = ref.scan(shards)
    occ = defaultdict(list)
    for src_pos, shard_id, _, _, key, value in scanned:
        gid = ref.game_id(key)
        if gid is not None:
            occ[gid].append((src_pos, shard_id, {k: json.dumps(ref.to_plain(v), sort_keys=True) for k, v in value}
                             if isinstance(value, ref.Obj) else {}))
    want = {}
    for gid, vs in occ.items():
        if len(vs) < 2:
            continue
        fields = set().union(*[set(d) for _, _, d in vs])
        changed = sorted(f for f in fields if len({d.get(f, "<absent>") for _, _, d in vs}) > 1)
        want[gid] = (len(vs), min(vs)[1], max(vs)[1], changed)
    keyed = with_game_key(scan_keyed_json(files))
    got = {r["game_id"]: (r["versions"], r["first_shard_id"], r["last_shard_id"], r["changed_fields"])
           for r in catalog.duplicate_game_keys(keyed).collect()}
    assert got == want

    latest = ref.latest(scanned)
    counts = defaultdict(int)
    for _, rec, _ in latest.values():
        for f in catalog.SCALAR_FIELDS + catalog.LIST_FIELDS:
            v = rec.get(f, ref.MISSING)
            if v is ref.MISSING or v is None or (isinstance(v, str) and v in ref.SENTINELS):
                counts[f] += 1
    got_counts = {r["column_name"]: r["null_count"] for r in jobs.null_counts(spark, root).collect()}
    assert got_counts == {f: counts[f] for f in catalog.SCALAR_FIELDS + catalog.LIST_FIELDS}


def test_orphans_and_peak_merge(spark):
    clean = spark.createDataFrame([(10,), (20,)], "game_id long")
    t = datetime(2026, 10, 1)
    responses = spark.createDataFrame([(1, 10), (2, 99), (3, 99)], "request_id long, game_id long")
    samples = spark.createDataFrame(
        [(1, 10, t, t, 50, "p"), (1, 10, t, t, 50, "p"), (2, 10, t, t, -1, "p"), (3, 20, t, t, None, "p"),
         (4, 77, t, t + timedelta(days=9), 5, "p")],
        "msg_id long, game_id long, sampled_at timestamp, received_at timestamp, players int, collector string")
    got = sorted(tuple(r) for r in ccu.orphan_references(clean, responses, samples).collect())
    assert got == [("ccu_samples", 77, 1), ("store_responses", 99, 2)]
    fact = spark.createDataFrame([(10, 70), (20, None), (30, 5)], "game_id long, peak_ccu int")
    merged = sorted(tuple(r) for r in ccu.peak_ccu_merge(fact, samples).collect())
    assert merged == [(10, 70, 50, 70), (20, None, None, None), (30, 5, None, 5)]
