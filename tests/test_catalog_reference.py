"""The catalog plans on the stored tables against the plain-Python statement of the rules."""

import os

import pytest

import reference_catalog as ref
from ludostat.plans import catalog, star


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def both(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    files = spark.read.parquet(os.path.join(root, "catalog_shards.parquet"))
    shards = [(r["shard_id"], r["exported_at"], r["body"]) for r in files.collect()]
    clean = catalog.clean_catalog(files)
    return files, clean, ref.clean(shards), shards


def test_scan_positions(spark, both):
    files, _, _, shards = both
    from ludostat.sources.keyed_json import scan_keyed_json

    got = [(r["src_pos"], r["shard_id"], r["pos"], r["record_key"]) for r in scan_keyed_json(files).collect()]
    want = [(sp, sh, pos, key) for sp, sh, _, pos, key, _ in ref.scan(shards)]
    assert sorted(got) == want


def test_clean_catalog(both):
    _, clean, want, _ = both
    got = {r["game_id"]: r.asDict() for r in clean.collect()}
    assert set(got) == set(want)
    fields = [c for c in catalog.CLEAN_COLUMNS if c != "game_id"]
    bad = [(g, f, got[g][f], want[g][f]) for g in want for f in fields if got[g][f] != want[g][f]]
    assert not bad, bad[:5]


def test_star_tables(both):
    _, clean, want, _ = both
    tables = star.build_star(clean)
    dev, pub, date, genre, bridge, fact = ref.star(want)
    assert {r["developer_name"]: r["developer_id"] for r in tables["dim_developers"].collect()} == dev
    assert {r["publisher_name"]: r["publisher_id"] for r in tables["dim_publishers"].collect()} == pub
    assert {r["release_date"]: r["date_id"] for r in tables["dim_date"].collect()} == date
    assert {r["genre_name"]: r["genre_id"] for r in tables["dim_genres"].collect()} == genre
    assert {(r["game_id"], r["genre_id"]) for r in tables["bridge_game_genres"].collect()} == bridge
    assert tables["bridge_game_genres"].count() == len(bridge)
    got_fact = {r["game_id"]: tuple(r)[1:] for r in tables["fact_game_statistics"].collect()}
    assert got_fact == fact
