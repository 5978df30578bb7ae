"""Catalog files are read whole from any depth of a folder."""

import datetime

import pytest

from ludostat.plans.catalog import clean_versions, latest_game_versions
from ludostat.sources.catalog_files import read_catalog_files
from ludostat.sources.keyed_json import catalog_quarantine


def test_latest_export_wins_whatever_the_folder(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    newer, older = 1_791_763_200_000_001, 1_791_763_200_000_000
    (tmp_path / f"{newer}-1.json").write_text('{"10": {"name": "New"}}\r\n')
    (tmp_path / "a" / f"{older}-2.json").write_text('{"10": {"name": "Old"}, "20": {"name": "Zoë"}, "x": {}}', "utf-8")
    (tmp_path / "a" / "b" / f"{older}-3.json").write_text("")
    files = read_catalog_files(spark, str(tmp_path))
    games = clean_versions(latest_game_versions(files), keep=("shard_id", "exported_at"))
    rows = {r.game_id: r for r in games.collect()}
    assert {i: (r.name, r.shard_id) for i, r in rows.items()} == {10: ("New", 1), 20: ("Zoë", 2)}
    assert rows[10].exported_at - rows[20].exported_at == datetime.timedelta(microseconds=1)
    rejected = {(r.shard_id, r.reason, r.record_key) for r in catalog_quarantine(files).collect()}
    assert rejected == {(3, "bad_json", None), (2, "bad_key", "x")}


def test_a_name_without_time_and_id_stops_the_job(spark, tmp_path):
    (tmp_path / "games.json").write_text("{}")
    with pytest.raises(Exception, match="no export time and file id"):
        read_catalog_files(spark, str(tmp_path)).collect()
