"""One large catalog file, cut everywhere. All games here are made up for the tests."""

import json

import pytest

from ludostat import jobs
from ludostat.plans.refresh import Warehouse
from ludostat.sources import keyed_json, one_file

TRICKY = [
    ("10", {"name": 'A "quoted" } brace', "tags": {"a": {"b": [1, {"c": "]}"}]}}}),
    ("20", {"name": "back\\slash\\", "about_the_game": "line\nbreak {{{ \\\" }"}),
    ("app_7", {"name": "bad key"}),
    ("10", {"name": "again, later", "genres": ["}", "{", "é日本"]}),
    ("30", {}),
    ("40", {"about_the_game": "{" * 40 + '"' * 40 + "}" * 40}),
]


def text_of(members, gap=""):
    return "{" + ",".join(f'{gap}{json.dumps(k)}:{gap}{json.dumps(v, ensure_ascii=False)}{gap}' for k, v in members) + "}"


@pytest.fixture
def read(spark, tmp_path):
    """Reads a text as one file in stretches of ``size`` bytes."""

    def run(text, size):
        folder = tmp_path / f"{size}-{abs(hash(text))}"
        folder.mkdir()
        (folder / "games.json").write_bytes(text.encode())
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            files = one_file.read_large_catalog(spark, str(folder / "games.json"), str(folder)).persist()
            files.count()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        return files

    return run


@pytest.mark.parametrize("size", [31, 64, 1000])
def test_records_are_whole_wherever_the_file_is_cut(spark, read, size):
    text = " \n" + text_of(TRICKY, gap="\n ") + "\n\n"
    files = read(text, size)
    rows = keyed_json.scan_keyed_json(files).orderBy("src_pos").collect()
    assert [(r["src_pos"], r["record_key"], json.loads(r["record"])) for r in rows] == [(i, *m) for i, m in enumerate(TRICKY, 1)]
    assert keyed_json.unreadable_files(files).count() == 0


def test_members_that_are_no_objects_and_empty_objects(read):
    files = read('{"1":null,"2":{"a":1},"3":[{"b":2}],"4":"}"}', 9)
    rows = keyed_json.scan_keyed_json(files).orderBy("src_pos").collect()
    assert [(r["record_key"], r["record"]) for r in rows] == [("1", "null"), ("2", '{"a":1}'), ("3", '[{"b":2}]'), ("4", '"}"')]
    assert keyed_json.scan_keyed_json(read("{ }", 9)).count() == 0


@pytest.mark.parametrize(
    "text",
    ["", "[1]", '{"1":{"a":2', '{"1":{"a":2}', '{"1":{"a":2}}}', '{"1":{}}{"2":{}}', '{"1":{"a":"}}', '{"1":{}} x', '{"1":{}}}x',
     '{"1":{},}', '{"1":{} "2":{}}', '{,"1":{}}', '{"1":{"a":}}', '{"1":{}},'],
)
def test_what_is_not_one_object_is_refused(read, text):
    try:
        files = read(text, 5)
    except Exception as error:
        assert "CatalogFileError" in f"{type(error)} {error}"
        return
    assert keyed_json.unreadable_files(files).count() > 0


def test_a_broken_file_leaves_the_published_tables(spark, tmp_path):
    games = [(k, v | {"developers": ["Some Studio"]}) for k, v in TRICKY]
    (tmp_path / "good.json").write_text(text_of(games))
    (tmp_path / "bad.json").write_text(text_of(games).replace('"name": "bad key"', '"name": bad key'))
    root = str(tmp_path / "warehouse")
    rows = {r["game_id"]: r for r in jobs.catalog_from_one_file(spark, str(tmp_path / "good.json"), root).collect()}
    assert {g: r["src_pos"] for g, r in rows.items()} == {10: 4, 20: 2, 30: 5, 40: 6} and rows[10]["name"] == "again, later"
    before = Warehouse(spark, root).manifest()
    with pytest.raises(one_file.CatalogFileError):
        jobs.catalog_from_one_file(spark, str(tmp_path / "bad.json"), root)
    assert Warehouse(spark, root).manifest() == before and len(before) == 8
