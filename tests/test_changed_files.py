"""Stored tables that grow or change between loads. All games here are made up for the tests."""

import pytest

from catalog_rows import RESPONSE_SCHEMA, SHARD_SCHEMA, golden_responses, shard_rows
from ludostat.plans import refresh, star
from ludostat.sources.files import list_folders


def game(name, price, genre, players):
    return {"name": name, "price": price, "genres": [genre], "peak_ccu": players, "developers": [f"{name} Studio"]}


def test_only_new_contents_are_parsed(spark, tmp_path):
    responses = spark.createDataFrame(golden_responses(), RESPONSE_SCHEMA)
    bodies = [{"10": game("Old", 1.0, "RPG", 5)}, {"20": game("Gone", 2.0, "Action", 6)}, "cut {", {"10": game("New", 3.0, "RPG", 7)}, {}]
    files = shard_rows(bodies)
    wh = refresh.Warehouse(spark, str(tmp_path / "w"))

    def load(rows, version):
        """The tables after a load, how many contents it parsed, and the tables of a full refresh."""
        known = set(list_folders(spark, f"{wh.root}/parsed"))
        present = spark.createDataFrame(rows, SHARD_SCHEMA)
        refresh.refresh_changed_files(wh, present, responses, version)
        (latest,) = set(list_folders(spark, f"{wh.root}/parsed")) - known
        whole = refresh.Warehouse(spark, str(tmp_path / version))
        refresh.full_refresh(whole, present, responses, version)
        tables = [{t: sorted(map(str, df.collect())) for t, df in w.current_tables().items()} for w in (wh, whole)]
        assert tables[0] == tables[1]
        return tables[0]["dim_games"], spark.read.parquet(f"{wh.root}/parsed/{latest}").count()

    games, parsed = load(files, "v1")
    assert parsed == 5 and len(games) == 2 and "New" in games[0]
    # The newest version of game 10 vanishes, game 20's file has new content, and a copy arrives.
    changed = shard_rows([{"30": game("Fresh", 2.0, "Action", 6)}])[0][3]
    rows = [files[0], (*files[1][:3], changed), files[2], files[4], (9, "copy.json", files[4][2], files[0][3])]
    games, parsed = load(rows, "v2")
    assert parsed == 1 and len(games) == 2 and "Old" in games[0] and "Fresh" in games[1]


def test_new_names_are_merged_once(spark, tmp_path):
    columns = ("developer_name", "developer_id", "developer_name")
    catalog = lambda names: spark.createDataFrame(list(enumerate(names, 1)), "src_pos long, developer_name string")
    folder = str(tmp_path / "names")
    assert sorted(map(tuple, star.merge_into_dimension(folder, catalog(["B", "A", "B"]), *columns).collect())) == [(1, "B"), (2, "A")]
    new = catalog(["z", "A", None, "a ", "z"])
    for _ in range(2):
        merged = star.merge_into_dimension(folder, new, *columns)
        assert sorted(map(tuple, merged.collect())) == [(1, "B"), (2, "A"), (3, "z"), (4, "a ")]
    assert len(list_folders(spark, folder)) == 2


def test_tables_are_created_once_and_filled_by_name(spark, tmp_path):
    database, tables = "warehouse_of_a_test", {t: refresh.empty_table(spark, t) for t in refresh.LOAD_ORDER}
    refresh.create_tables(spark, database, str(tmp_path / "db"))
    genres = spark.createDataFrame([("RPG", "7")], "genre_name string, genre_id string")
    refresh.fill_tables(spark, database, tables | {"dim_genres": genres})
    refresh.create_tables(spark, database, str(tmp_path / "db"))
    with pytest.raises(ValueError, match="genre_id"):
        refresh.fill_tables(spark, database, tables | {"dim_genres": genres.replace("7", "seven")})
    assert [tuple(r) for r in spark.table(f"{database}.dim_genres").collect()] == [(7, "RPG")]
    rows = [tuple(r) for r in refresh.layout_rows(spark, database).collect()]
    assert len(rows) == 28 and ("dim_date", 2, "release_date", "date") in rows and rows[0] == ("dim_games", 1, "game_id", "bigint")
