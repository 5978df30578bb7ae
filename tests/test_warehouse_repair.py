"""Double names and lost references in a stored warehouse."""

from ludostat.plans import refresh, repair
from ludostat.schemas import WAREHOUSE_LAYOUT

# A made-up warehouse after two appending loads.
ROWS = {
    "dim_games": [(1, "a", 0, "x"), (2, "b", 0, "y"), (3, "c", 0, "z")],
    "dim_developers": [(1, "Dev"), (2, "dev"), (5, "Dev"), (6, "Other")],
    "dim_publishers": [(1, "Pub"), (2, "Pub")],
    "dim_date": [(1, None, None, None, None), (2, None, None, None, None)],
    "dim_genres": [(1, "Indie"), (2, "Action"), (3, "Indie")],
    "fact_game_statistics": [
        (1, 5, 2, 2, 1.0, 0, 5, 0, 0.0), (2, 2, 9, None, 2.0, 0, 6, 0, 0.0), (3, 7, 1, 8, 0.0, 0, 0, 0, 0.0), (9, 1, 1, 1, 1.0, 0, 1, 0, 0.0),
    ],
    "bridge_game_genres": [(1, 3), (1, 1), (1, 2), (2, 4), (8, 1)],
    "fact_achievements": [(1, 50.0), (7, 1.0)],
}


def test_repair_merges_names_and_sets_lost_rows_aside(spark, tmp_path):
    tables = {t: spark.createDataFrame(ROWS[t], ", ".join(f"{c} {k}" for c, k in layout)) for t, layout in WAREHOUSE_LAYOUT.items()}
    wh = refresh.Warehouse(spark, str(tmp_path))
    expected = [(1, 1, 1, 2, [1, 2], 50.0), (2, 2, None, None, [], None), (3, None, 1, None, [], None)]
    assert sorted(tuple(r) for r in repair.repair_warehouse(wh, tables, "first").collect()) == expected
    assert sorted(tuple(r) for r in wh.staged("first", "lost_references").collect() if r["genre_id"]) == [
        ("bridge_game_genres", 2, 4, "lost_genre"), ("bridge_game_genres", 8, 1, "lost_game"),
    ]
    assert wh.staged("first", "lost_references").count() == 4
    assert {r[1] for r in wh.current_tables()["dim_developers"].collect()} == {"Dev", "dev", "Other"}
    # A second repair finds nothing to do.
    assert sorted(tuple(r) for r in repair.repair_warehouse(wh, wh.current_tables(), "second").collect()) == expected
    assert wh.staged("second", "lost_references").isEmpty()
