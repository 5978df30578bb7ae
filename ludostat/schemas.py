"""The declared warehouse layout: tables, column order and types, keys and references."""

from __future__ import annotations

# Column names and Spark types of the eight warehouse tables, in declared order.
WAREHOUSE_LAYOUT: dict[str, list[tuple[str, str]]] = {
    "dim_games": [("game_id", "bigint"), ("name", "string"), ("required_age", "int"), ("about_the_game", "string")],
    "dim_developers": [("developer_id", "int"), ("developer_name", "string")],
    "dim_publishers": [("publisher_id", "int"), ("publisher_name", "string")],
    "dim_date": [
        ("date_id", "int"),
        ("release_date", "date"),
        ("release_year", "int"),
        ("release_month", "int"),
        ("release_day", "int"),
    ],
    "dim_genres": [("genre_id", "int"), ("genre_name", "string")],
    "fact_game_statistics": [
        ("game_id", "bigint"),
        ("developer_id", "int"),
        ("publisher_id", "int"),
        ("date_id", "int"),
        ("price", "double"),
        ("achievements", "int"),
        ("peak_ccu", "int"),
        ("average_playtime_forever", "int"),
        ("discount", "double"),
    ],
    "bridge_game_genres": [("game_id", "bigint"), ("genre_id", "int")],
    "fact_achievements": [("game_id", "bigint"), ("avg_ach_pct", "double")],
}

# Load order: parents before the tables that reference them.
LOAD_ORDER = [
    "dim_games",
    "dim_developers",
    "dim_publishers",
    "dim_date",
    "dim_genres",
    "fact_game_statistics",
    "bridge_game_genres",
    "fact_achievements",
]

PRIMARY_KEYS: dict[str, list[str]] = {
    "dim_games": ["game_id"],
    "dim_developers": ["developer_id"],
    "dim_publishers": ["publisher_id"],
    "dim_date": ["date_id"],
    "dim_genres": ["genre_id"],
    "fact_game_statistics": ["game_id"],
    "bridge_game_genres": ["game_id", "genre_id"],
    "fact_achievements": ["game_id"],
}

UNIQUE_NAMES: dict[str, str] = {
    "dim_developers": "developer_name",
    "dim_publishers": "publisher_name",
    "dim_genres": "genre_name",
}

# Columns that must be filled besides the primary keys.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "dim_developers": ["developer_name"],
    "dim_publishers": ["publisher_name"],
    "dim_genres": ["genre_name"],
    "bridge_game_genres": ["game_id", "genre_id"],
}

# (child table, child column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("fact_game_statistics", "game_id", "dim_games", "game_id"),
    ("fact_game_statistics", "developer_id", "dim_developers", "developer_id"),
    ("fact_game_statistics", "publisher_id", "dim_publishers", "publisher_id"),
    ("fact_game_statistics", "date_id", "dim_date", "date_id"),
    ("bridge_game_genres", "game_id", "dim_games", "game_id"),
    ("bridge_game_genres", "genre_id", "dim_genres", "genre_id"),
    ("fact_achievements", "game_id", "dim_games", "game_id"),
]

# Tables that reference each table, emptied together with it on a reload.
DEPENDENTS: dict[str, list[str]] = {}
for _child, _col, _parent, _key in FOREIGN_KEYS:
    DEPENDENTS.setdefault(_parent, [])
    if _child not in DEPENDENTS[_parent]:
        DEPENDENTS[_parent].append(_child)
