"""From scanned catalog records to the cleaned catalog, one row per game.

Every step is a narrow projection over one parsed record except the choice of the
latest version, a single aggregation on game_id that combines map-side, so a game
repeated in many files (or a hot key) costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.functions.dates import parse_release_date
from ludostat.functions.json_values import accept_repeated_keys, clean_list_field, is_missing_field, scalar_field
from ludostat.functions.numbers import text_to_double, text_to_int
from ludostat.sources.keyed_json import numbered_records, parsed_files, with_game_key

# Scalar catalog fields that the cleaning reads, in the order they are reported.
SCALAR_FIELDS = [
    "name",
    "release_date",
    "about_the_game",
    "required_age",
    "price",
    "achievements",
    "average_playtime_forever",
    "discount",
    "peak_ccu",
    "metacritic_score",
    "user_score",
]
LIST_FIELDS = ["developers", "publishers", "genres"]
TEXT_FIELDS = ["name", "about_the_game"]
INT_FIELDS = ["required_age", "achievements", "average_playtime_forever", "discount", "peak_ccu"]
SCORE_FIELDS = ["metacritic_score", "user_score"]

_V = "_v"


def latest_game_versions(files: DataFrame) -> DataFrame:
    """One row per valid game id: the occurrence with the greatest src_pos, and a count."""
    return latest_of_parsed(parsed_files(files))


def latest_of_parsed(parsed: DataFrame) -> DataFrame:
    return versions_by_game(with_game_key(numbered_records(parsed)).filter("key_ok"))


def versions_by_game(keyed: DataFrame) -> DataFrame:
    winner = F.max_by(F.struct("src_pos", "shard_id", "exported_at", "record"), F.col("src_pos"))
    return (
        keyed.groupBy("game_id")
        .agg(winner.alias("_w"), F.count(F.lit(1)).cast("int").alias("versions"))
        .select(
            "game_id",
            F.col("_w.src_pos").alias("src_pos"),
            F.col("_w.shard_id").alias("shard_id"),
            F.col("_w.exported_at").alias("exported_at"),
            "versions",
            F.col("_w.record").alias("record"),
        )
    )


def _parsed(versions: DataFrame) -> DataFrame:
    accept_repeated_keys(versions.sparkSession)
    return versions.withColumn(_V, F.try_parse_json("record"))


def _v() -> Column:
    return F.col(_V)


def sentinels_to_null(versions: DataFrame) -> DataFrame:
    """Scalar fields as text, with absent, JSON null and exact sentinels as null."""
    p = _parsed(versions)
    return p.select("game_id", *[scalar_field(_v(), f).alias(f) for f in SCALAR_FIELDS])


def _typed_columns() -> dict[str, Column]:
    v = _v()
    cols: dict[str, Column] = {}
    for f in TEXT_FIELDS:
        cols[f] = F.coalesce(scalar_field(v, f), F.lit("Unknown"))
    cols["price"] = text_to_double(scalar_field(v, "price"))
    for f in INT_FIELDS:
        cols[f] = text_to_int(scalar_field(v, f))
    return cols


def fill_unknown(versions: DataFrame) -> DataFrame:
    """Missing names and descriptions become "Unknown"; numbers are typed, bad ones null."""
    c = _typed_columns()
    order = ["name", "about_the_game", "required_age", "price", "achievements",
             "average_playtime_forever", "discount", "peak_ccu"]
    return _parsed(versions).select("game_id", *[c[k].alias(k) for k in order])


def clean_list_fields(versions: DataFrame) -> DataFrame:
    p = _parsed(versions)
    return p.select("game_id", *[clean_list_field(_v(), f).alias(f) for f in LIST_FIELDS])


def first_developer_publisher(versions: DataFrame) -> DataFrame:
    p = _parsed(versions)
    return p.select(
        "game_id",
        F.get(clean_list_field(_v(), "developers"), 0).alias("developer_name"),
        F.get(clean_list_field(_v(), "publishers"), 0).alias("publisher_name"),
    )


def _score(f: str) -> Column:
    n = text_to_int(scalar_field(_v(), f))
    return F.when(n != 0, n)


def zero_scores_to_null(versions: DataFrame) -> DataFrame:
    """Review scores typed as numbers, with 0 meaning no score."""
    return _parsed(versions).select("game_id", *[_score(f).alias(f) for f in SCORE_FIELDS])


def release_dates(versions: DataFrame) -> DataFrame:
    d = parse_release_date(scalar_field(_v(), "release_date"))
    return _parsed(versions).select(
        "game_id",
        d.alias("release_date"),
        F.year(d).alias("release_year"),
        F.month(d).alias("release_month"),
        F.dayofmonth(d).alias("release_day"),
    )


CLEAN_COLUMNS = [
    "game_id", "src_pos", "name", "release_date", "required_age", "price", "about_the_game",
    "developers", "publishers", "genres", "developer_name", "publisher_name", "achievements",
    "average_playtime_forever", "discount", "peak_ccu", "metacritic_score", "user_score",
]


def clean_versions(versions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned catalog from one record per game (game_id, src_pos, record).

    All fields come out of one parse of the record in a single projection. Columns of
    ``versions`` named in ``keep`` pass through.
    """
    c = _typed_columns()
    lists = (
        _parsed(versions)
        .select(
            "game_id",
            "src_pos",
            *keep,
            _V,
            *[clean_list_field(_v(), f).alias(f) for f in LIST_FIELDS],
        )
    )
    v = _v()
    return lists.select(
        "game_id",
        "src_pos",
        *keep,
        c["name"].alias("name"),
        parse_release_date(scalar_field(v, "release_date")).alias("release_date"),
        c["required_age"].alias("required_age"),
        c["price"].alias("price"),
        c["about_the_game"].alias("about_the_game"),
        "developers",
        "publishers",
        "genres",
        F.get("developers", 0).alias("developer_name"),
        F.get("publishers", 0).alias("publisher_name"),
        c["achievements"].alias("achievements"),
        c["average_playtime_forever"].alias("average_playtime_forever"),
        c["discount"].alias("discount"),
        c["peak_ccu"].alias("peak_ccu"),
        _score("metacritic_score").alias("metacritic_score"),
        _score("user_score").alias("user_score"),
    )


def clean_catalog(files: DataFrame) -> DataFrame:
    """Catalog files to the cleaned catalog: scan, keep valid keys, latest version, clean."""
    return clean_versions(latest_game_versions(files))


def versions_from_typed(raw: DataFrame) -> DataFrame:
    """Turn an already split catalog (one typed column per field) into record form.

    Each row becomes (game_id, src_pos, record) with the fields serialized as one JSON
    object, so the same cleaning path reads it; null fields count as absent.
    """
    fields = [c for c in raw.columns if c not in ("game_id", "src_pos")]
    return raw.select(
        F.col("game_id").cast("long").alias("game_id"),
        F.col("src_pos").cast("long").alias("src_pos"),
        F.to_json(F.struct(*fields)).alias("record"),
    )


def missing_field_flags(versions: DataFrame) -> DataFrame:
    """One boolean column per reported field: is it missing after sentinel replacement?"""
    p = _parsed(versions)
    return p.select(
        "game_id",
        *[is_missing_field(_v(), f).alias(f) for f in SCALAR_FIELDS + LIST_FIELDS],
    )


def duplicate_game_keys(keyed: DataFrame) -> DataFrame:
    """Games held by two or more records, with the top-level fields that differ.

    Field values are compared as parsed JSON (objects compare regardless of key
    order); a field absent from some versions counts as changed. Only games that do
    repeat are expanded to one row per field.
    """
    ok = keyed.filter("key_ok")
    repeated = (
        ok.groupBy("game_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("versions"),
            F.min_by("shard_id", "src_pos").alias("first_shard_id"),
            F.max_by("shard_id", "src_pos").alias("last_shard_id"),
        )
        .filter(F.col("versions") >= 2)
    )
    fields = ok.join(repeated.select("game_id"), "game_id", "left_semi").select(
        "game_id",
        F.explode(F.from_json("record", "map<string,variant>")).alias("field", "_value"),
    )
    # Variant JSON text is canonical: strings stay quoted and object keys are sorted.
    canonical = F.to_json("_value")
    per_field = fields.groupBy("game_id", "field").agg(
        F.count(F.lit(1)).alias("_present"), F.count_distinct(canonical).alias("_values")
    )
    with_versions = per_field.join(repeated.select("game_id", "versions"), "game_id")
    changed = (
        with_versions.filter((F.col("_values") > 1) | (F.col("_present") < F.col("versions")))
        .groupBy("game_id")
        .agg(F.array_sort(F.collect_set("field")).alias("changed_fields"))
    )
    return repeated.join(changed, "game_id", "left").select(
        "game_id",
        "versions",
        "first_shard_id",
        "last_shard_id",
        F.coalesce("changed_fields", F.array().cast("array<string>")).alias("changed_fields"),
    )


# Reference SQL (DuckDB) over the raw catalog_shards table, used to test the cleaning above.
def _field_text_sql(field: str) -> str:
    """A record field as text after sentinel replacement, in DuckDB's JSON functions."""
    path = f"'$.\"{field}\"'"
    return (
        f"CASE WHEN json_type(record, {path}) IS NULL OR json_type(record, {path}) = 'NULL' THEN NULL "
        f"WHEN json_type(record, {path}) = 'VARCHAR' THEN "
        f"CASE WHEN json_extract_string(record, {path}) IN ('', '[]', 'null', 'N/A', 'None', 'NaN') THEN NULL "
        f"ELSE json_extract_string(record, {path}) END "
        f"ELSE CAST(json_extract(record, {path}) AS VARCHAR) END"
    )


def _double_sql(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) END"
    )


def _int_sql(text: str) -> str:
    d = _double_sql(text)
    return (
        f"CASE WHEN {d} = floor({d}) AND {d} BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST({d} AS INTEGER) END"
    )


def record_price_sql() -> str:
    """The price of a record, in DuckDB."""
    return _double_sql(_field_text_sql("price"))


def _latest_sql() -> str:
    from ludostat.sources.keyed_json import LATEST_GAME_VERSIONS_SQL

    return LATEST_GAME_VERSIONS_SQL


FILL_UNKNOWN_SQL = f"""
WITH latest AS ({_latest_sql()})
SELECT game_id,
       coalesce({_field_text_sql("name")}, 'Unknown') AS name,
       coalesce({_field_text_sql("about_the_game")}, 'Unknown') AS about_the_game,
       {_int_sql(_field_text_sql("required_age"))} AS required_age,
       {_double_sql(_field_text_sql("price"))} AS price,
       {_int_sql(_field_text_sql("achievements"))} AS achievements,
       {_int_sql(_field_text_sql("average_playtime_forever"))} AS average_playtime_forever,
       {_int_sql(_field_text_sql("discount"))} AS discount,
       {_int_sql(_field_text_sql("peak_ccu"))} AS peak_ccu
FROM latest
"""

ZERO_SCORES_TO_NULL_SQL = f"""
WITH latest AS ({_latest_sql()}),
typed AS (
  SELECT game_id, {_int_sql(_field_text_sql("metacritic_score"))} AS m,
         {_int_sql(_field_text_sql("user_score"))} AS u FROM latest)
SELECT game_id, nullif(m, 0) AS metacritic_score, nullif(u, 0) AS user_score FROM typed
"""

_MONTHS_SQL = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"

PARSE_RELEASE_DATE_SQL = f"""
WITH latest AS ({_latest_sql()}),
texts AS (SELECT game_id, {_field_text_sql("release_date")} AS t FROM latest),
parsed AS (
  SELECT game_id,
    CASE
      WHEN regexp_full_match(t, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{1,2}}, [0-9]{{4}}') THEN
        TRY_CAST(regexp_extract(t, ', ([0-9]{{4}})$', 1) || '-' ||
                 lpad(CAST(list_position({_MONTHS_SQL}, substr(t, 1, 3)) AS VARCHAR), 2, '0') || '-' ||
                 lpad(regexp_extract(t, ' ([0-9]{{1,2}}),', 1), 2, '0') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(t AS DATE)
    END AS d
  FROM texts)
SELECT game_id, d AS release_date, CAST(year(d) AS INTEGER) AS release_year,
       CAST(month(d) AS INTEGER) AS release_month, CAST(day(d) AS INTEGER) AS release_day
FROM parsed
"""


def _list_sql(field: str) -> str:
    """A cleaned list field in DuckDB: junk elements dropped, empty or missing gives Unknown."""
    path = f"'$.\"{field}\"'"
    element = (
        "CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') "
        "WHEN json_type(e) = 'NULL' THEN NULL ELSE CAST(e AS VARCHAR) END"
    )
    space = "[\\s\\pZ\\x{0B}\\x{85}\\x{1C}-\\x{1F}]"
    junk = (
        f"lower(regexp_replace(x, '^{space}+|{space}+$', '', 'g')) IN ('', '[]', 'null', 'n/a', 'none', 'na', 'nan')"
    )
    kept = (
        f"list_filter(list_transform(json_extract(record, '$.\"{field}\"[*]'), lambda e: {element}), "
        f"lambda x: x IS NOT NULL AND NOT ({junk}))"
    )
    return (
        f"CASE WHEN json_type(record, {path}) = 'ARRAY' THEN "
        f"CASE WHEN len({kept}) > 0 THEN {kept} ELSE ['Unknown'] END "
        f"WHEN {_field_text_sql(field)} IS NULL THEN ['Unknown'] "
        f"ELSE [{_field_text_sql(field)}] END"
    )


CLEAN_LIST_FIELDS_SQL = f"""
WITH latest AS ({_latest_sql()})
SELECT game_id, {_list_sql("developers")} AS developers, {_list_sql("publishers")} AS publishers,
       {_list_sql("genres")} AS genres
FROM latest
"""

FIRST_DEVELOPER_PUBLISHER_SQL = f"""
SELECT game_id, developers[1] AS developer_name, publishers[1] AS publisher_name
FROM ({CLEAN_LIST_FIELDS_SQL})
"""

# The cleaned columns the star schema reads, joined from the pieces above.
CLEAN_CORE_SQL = f"""
SELECT l.game_id, l.src_pos, f.price, f.achievements, f.peak_ccu, f.average_playtime_forever, f.discount,
       d.release_date, c.developers[1] AS developer_name, c.publishers[1] AS publisher_name, c.genres
FROM ({_latest_sql()}) l
JOIN ({FILL_UNKNOWN_SQL}) f USING (game_id)
JOIN ({PARSE_RELEASE_DATE_SQL}) d USING (game_id)
JOIN ({CLEAN_LIST_FIELDS_SQL}) c USING (game_id)
"""

CLEAN_CATALOG_SQL = f"""
SELECT l.game_id, l.src_pos, f.name, d.release_date, f.required_age, f.price, f.about_the_game,
       c.developers, c.publishers, c.genres, c.developers[1] AS developer_name, c.publishers[1] AS publisher_name,
       f.achievements, f.average_playtime_forever, f.discount, f.peak_ccu, z.metacritic_score, z.user_score
FROM ({_latest_sql()}) l
JOIN ({FILL_UNKNOWN_SQL}) f USING (game_id)
JOIN ({PARSE_RELEASE_DATE_SQL}) d USING (game_id)
JOIN ({CLEAN_LIST_FIELDS_SQL}) c USING (game_id)
JOIN ({ZERO_SCORES_TO_NULL_SQL}) z USING (game_id)
"""

HEAD_ROWS_SQL = f"""
SELECT src_pos, game_id, coalesce({_field_text_sql("name")}, 'Unknown') AS name
FROM ({_latest_sql()}) ORDER BY src_pos LIMIT 5
"""


def _missing_sql(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (
        f"(json_type(record, {path}) IS NULL OR json_type(record, {path}) = 'NULL' OR "
        f"(json_type(record, {path}) = 'VARCHAR' AND json_extract_string(record, {path}) "
        f"IN ('', '[]', 'null', 'N/A', 'None', 'NaN')))"
    )


NULL_COUNTS_SQL = f"""
WITH latest AS ({_latest_sql()})
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, CAST(count(*) FILTER (WHERE {_missing_sql(f)}) AS BIGINT) AS null_count FROM latest"
    for f in SCALAR_FIELDS + LIST_FIELDS
)

NULL_FRACTIONS_SQL = f"""
WITH latest AS ({_latest_sql()})
""" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS column_name, "
    f"CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {_missing_sql(f)}) AS DOUBLE) / count(*) END "
    f"AS null_fraction FROM latest"
    for f in SCALAR_FIELDS + LIST_FIELDS
)
