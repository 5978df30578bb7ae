"""CSV files held as text: splitting records and fields with JVM regular expressions.

Export files arrive as one text value per file. A file is split into records with
one regular expression (quoted fields may hold commas, quotes and line breaks), then
each record into fields with another; all of it stays inside Spark's expression
engine. Quantifiers are possessive so long quoted fields never backtrack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.functions.dates import parse_release_date
from ludostat.functions.numbers import text_to_double, text_to_int

_QUOTED = r'"(?:[^"]++|"")*+"'
_UNQUOTED_IN_RECORD = r"(?:[^,\r\n]|\r(?!\n))*+"
_FIELD_IN_RECORD = rf"(?:{_QUOTED}(?=,|\r?\n|\z)|{_UNQUOTED_IN_RECORD})"
# One record (group 1) and the line break that ends it; a final line break is optional.
RECORD_PATTERN = rf"({_FIELD_IN_RECORD}(?:,{_FIELD_IN_RECORD})*+)(?:\r?\n|\z)"
# Inside one record with a comma put in front: every field follows its own comma.
FIELD_PATTERN = rf",({_QUOTED}(?=,|\z)|[^,]*+)"
_WHOLE_QUOTED = rf"^{_QUOTED}\z"


def split_records(content: Column) -> Column:
    """The file's records as raw text, in order; a blank line is a record with one empty field."""
    # The pattern also matches the empty rest after the last record.
    found = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)
    return F.slice(found, F.lit(1), F.size(found) - 1)


def raw_fields(record: Column) -> Column:
    """The record's fields, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def resolve_field(raw: Column) -> Column:
    """Quotes resolved and doubled quotes made single; an empty unquoted field is null."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))
    return (
        F.when(raw.rlike(_WHOLE_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
        .when(raw == F.lit(""), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def fields_of(record: Column) -> Column:
    return F.transform(raw_fields(record), resolve_field)


def scan_csv(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per record after each file's header, with the header and the fields.

    ``record_no`` is 1 for the first record after the header.
    """
    recs = files.select("file_id", split_records(F.col(content)).alias("_recs"))
    with_header = recs.select("file_id", fields_of(F.get("_recs", 0)).alias("header"), "_recs")
    return with_header.select("file_id", "header", F.posexplode("_recs").alias("_n", "_rec")).filter(
        F.col("_n") > 0
    ).select(
        "file_id",
        F.col("_n").cast("int").alias("record_no"),
        "header",
        fields_of(F.col("_rec")).alias("fields"),
    )


def check_csv_alignment(files: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's: the shifted rows."""
    rows = scan_csv(files)
    return rows.select(
        "file_id",
        "record_no",
        F.size("fields").alias("field_count"),
        F.size("header").alias("header_count"),
    ).filter(F.col("field_count") != F.col("header_count"))


def _by_name(name: str) -> Column:
    pos = F.array_position(F.col("header"), name)
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _text(name: str) -> Column:
    cell = _by_name(name)
    return F.when(cell != "", cell)


def _split_list(cell: Column) -> Column:
    return F.when(cell.isNotNull() & (cell != ""), F.split(cell, ",", -1))


def game_key(text: Column) -> Column:
    """A plain non-negative integer that fits 64 bits; anything else gives null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def csv_catalog_records(files: DataFrame) -> DataFrame:
    """The files' records typed like the cleaned catalog, plus quarantine flags."""
    return typed_records(scan_csv(files))


def typed_records(rows: DataFrame) -> DataFrame:
    """Records as ``scan_csv`` gives them, typed like the cleaned catalog.

    Adds ``aligned`` (field count equals the header's) and ``key_ok`` (AppID is a
    plain non-negative integer that fits 64 bits).
    """
    gid = game_key(_by_name("AppID"))
    return rows.select(
        "file_id",
        "record_no",
        (F.size("fields") == F.size("header")).alias("aligned"),
        gid.isNotNull().alias("key_ok"),
        gid.alias("game_id"),
        _text("Name").alias("name"),
        parse_release_date(_by_name("Release date")).alias("release_date"),
        text_to_int(_by_name("Required age")).alias("required_age"),
        text_to_double(_by_name("Price")).alias("price"),
        text_to_int(_by_name("Discount")).alias("discount"),
        text_to_int(_by_name("Peak CCU")).alias("peak_ccu"),
        text_to_int(_by_name("Achievements")).alias("achievements"),
        text_to_int(_by_name("Average playtime forever")).alias("average_playtime_forever"),
        _split_list(_by_name("Developers")).alias("developers"),
        _split_list(_by_name("Publishers")).alias("publishers"),
        _split_list(_by_name("Genres")).alias("genres"),
        _text("About the game").alias("about_the_game"),
    )


CSV_CATALOG_COLUMNS = [
    "file_id", "record_no", "game_id", "name", "release_date", "required_age", "price", "discount", "peak_ccu",
    "achievements", "average_playtime_forever", "developers", "publishers", "genres", "about_the_game",
]


def imported(records: DataFrame) -> DataFrame:
    """The typed records that belong in the catalog."""
    return records.filter(F.col("aligned") & F.col("key_ok")).select(*CSV_CATALOG_COLUMNS)


def set_aside(records: DataFrame) -> DataFrame:
    """The typed records that do not, with the reason."""
    reason = F.when(~F.col("aligned"), F.lit("field_count")).otherwise(F.lit("bad_app_id"))
    return records.filter(~(F.col("aligned") & F.col("key_ok"))).select("file_id", "record_no", reason.alias("reason"))


def csv_catalog_import(files: DataFrame) -> DataFrame:
    """Typed catalog rows from the CSV export; shifted records and bad AppIDs are left out."""
    return imported(csv_catalog_records(files))


def csv_catalog_quarantine(files: DataFrame) -> DataFrame:
    """The records set aside by the import, with the reason."""
    return set_aside(csv_catalog_records(files))
