"""Field-by-field agreement between the CSV export and the JSON catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludostat.sources.csv_text import csv_catalog_import

TEXT_FIELDS = ["name", "about_the_game"]
COMPARED_FIELDS = [
    *TEXT_FIELDS, "release_date", "required_age", "price", "discount", "peak_ccu", "achievements",
    "average_playtime_forever",
]


def _comparable(field: str) -> Column:
    """The field, with "Unknown" text as missing; texts only need to be told apart, so a digest will do."""
    value = F.col(field)
    if field in TEXT_FIELDS:
        value = F.when(value != "Unknown", F.sha2(value, 256))
    return value.alias(field)


def csv_json_agreement(csv_files: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per compared field: games that both sides hold, and how their values relate.

    A game in several CSV records is taken from the latest exported file, then the
    greatest file_id, then the last record.
    """
    exported = csv_files.select("file_id", "exported_at")
    newest = F.max_by(F.struct(*COMPARED_FIELDS), F.struct("exported_at", "file_id", "record_no"))
    from_csv = (
        csv_catalog_import(csv_files)
        .select("file_id", "record_no", "game_id", *[_comparable(f) for f in COMPARED_FIELDS])
        .join(exported, "file_id")
        .groupBy("game_id")
        .agg(newest.alias("csv"))
    )
    from_json = clean.select("game_id", F.struct(*[_comparable(f) for f in COMPARED_FIELDS]).alias("json"))
    counts = [F.count(F.lit(1)).alias("games")]
    for field in COMPARED_FIELDS:
        a, b = F.col(f"csv.{field}"), F.col(f"json.{field}")
        counts.append(
            F.struct(
                F.lit(field).alias("field"),
                F.count_if(a.eqNullSafe(b)).alias("equal"),
                F.count_if(a != b).alias("different"),
                F.count_if(a.isNotNull() & b.isNull()).alias("csv_only"),
                F.count_if(a.isNull() & b.isNotNull()).alias("json_only"),
            ).alias(field)
        )
    totals = from_csv.join(from_json, "game_id").agg(*counts)
    return totals.select("games", F.explode(F.array(*COMPARED_FIELDS)).alias("_f")).select(
        "_f.field", "games", "_f.equal", "_f.different", "_f.csv_only", "_f.json_only"
    )
