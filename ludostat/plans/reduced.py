"""The catalog reduced to the fields that most games fill in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.functions.json_values import accept_repeated_keys
from ludostat.functions.text import is_cell_sentinel
from ludostat.sources.files import new_folder, write_table


def _filled_fields(versions: DataFrame) -> DataFrame:
    """game_id and ``fields``, a map from each filled-in top-level field to its JSON text."""
    accept_repeated_keys(versions.sparkSession)
    record = F.try_parse_json("record").try_cast("map<string,variant>")

    def filled(_, value):
        sentinel = (F.schema_of_variant(value) == "STRING") & is_cell_sentinel(F.try_variant_get(value, "$", "string"))
        return value.isNotNull() & ~F.is_variant_null(value) & ~sentinel

    texts = F.transform_values(F.map_filter(record, filled), lambda _, value: F.to_json(value))
    return versions.select("game_id", texts.alias("fields"))


def _column_names(fields: list[str]) -> dict[str, str]:
    """A column name per field; names that differ only by case, or from game_id, get underscores."""
    taken, names = {"game_id"}, {}
    for field in fields:
        name = field or "_"
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names[field] = name
    return names


def write_reduced_catalog(versions: DataFrame, parent: str) -> tuple[DataFrame, dict[str, str]]:
    """Store game_id and one column of JSON text per field that over half of the games fill in.

    Returns the stored table and each field's column name. A field is not filled in when it
    is absent, JSON null or a missing-value text. At most twice as many fields are kept as a
    game has on average, so their names fit the driver.
    """
    spark = versions.sparkSession
    # One entry without a name stands for the game itself and so counts all games.
    entries = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(F.map_keys("fields"), F.array().cast("array<string>")))
    counts = new_folder(parent, "field-counts")
    write_table(_filled_fields(versions).select(F.explode(entries).alias("field")).groupBy("field").count(), counts)
    counted = spark.read.parquet(counts)
    games = counted.where("field is null").first()
    kept = counted.where("field is not null").where(F.col("count") * 2 > (games["count"] if games else 0))
    names = _column_names([r["field"] for r in kept.select("field").orderBy("field").collect()])
    table = new_folder(parent, "reduced-catalog")
    columns = [F.element_at("fields", F.lit(field)).alias(name) for field, name in names.items()]
    write_table(_filled_fields(versions).select("game_id", *columns), table)
    return spark.read.parquet(table), names


def field_values(reduced: DataFrame, names: dict[str, str]) -> DataFrame:
    """The stored table as one row per game and filled-in field: game_id, field, value."""
    quoted = {field: "`" + name.replace("`", "``") + "`" for field, name in names.items()}
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in quoted.items()])
    return (
        reduced.select("game_id", F.explode(pairs.cast("array<struct<field:string,value:string>>")).alias("_p"))
        .select("game_id", "_p.field", "_p.value")
        .where("value is not null")
    )
