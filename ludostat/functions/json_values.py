"""Reading loosely typed JSON records and responses through Spark's Variant type.

A record is parsed once per row with ``try_parse_json``; each field is then read by
path, so a field may be absent, JSON null, a string, a number, a list or an object
without breaking the row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ludostat.functions.numbers import round_half_even_exact
from ludostat.functions.text import is_cell_sentinel, is_list_junk, strip_unicode


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session read JSON objects that repeat a key; the last value wins."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def field_variant(v: Column, field: str) -> Column:
    """The field as a variant; SQL null when absent, a variant null for JSON null."""
    return F.variant_get(v, _path(field), "variant")


def field_text(v: Column, field: str) -> Column:
    """Strings as they are, numbers and booleans as text, lists and objects as compact JSON."""
    return F.try_variant_get(v, _path(field), "string")


def is_json_string(fv: Column) -> Column:
    return F.schema_of_variant(fv) == F.lit("STRING")


def scalar_field(v: Column, field: str) -> Column:
    """Field text with absent, JSON null and the exact cell sentinels turned into null.

    Only JSON strings are compared with the sentinels: a real empty list stays "[]".
    """
    fv = field_variant(v, field)
    text = field_text(v, field)
    return F.when(is_json_string(fv) & is_cell_sentinel(text), F.lit(None).cast("string")).otherwise(text)


def is_missing_field(v: Column, field: str) -> Column:
    """Absent, JSON null, or a string equal to a cell sentinel."""
    fv = field_variant(v, field)
    return fv.isNull() | F.is_variant_null(fv) | (is_json_string(fv) & is_cell_sentinel(field_text(v, field)))


def clean_list_field(v: Column, field: str) -> Column:
    """A multi-valued field as a cleaned, never empty array of strings.

    A JSON list loses null and junk elements (non-string elements are read as their
    JSON text first); survivors keep order, spelling and repeats, and an empty result
    becomes ["Unknown"]. A missing field becomes ["Unknown"]. Any other scalar is a
    one-element list, taken as it is.
    """
    elements = F.try_variant_get(v, _path(field), "array<string>")
    kept = F.filter(elements, lambda x: ~is_list_junk(x))
    unknown = F.array(F.lit("Unknown"))
    return (
        F.when(elements.isNotNull(), F.when(F.size(kept) > 0, kept).otherwise(unknown))
        .when(is_missing_field(v, field), unknown)
        .otherwise(F.array(field_text(v, field)))
    )


# A decimal number inside text, white space allowed around it.
_SPACED_DECIMAL = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_SPACED_NAN = r"(?iU)^\s*[+-]?nan\s*$"


def percent_value(element: Column) -> Column:
    """One achievement element's percent as a double, by the lenient reading rules.

    Numbers count as they are, true as 1 and false as 0, text holding a decimal number
    as that number, text "nan" (any case) as NaN; absent, null and anything else add 0.
    """
    pv = F.variant_get(element, "$.percent", "variant")
    kind = F.schema_of_variant(pv)
    text = F.try_variant_get(pv, "$", "string")
    numeric = kind.startswith("DECIMAL") | kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
    return (
        F.when(pv.isNull(), F.lit(0.0))
        .when(numeric, F.try_variant_get(pv, "$", "double"))
        .when(kind == "BOOLEAN", F.when(text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((kind == "STRING") & text.rlike(_SPACED_NAN), F.lit(float("nan")))
        .when((kind == "STRING") & text.rlike(_SPACED_DECIMAL), strip_unicode(text).try_cast("double"))
        .otherwise(F.lit(0.0))
    )


def mean_completion_pct(status: Column, body: Column) -> Column:
    """Mean achievement completion of one API response, rounded to 2 places.

    Status 200 with {"achievementpercentages": {"achievements": [objects...]}} gives the
    mean of the elements' percents, summed in list order; a NaN percent makes it null.
    Every other outcome, an empty list, or any non-object element gives 0.0.
    """
    parsed = F.try_parse_json(body)
    container = F.variant_get(parsed, "$.achievementpercentages", "variant")
    items = F.try_variant_get(parsed, "$.achievementpercentages.achievements", "array<variant>")
    container_is_object = F.schema_of_variant(container).startswith("OBJECT")
    all_objects = F.forall(items, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    total = F.aggregate(F.transform(items, percent_value), F.lit(0.0), lambda acc, x: acc + x)
    mean = round_half_even_exact(total / F.size(items).cast("double"), 2)
    usable = (
        (status == 200)
        & parsed.isNotNull()
        & F.coalesce(container_is_object, F.lit(False))
        & items.isNotNull()
        & (F.size(items) > 0)
        & F.coalesce(all_objects, F.lit(False))
    )
    return F.when(usable, F.nanvl(mean, F.lit(None).cast("double"))).otherwise(F.lit(0.0))
