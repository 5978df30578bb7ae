"""Recovering shifted CSV records by what their columns must hold.

An unquoted comma inside a text gives a record too many fields; a lost comma leaves it one field
short. The columns with a fixed form (the key, the date, the numbers) tell where the fields
belong. A record is recovered only if exactly one way to lay its fields over the header fits.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ludostat.functions.dates import parse_release_date
from ludostat.functions.numbers import text_to_double, text_to_int
from ludostat.sources.csv_text import CSV_CATALOG_COLUMNS, game_key, typed_records

KEY, DATE, DECIMAL = "AppID", "Release date", "Price"
INTEGERS = ["Required age", "Discount", "Peak CCU", "Achievements", "Average playtime forever"]
FORMED = [KEY, DATE, DECIMAL, *INTEGERS]


def _fits(name: Column, text: Column) -> Column:
    """Can the named column hold this text? Columns without a fixed form hold any."""
    return (
        F.when(name == KEY, game_key(text).isNotNull())
        .when(name == DATE, parse_release_date(text).isNotNull())
        .when(name == DECIMAL, text_to_double(text).isNotNull())
        .when(name.isin(INTEGERS), text_to_int(text).isNotNull())
        .otherwise(F.lit(True))
    )


def only_layout(header: list[str], forms: dict[str, list[bool]], dates_of_two: list[bool]) -> list[int] | None:
    """How many neighbouring fields each column takes in the one layout that fits; None if none or several do.

    ``forms`` says per fixed form which fields have it, ``dates_of_two`` which fields make a date
    together with the next. Numbers never hold a comma and dates at most one, so only the other
    columns take more fields. Work grows with columns times fields.
    """
    n = len(dates_of_two)
    # ways[i]: (layouts of the columns so far over the first i fields, counted up to 2; one of them)
    ways: list[tuple[int, tuple | None]] = [(1, None)] + [(0, None)] * n
    for name in header:
        after: list[tuple[int, tuple | None]] = [(0, None)] * (n + 1)
        if name in forms:
            for i in range(n):
                count, path = ways[i]
                if not count:
                    continue
                for size, fits in ((1, forms[name][i]), (2, name == DATE and dates_of_two[i])):
                    if fits:
                        after[i + size] = (min(2, after[i + size][0] + count), (i, path))
        else:
            total, found = 0, None
            for i in range(n):
                if ways[i][0]:
                    total, found = min(2, total + ways[i][0]), (i, ways[i][1])
                after[i + 1] = (total, found)
        ways = after
    count, path = ways[n]
    if count != 1:
        return None
    starts = [n]
    while path:
        starts.append(path[0])
        path = path[1]
    starts.reverse()
    return [b - a for a, b in zip(starts, starts[1:])]


@pandas_udf(T.ArrayType(T.IntegerType()))
def _sizes(header: pd.Series, keys: pd.Series, dates: pd.Series, decimals: pd.Series, integers: pd.Series, pairs: pd.Series) -> pd.Series:
    found = []
    for names, key, date, decimal, integer, pair in zip(header, keys, dates, decimals, integers, pairs):
        forms = {KEY: key, DATE: date, DECIMAL: decimal, **dict.fromkeys(INTEGERS, integer)}
        found.append(only_layout(list(names), forms, list(pair)))
    return pd.Series(found, dtype=object)


def _joined(fields: Column, header: Column) -> Column:
    """The fields of a record that has too many, joined to the header's count; null if in doubt."""
    has = lambda name: F.transform(fields, lambda x: _fits(F.lit(name), x))
    next_field = lambda i: F.coalesce(F.get(fields, i + 1), F.lit(""))
    pairs = F.transform(
        fields, lambda x, i: (i + 1 < F.size(fields)) & parse_release_date(F.concat(x, F.lit(","), next_field(i))).isNotNull()
    )
    sizes = _sizes(header, has(KEY), has(DATE), has(DECIMAL), has(INTEGERS[0]), pairs)
    ends = F.aggregate(
        sizes, F.expr("cast(array() as array<int>)"), lambda done, n: F.array_append(done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + n)
    )
    return F.transform(F.arrays_zip(sizes.alias("n"), ends.alias("end")), lambda s: F.array_join(F.slice(fields, s["end"] - s["n"] + 1, s["n"]), ","))


def _split(fields: Column, header: Column) -> Column:
    """The fields of a record that is one short, with the one split of a field that fits; null if in doubt."""
    n = F.size(fields)
    in_place = F.transform(fields, lambda x, i: _fits(F.get(header, i), x))
    moved = F.transform(fields, lambda x, i: _fits(F.get(header, i + 1), x))
    # Fields before the split are in place, those after it one column on.
    bad_left, bad_right = F.array_position(in_place, False), F.array_position(F.reverse(moved), False)
    first = F.when(bad_right > 0, n - bad_right).otherwise(0).cast("int")
    last = F.when(bad_left > 0, bad_left - 1).otherwise(n - 1).cast("int")

    def splits(i: Column) -> Column:
        text, left, right = F.get(fields, i), F.get(header, i), F.get(header, i + 1)
        # Two columns without a form fit any split, so two splits show the doubt.
        most = F.when(left.isin(FORMED) | right.isin(FORMED), F.length(text) - 1).otherwise(F.least(F.length(text) - 1, F.lit(2)))
        at = F.when(F.length(text) > 1, F.sequence(F.lit(1), most)).otherwise(F.expr("cast(array() as array<int>)"))
        fitting = F.filter(at, lambda p: _fits(left, F.substring(text, F.lit(1), p)) & _fits(right, F.substring(text, p + 1, F.length(text))))
        return F.transform(fitting, lambda p: F.struct(i.alias("i"), p.alias("p")))

    found = F.when((n > 0) & (first <= last), F.flatten(F.transform(F.sequence(first, last), splits)))
    one = F.transform(F.when(F.size(found) == 1, found), lambda s: F.concat(
        F.slice(fields, F.lit(1), s["i"]),
        F.array(F.substring(F.get(fields, s["i"]), F.lit(1), s["p"]), F.substring(F.get(fields, s["i"]), s["p"] + 1, F.length(F.get(fields, s["i"])))),
        F.slice(fields, s["i"] + 2, n),
    ))
    return F.get(one, 0)


def repaired_records(rows: DataFrame) -> DataFrame:
    """The shifted records among ``rows`` of ``scan_csv``, typed where recovered.

    ``repaired`` is false, and all fields are null, where no repair or more than one fits.
    Records more than one field short, and those under a header without the columns that have a
    fixed form, are never recovered.
    """
    known = F.size(F.array_intersect("header", F.array(*map(F.lit, FORMED)))) == len(FORMED)
    shifted = rows.where(F.size("fields") != F.size("header")).withColumn("_cells", F.transform("fields", lambda x: F.coalesce(x, F.lit(""))))
    cells, header = F.col("_cells"), F.col("header")
    long = shifted.where(F.size("fields") > F.size("header")).withColumn("fields", F.when(known, _joined(cells, header)))
    short = shifted.where(F.size("fields") < F.size("header")).withColumn(
        "fields", F.when(known & (F.size("fields") == F.size("header") - 1), _split(cells, header))
    )
    typed = typed_records(long.unionByName(short).drop("_cells"))
    return typed.select("file_id", "record_no", F.coalesce("aligned", F.lit(False)).alias("repaired"), *CSV_CATALOG_COLUMNS[2:])
