"""Integrity checks over warehouse tables, each returning the violating rows.

Every check is a map-side combining aggregation or an anti-join, so none of them
collects a table: a duplicate key held by a third of the rows still reduces to one
partial count per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, UNIQUE_NAMES


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(table_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with a null key part (one row each) and key values held by two or more rows."""
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    nulls = df.filter(any_null).select(
        F.lit(table_name).alias("table_name"),
        F.lit("null").alias("kind"),
        F.lit(None).cast("string").alias("key_text"),
        F.lit(1).cast("long").alias("rows"),
    )
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    dups = (
        df.filter(~any_null)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit("duplicate").alias("kind"),
            key_text.alias("key_text"),
            "rows",
        )
    )
    return nulls.unionByName(dups)


def unique_violations(table_name: str, df: DataFrame, column: str) -> DataFrame:
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
        .select(F.lit(table_name).alias("table_name"), F.col(column).alias("name"), "rows")
    )


def not_null_violations(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with nulls; all columns are counted in a single pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
    return (
        counts.select(F.explode(pairs).alias("_p"))
        .select(F.lit(table_name).alias("table_name"), "_p.column_name", "_p.null_rows")
        .filter(F.col("null_rows") > 0)
    )


def foreign_key_violations(
    child_name: str, child: DataFrame, column: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Non-null child values missing from the parent key, with their child row counts.

    Child values are counted before the anti-join, so the join sees each value once.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return values.join(keys, column, "left_anti").select(
        F.lit(child_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("long").alias("value"),
        "rows",
    )


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([primary_key_violations(t, tables[t], k) for t, k in PRIMARY_KEYS.items() if t in tables])


def check_unique_names(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([unique_violations(t, tables[t], c) for t, c in UNIQUE_NAMES.items() if t in tables])


def required_columns(table: str) -> list[str]:
    cols = list(PRIMARY_KEYS[table])
    for c in REQUIRED_COLUMNS.get(table, []):
        if c not in cols:
            cols.append(c)
    return cols


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([not_null_violations(t, tables[t], required_columns(t)) for t in PRIMARY_KEYS if t in tables])


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        foreign_key_violations(child, tables[child], col, tables[parent], pkey)
        for child, col, parent, pkey in FOREIGN_KEYS
        if child in tables and parent in tables
    ]
    return _union(frames)


def _table_pass(table: str, df: DataFrame, keys: list[str], required: list[str]) -> DataFrame:
    """Key and not-null violation counts of one table from one grouping on its key.

    Rows are grouped by the key (map-side combined); each group carries its row count
    and the nulls of the other required columns, so duplicates, null keys and nulls
    all come out of the same shuffle.
    """
    others = [c for c in required if c not in keys]
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in others]
    )
    checks = [
        (
            f"pk:{table}",
            F.sum(F.when(any_null, F.col("_n")).otherwise(F.lit(0)))
            + F.count_if(~any_null & (F.col("_n") > 1)),
        )
    ]
    for c in required:
        if c in keys:
            checks.append((f"not_null:{table}.{c}", F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(F.lit(0)))))
        else:
            checks.append((f"not_null:{table}.{c}", F.sum(f"_null_{c}")))
    row = groups.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(name) for name, expr in checks])
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"`{name}`").alias("violations"))
                      for name, _ in checks])
    return row.select(F.explode(pairs).alias("_p")).select("_p.check_name", "_p.violations")


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its violation count; every check has a row.

    The counts equal the row counts of the individual check queries. Each table is
    grouped once on its key for its key and not-null checks; names and references
    take one aggregation each over distinct values.
    """
    parts = [_table_pass(t, tables[t], keys, required_columns(t)) for t, keys in PRIMARY_KEYS.items()]
    for t, c in UNIQUE_NAMES.items():
        found = unique_violations(t, tables[t], c).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(found.select(F.lit(f"unique:{t}.{c}").alias("check_name"), "violations"))
    for child, col, parent, pkey in FOREIGN_KEYS:
        fk = foreign_key_violations(child, tables[child], col, tables[parent], pkey)
        parts.append(fk.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"fk:{child}.{col}").alias("check_name"), "violations"))
    return _union(parts).select(
        "check_name", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed")
    )


# Reference SQL (DuckDB) for the checks, generated from the declared keys and references
# and run over the warehouse tables as derived from the raw tables.
def _pk_sql(table: str, keys: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
    return (
        f"SELECT '{table}' AS table_name, 'null' AS kind, CAST(NULL AS VARCHAR) AS key_text, CAST(1 AS BIGINT) AS rows "
        f"FROM {table} WHERE {any_null}\nUNION ALL\n"
        f"SELECT '{table}', 'duplicate', {key_text}, CAST(count(*) AS BIGINT) FROM {table} "
        f"WHERE NOT ({any_null}) GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    )


def _unique_sql(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {column} AS name, CAST(count(*) AS BIGINT) AS rows FROM {table} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
    )


def _not_null_sql(table: str, column: str) -> str:
    return (
        f"SELECT * FROM (SELECT '{table}' AS table_name, '{column}' AS column_name, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_rows FROM {table}) WHERE null_rows > 0"
    )


def _fk_sql(child: str, column: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{child}' AS table_name, '{column}' AS column_name, CAST({column} AS BIGINT) AS value, "
        f"CAST(count(*) AS BIGINT) AS rows FROM {child} WHERE {column} IS NOT NULL "
        f"AND {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {column}"
    )


def _check_queries():
    checks = [(f"pk:{t}", _pk_sql(t, k)) for t, k in PRIMARY_KEYS.items()]
    checks += [(f"unique:{t}.{c}", _unique_sql(t, c)) for t, c in UNIQUE_NAMES.items()]
    checks += [(f"not_null:{t}.{c}", _not_null_sql(t, c)) for t in PRIMARY_KEYS for c in required_columns(t)]
    checks += [(f"fk:{c}.{col}", _fk_sql(c, col, p, k)) for c, col, p, k in FOREIGN_KEYS]
    return checks


def _from_raw(sql: str) -> str:
    from ludostat.plans.views import from_raw_tables

    return from_raw_tables(sql)


CHECK_PRIMARY_KEY_SQL = _from_raw("\nUNION ALL\n".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items()))
CHECK_UNIQUE_NAMES_SQL = _from_raw("\nUNION ALL\n".join(_unique_sql(t, c) for t, c in UNIQUE_NAMES.items()))
CHECK_NOT_NULL_SQL = _from_raw(
    "\nUNION ALL\n".join(_not_null_sql(t, c) for t in PRIMARY_KEYS for c in required_columns(t))
)
CHECK_FOREIGN_KEY_SQL = _from_raw("\nUNION ALL\n".join(_fk_sql(c, col, p, k) for c, col, p, k in FOREIGN_KEYS))
WAREHOUSE_INTEGRITY_REPORT_SQL = _from_raw(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS violations, count(*) = 0 AS passed "
        f"FROM ({sql})"
        for name, sql in _check_queries()
    )
)
