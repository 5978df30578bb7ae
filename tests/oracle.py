"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        # Sums of doubles differ in their last digits with the order of the terms.
        return None if math.isnan(v) else float(f"{round(v, 9):.13g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_df, sql: str, tables_dir: str, tables: list[str]) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sql, tables_dir, tables)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    if got == want:
        return True, ""
    diff = [(a, b) for a, b in zip(got, want) if a != b][:3]
    return False, f"{len(got)} vs {len(want)} rows; first differences {diff}"
