"""Table profiling: missing values per field, sparse-column selection, sizes and types.

Each profile is one aggregation pass over the table producing a single row of
counters, which is then unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _unpivot_row(row: DataFrame, columns: list[str], value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias(value)) for c in columns])
    return row.select(F.explode(pairs).alias("_p")).select("_p.column_name", f"_p.{value}")


def null_counts_from_flags(flags: DataFrame, fields: list[str]) -> DataFrame:
    """Count, per field, the rows whose boolean missing-flag is true."""
    row = flags.agg(*[F.count_if(F.col(f)).alias(f) for f in fields])
    return _unpivot_row(row, fields, "null_count")


def null_fractions_from_flags(flags: DataFrame, fields: list[str]) -> DataFrame:
    """Missing share per field: missing rows over all rows, null for an empty table."""
    row = flags.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f)).alias(f) for f in fields])
    frac = row.select(*[F.try_divide(F.col(f).cast("double"), F.when(F.col("_n") > 0, F.col("_n"))).alias(f)
                        for f in fields])
    return _unpivot_row(frac, fields, "null_fraction")


def sparse_column_report(flags: DataFrame, fields: list[str], threshold: float = 0.5) -> DataFrame:
    """Which fields to keep: those missing in strictly less than ``threshold`` of rows."""
    fr = null_fractions_from_flags(flags, fields)
    return fr.withColumn("kept", F.coalesce(F.col("null_fraction") < F.lit(threshold), F.lit(False)))


def drop_sparse_columns(df: DataFrame, report: DataFrame, keep: list[str]) -> DataFrame:
    """Keep ``keep`` plus the fields the report marks as kept.

    The report has one row per field, so only those few rows reach the driver.
    """
    kept = [r["column_name"] for r in report.filter("kept").select("column_name").collect()]
    return df.select(*keep, *[c for c in df.columns if c in kept and c not in keep])


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: ordinal, name, Spark type, non-null count, plus table row and column counts."""
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}")
                                                     for i, f in enumerate(fields)])
    per_col = F.array(*[
        F.struct(
            F.lit(i + 1).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return row.select(F.explode(per_col).alias("_p"), "_rows").select(
        "_p.ordinal",
        "_p.column_name",
        "_p.data_type",
        "_p.non_null",
        F.col("_rows").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, T.StringType) or (isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType))


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.IntegerType, T.LongType, T.DoubleType, T.ShortType, T.ByteType, T.FloatType,
                           T.DecimalType))


def columns_of_kind(df: DataFrame, kind: str) -> list[tuple[int, str]]:
    """(ordinal, name) of the text-like ("text") or numeric ("numeric") columns."""
    test = {"text": _is_text, "numeric": _is_numeric}[kind]
    return [(i + 1, f.name) for i, f in enumerate(df.schema.fields) if test(f.dataType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """The columns of ``df`` of the given kind, as a projection of the table itself."""
    return df.select(*[f"`{name}`" for _, name in columns_of_kind(df, kind)])
