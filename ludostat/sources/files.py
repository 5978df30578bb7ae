"""File sinks and storage helpers: CSV with header, Parquet table sets, folder probes.

Writes always target a folder that is new to the write (a fresh attempt folder), so
nothing earlier is deleted; which folder is current is decided by a small manifest
(see ``plans.refresh``). That keeps every replacement a single switch for readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludostat.operators.numbering import ensure_checkpoint_dir

# CSV options that keep quotes, commas, line breaks, edge white space and text such as
# "NA" intact, and tell null from the empty string.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}
# Spark reads a quoted empty field as the empty string and then, since that equals
# the null marker, as null. Quoted empties are read as this marker instead and mapped
# back to "" afterwards, so null and "" stay apart.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "mode": "FAILFAST",
}


def new_folder(parent: str, name: str) -> str:
    """A folder path under ``parent`` that no earlier write has used."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jfs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its success marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def list_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the sub-folders of ``parent`` (none when it does not exist)."""
    p, fs = _jfs(spark, parent)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def empty_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files of length zero under ``folder``, which Spark's readers leave out."""
    p, fs = _jfs(spark, folder)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        if status.getLen() == 0 and (path := status.getPath().toString()).endswith(suffix):
            found.append(path)
    return found


def write_csv(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with the given column types."""
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(folder)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def csv_round_trip(df: DataFrame, parent: str) -> DataFrame:
    """Write ``df`` as CSV with a header into a new folder and read it back typed.

    Null is written as an unquoted empty field and the empty string as a quoted one,
    so both survive the round trip.
    """
    folder = new_folder(parent, "csv")
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema)


def write_table(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(folder)


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket, from 0, that a row's key belongs to in every table of so many buckets."""
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, parent: str, key: str, buckets: int) -> dict[int, str]:
    """Write ``df`` to a new folder under ``parent``, a sub-folder for each bucket of ``key`` that has rows."""
    folder = new_folder(parent, "attempt")
    dealt = df.withColumn("bucket", bucket_of(key, buckets)).repartition(buckets, "bucket")
    dealt.write.mode("errorifexists").partitionBy("bucket").parquet(folder)
    name = folder.rpartition("/")[2]
    found = [sub for sub in list_folders(df.sparkSession, folder) if sub.startswith("bucket=")]
    return {int(sub.partition("=")[2]): f"{name}/{sub}" for sub in found}


def buckets_path(parent: str, buckets: dict[int, str]) -> str:
    """One path that reads all the given sub-folders of ``parent``, whichever write each is from."""
    return f"{parent}/{{{','.join(buckets[b] for b in sorted(buckets))}}}"


def buckets_of_path(path: str) -> dict[int, str]:
    """The sub-folders that ``buckets_path`` was given; none for the path of a plain folder."""
    named = path.partition("{")[2].rstrip("}")
    return {int(sub.rpartition("=")[2]): sub for sub in named.split(",") if sub}


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write what several steps need once, under the session's checkpoint folder, and go on from there.

    Unlike cached rows these take no memory that somebody must free, and a lost machine loses none.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_folder(spark.sparkContext.getCheckpointDir(), name)
    write_table(df, folder)
    return spark.read.schema(df.schema).parquet(folder)


def tables_round_trip(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to its own sub-folder of a new root and compare what reads back.

    ``same`` is true when the rows read back equal the written rows as a multiset with
    the same column names and types (checked with two anti-joins over row counts).
    """
    spark = next(iter(tables.values())).sparkSession
    base = new_folder(root, "tables")
    report = []
    for name, df in tables.items():
        folder = f"{base}/{name}"
        write_table(df, folder)
        back = spark.read.parquet(folder)
        same_schema = [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        report.append((name, back, df, same_schema))
    rows = []
    for name, back, df, same_schema in report:
        equal = F.lit(False)
        if same_schema:
            a = back.groupBy(*back.columns).count()
            b = df.groupBy(*df.columns).count()
            diff = a.exceptAll(b).union(b.exceptAll(a)).limit(1).count()
            equal = F.lit(diff == 0)
        rows.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", equal.alias("same")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
