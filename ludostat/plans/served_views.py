"""The four analytical views for every SQL session, all of them always from the same load.

A load stores its views' rows under ``served/<view>/load_number=<n>`` and is then committed
by one small file under ``served/loads``. The views that readers query pick the rows of the
last committed load, so that one file switches all four, and no view is ever redefined.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ludostat.plans.refresh import VIEW_BUILDERS, Warehouse
from ludostat.sources.files import list_folders, write_table


def _define(spark: SparkSession, name: str, query: str) -> None:
    """Create the view unless it is defined so already: replacing one leaves readers without it for a moment."""
    if spark.catalog.tableExists(name):
        text = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'View Text'").first()
        if text and text["data_type"] == query:
            return
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def serve_views(wh: Warehouse, database: str = "default") -> None:
    """Let every session read the views of the last published version by name in ``database``.

    Serving a version again changes nothing. A stop before the commit leaves the earlier
    load in place; the next call writes to a new number.
    """
    spark, root = wh.spark, f"{wh.root}/served"
    version = wh.manifest_versions()[-1]
    if last_served(wh) != version:
        numbers = [int(f.partition("=")[2]) for v in VIEW_BUILDERS for f in list_folders(spark, f"{root}/{v}")]
        number = max(numbers, default=0) + 1
        tables = wh.current_tables()
        for view, build in VIEW_BUILDERS.items():
            write_table(build(tables), f"{root}/{view}/load_number={number}")
        commit = spark.range(1).select(F.lit(number).alias("load_number"), F.lit(version).alias("version"))
        commit.coalesce(1).write.mode("append").parquet(f"{root}/loads")
    for view, build in VIEW_BUILDERS.items():
        columns = ", ".join(c for c in spark.read.parquet(f"{root}/{view}").columns if c != "load_number")
        last = f"(SELECT max(load_number) FROM parquet.`{root}/loads`)"
        _define(spark, f"{database}.{view}", f"SELECT {columns} FROM parquet.`{root}/{view}` WHERE load_number = {last}")


def last_served(wh: Warehouse) -> str | None:
    """The version that readers see, or None before the first load."""
    if "loads" not in list_folders(wh.spark, f"{wh.root}/served"):
        return None
    loads = wh.spark.read.schema("load_number int, version string").parquet(f"{wh.root}/served/loads")
    return loads.agg(F.max_by("version", "load_number")).first()[0]
