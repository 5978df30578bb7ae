"""Exporting warehouse tables to a relational database over JDBC.

Spark's JDBC writer inserts by column name, in parallel over the DataFrame's
partitions; ``numPartitions`` caps the number of concurrent connections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ludostat.schemas import LOAD_ORDER


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None, connections: int = 8) -> None:
    """Append all rows of ``df`` to ``table``, matching columns by name."""
    props = dict(properties or {})
    df.write.option("numPartitions", connections).jdbc(url, table, mode="append", properties=props)


def jdbc_truncate_reload(
    df: DataFrame, url: str, table: str, properties: dict | None = None, cascade: bool = True
) -> None:
    """Replace the rows of ``table`` (and, with ``cascade``, of the tables referencing it).

    The table definition is kept: Spark truncates instead of dropping, so declared
    types and constraints stay; cascading needs a database that supports it.
    """
    props = dict(properties or {})
    (
        df.write.option("truncate", "true")
        .option("cascadeTruncate", "true" if cascade else "false")
        .jdbc(url, table, mode="overwrite", properties=props)
    )


def jdbc_export_warehouse(tables: dict[str, DataFrame], url: str, properties: dict | None = None) -> list[str]:
    """Reload every warehouse table over JDBC, parents before children."""
    done = []
    for name in LOAD_ORDER:
        if name in tables:
            jdbc_truncate_reload(tables[name], url, name, properties)
            done.append(name)
    return done
