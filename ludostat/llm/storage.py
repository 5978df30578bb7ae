"""Intermediate tables on the shared folder, so a lost executor costs no recomputation."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.operators.numbering import ensure_checkpoint_dir


_held: dict[Hashable, Any] = {}


def held_by_worker(key: Hashable, make: Callable[[], Any]) -> Any:
    """The one large object that a Python worker keeps between tasks, made when it first asks for it."""
    if key not in _held:
        release_held()
        _held[key] = make()
    return _held[key]


def release_held() -> None:
    """Make room in a Python worker: workers outlive a job, and with them what they hold.

    Arrow keeps the memory of batches that are done with, and gives it back only when asked.
    """
    _held.clear()
    pa.default_memory_pool().release_unused()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir().rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and continue from the written table."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def hashed_sample(df: DataFrame, most: int, key: str) -> DataFrame:
    """All rows, or about ``most`` of them chosen by a hash of the distinct values in ``key``.

    Every task filters its own rows, so nothing is ordered or gathered to choose.
    """
    n = df.count()
    if n <= most:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) < int((1 << 30) * most / n))
