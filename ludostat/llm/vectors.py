"""Embeddings as numpy rows, shared by the similarity join and the neighbour index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared.

    Left out are null and empty vectors, those with null or non-finite components, and zero.
    """
    finite = "x is not null and not isnan(x) and abs(x) < double('Infinity')"
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where("vec_id is not null and size(embedding) > 0")
        .where(f"forall(embedding, x -> {finite}) and exists(embedding, x -> x <> 0)")
    )


def matrix(column) -> np.ndarray:
    """An Arrow list column of equally long vectors as rows of a double matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest entry first avoids overflow."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
