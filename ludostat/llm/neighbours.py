"""Nearest neighbours by inner product over low-dimensional stable projections.

Vectors get one more coordinate that makes them equally long; the nearest by distance is
then the largest inner product. Gaussian projections to a few dimensions keep distances up
to a chi-square factor, and a kd-tree over the projections yields candidates in order of
projected distance. Each is verified on the original vectors. The search stops once a
chi-square test says that an unseen vector would be nearer than the k-th found only with a
small probability.

Every row is indexed. An index cell holds a random share of the rows with its own tree, a
block of queries visits every cell, and the cells' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludostat.llm.storage import stored
from ludostat.llm.vectors import matrix, usable

PROJECTIONS = 8
LEAF = 128
CELL = 16_384
QUERIES = 512
# Chance that a true neighbour is still unseen when the search stops.
MISS = 0.02
_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_cdf(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees of freedom."""
    half = np.asarray(x, float) / 2
    return 1 - np.exp(-half) * sum(half**k / math.factorial(k) for k in range(degrees // 2))


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Positions of ``points`` in the leaves of a kd-tree split at medians of the widest side."""
    leaves, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = points[rows]
        axis = np.argmax(own.max(axis=0) - own.min(axis=0))
        middle = len(rows) // 2
        order = np.argpartition(own[:, axis], middle)
        open_nodes += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


class ProjectedIndex:
    """One cell of the index: vectors, their projections and the kd-tree's leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.longest = longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        rng = np.random.default_rng(vectors.shape[1])
        self.axes = rng.standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        points = np.hstack([vectors, rest[:, None]]) @ self.axes
        leaves = kd_leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.ends = np.cumsum([len(x) for x in leaves])
        self.low = np.stack([points[x].min(axis=0) for x in leaves])
        self.high = np.stack([points[x].max(axis=0) for x in leaves])

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of the ``k`` best found, best first, ties to smaller ids."""
        point = query @ self.axes[:-1]
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        nearest = np.sqrt((gap**2).sum(axis=1))
        order = np.argsort(nearest, kind="stable")
        length = self.longest**2 + (query**2).sum()
        scores = np.full(len(self.ids), -np.inf)
        best = np.empty(0)
        at, step = 0, 4
        while at < len(order):
            if len(best) >= k:
                distance = max(length - 2 * best[0], 0)
                reach = nearest[order[at]] ** 2
                if reach > 0 and (distance == 0 or chi_square_cdf(reach / distance) >= 1 - MISS):
                    break
            found = [best]
            for leaf in order[at : at + step].tolist():
                end = self.ends[leaf]
                start = self.ends[leaf - 1] if leaf else 0
                scores[start:end] = self.vectors[start:end] @ query
                found.append(scores[start:end][self.ids[start:end] != query_id])
            best = np.concatenate(found)
            if len(best) > k:
                best = np.partition(best, len(best) - k)[-k:]
            best.sort()
            at, step = at + step, step * 2
        if not len(best):
            return np.empty(0, np.int64), best
        # A matrix product may round equal vectors differently; ties need equal scores.
        slack = 1e-9 * max(1.0, self.longest**2)
        rows = np.flatnonzero((scores >= best[0] - slack) & (self.ids != query_id))
        exact = (self.vectors[rows] * query).sum(axis=1)
        order = np.lexsort([self.ids[rows], -exact])[:k]
        return self.ids[rows][order], exact[order]


def _search(k: int, longest: float):
    def run(vectors, queries):
        import pyarrow as pa

        if not vectors.num_rows or not queries.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        vectors, queries = vectors.combine_chunks(), queries.combine_chunks()
        column = lambda t, c: t[c].chunk(0)
        index = ProjectedIndex(column(vectors, "vec_id").to_numpy(), matrix(column(vectors, "embedding")), longest)
        found = [(q, *index.search(q, row, k)) for q, row in zip(column(queries, "vec_id").to_pylist(), matrix(column(queries, "embedding")))]
        return pa.table(
            {
                "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([i for _, i, _ in found])),
                "score": pa.array(np.concatenate([s for _, _, s in found])),
            }
        )

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` nearest vectors found: query_id, rank, vec_id, score.

    Nearness is the inner product in double precision; ties go to the smaller vec_id and a
    query never finds its own vec_id. Vectors that are null, empty, zero or hold null or
    non-finite components take no part, and only vectors as long as the query are compared.
    Rows that repeat a vec_id count once. Only ``vec_id`` and ``embedding`` are read.
    """
    once = lambda df: usable(df).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    rows = stored(once(vectors).withColumn("size", F.size("embedding")), "vectors")
    asked = stored(once(queries).withColumn("size", F.size("embedding")), "queries")
    sizes = rows.groupBy("size").agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda t, x: t + x * x)).alias("longest")
    )
    found = [_nearest(rows, asked, r["size"], r["n"], math.sqrt(r["longest"]), k) for r in sizes.collect()]
    if not found:
        found = [vectors.sparkSession.createDataFrame([], _SCHEMA)]
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return merged.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _nearest(rows: DataFrame, asked: DataFrame, size: int, n: int, longest: float, k: int) -> DataFrame:
    cells = math.ceil(n / CELL)
    rows = rows.where(F.col("size") == size)
    asked = asked.where(F.col("size") == size)
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    every = lambda name, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    cell = F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int").alias("cell")
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
    return (
        rows.select("vec_id", "embedding", cell, every("block", blocks))
        .groupBy("cell", "block")
        .cogroup(asked.select("vec_id", "embedding", block, every("cell", cells)).groupBy("cell", "block"))
        .applyInArrow(_search(k, longest), _SCHEMA)
    )
