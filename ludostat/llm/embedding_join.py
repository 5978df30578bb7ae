"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with cosine c lie sqrt(2 - 2c) apart, so a pair at the threshold differs
by at most that epsilon in every direction. Vectors are sorted by their grid cell of width
epsilon on the leading principal directions and cut into blocks that know their bounds.
Intervals of the sequence are joined with each other from the top down; a pair of intervals
whose bounds lie farther apart than epsilon is skipped with everything in it. The blocks
that remain are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.components import components
from ludostat.llm.storage import hashed_sample, shuffle_partitions, stored
from ludostat.llm.vectors import matrix, unit, usable

DIRECTIONS = 6
BLOCK = 2048
FANOUT = 8
# The directions only decide how well blocks separate, so a sample is enough to find them.
SAMPLE = 10_000


def leading_directions(vectors: DataFrame) -> np.ndarray:
    """The principal directions of about ``SAMPLE`` vectors chosen by a hash of their id."""
    sample = hashed_sample(vectors, SAMPLE, "vec_id").select("embedding").toArrow()
    rows = unit(matrix(sample["embedding"].combine_chunks()))
    _, _, axes = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    return axes[:DIRECTIONS]


def _place(axes: np.ndarray, epsilon: float):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                places = unit(matrix(batch.column(1))) @ axes.T
                places = np.hstack([places, np.zeros((len(places), DIRECTIONS - places.shape[1]))])
                cells = [pa.array(np.floor(p / epsilon).astype(np.int32)) for p in places.T]
                lists = pa.ListArray.from_arrays(np.arange(0, places.size + 1, DIRECTIONS, dtype=np.int32), places.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, *cells], ["node", "embedding", "copies", "place", *_CELLS]
                )

    return run


_CELLS = [f"cell{k}" for k in range(DIRECTIONS)]


def _packed(rows: np.ndarray) -> bytes:
    """Rows as single floats where those hold every value exactly, else as doubles."""
    single = rows.astype(np.float32)
    return single.tobytes() if np.array_equal(single, rows) else rows.tobytes()


def _unpacked(raw: bytes, n: int, size: int) -> np.ndarray:
    return np.frombuffer(raw, np.float32 if len(raw) == 4 * n * size else np.float64).reshape(n, size).astype(np.float64)


def _blocks(batches: Iterator) -> Iterator:
    """Consecutive vectors of the grid order, packed into rows of up to ``BLOCK``."""
    import pyarrow as pa
    from pyspark import TaskContext

    part, number = TaskContext.get().partitionId(), 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(start, BLOCK)
            places = matrix(rows.column(3))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part << 32 | number], pa.int64()),
                    pa.array([places.min(axis=0).tolist()], pa.list_(pa.float64())),
                    pa.array([places.max(axis=0).tolist()], pa.list_(pa.float64())),
                    pa.array([rows.column(0).to_numpy().tobytes()], pa.binary()),
                    pa.array([rows.column(2).to_numpy().tobytes()], pa.binary()),
                    pa.array([_packed(matrix(rows.column(1)))], pa.binary()),
                ],
                ["block", "low", "high", "nodes", "copies", "rows"],
            )
            number += 1


def near_intervals(bounds: DataFrame, epsilon: float) -> DataFrame:
    """Pairs ``p <= q`` of blocks that may hold a linked pair, from ``bounds(block, low, high)``.

    Intervals of ``FANOUT ** level`` blocks are paired from the top level down; each step
    joins only the children of pairs that survived.
    """
    spark = bounds.sparkSession
    levels = [bounds.selectExpr("place as id", "low", "high")]
    size = bounds.count()
    edge = lambda f, c: F.array(*[f(F.col(c)[k]) for k in range(DIRECTIONS)]).alias(c)
    while size > 1:
        levels.append(
            levels[-1].groupBy((F.col("id") / FANOUT).cast("long").alias("id")).agg(edge(F.min, "low"), edge(F.max, "high"))
        )
        size = math.ceil(size / FANOUT)
    gap = F.aggregate(
        F.sequence(F.lit(0), F.lit(DIRECTIONS - 1)),
        F.lit(0.0),
        lambda total, k: total
        + F.pow(F.greatest(F.lit(0.0), F.get("low_q", k) - F.get("high_p", k), F.get("low_p", k) - F.get("high_q", k)), F.lit(2.0)),
    )
    pairs = spark.range(1).select(F.lit(0).cast("long").alias("p"), F.lit(0).cast("long").alias("q"))
    for level in reversed(levels[:-1]):
        side = lambda s: level.select(
            (F.col("id") / FANOUT).cast("long").alias(s), F.col("id").alias(f"id_{s}"), F.col("low").alias(f"low_{s}"), F.col("high").alias(f"high_{s}")
        )
        pairs = (
            pairs.join(side("p"), "p").join(side("q"), "q").where("id_p <= id_q").where(gap <= epsilon * epsilon + 1e-9)
            .select(F.col("id_p").alias("p"), F.col("id_q").alias("q"))
        )
    return pairs


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``size`` points the first point of its component under links i-j."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(threshold: float, size: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                same = row["p"] == row["q"]
                nodes = [np.frombuffer(row[f"nodes_{s}"], np.int64) for s in "pq"]
                copies = [np.frombuffer(row[f"copies_{s}"], np.int64) for s in "pq"]
                left, right = (unit(_unpacked(row[f"rows_{s}"], len(n), size)) for s, n in zip("pq", nodes, strict=True))
                i, j = np.nonzero(left @ right.T >= threshold - 1e-9)
                if same:
                    i, j = i[i < j], j[i < j]
                # Sums of a matrix product depend on its shape; the verdict must not.
                exact = np.concatenate([(left[i[k : k + 65536]] * right[j[k : k + 65536]]).sum(axis=1) for k in range(0, len(i), 65536)] or [np.empty(0)])
                i, j = i[exact >= threshold], j[exact >= threshold]
                if not len(i):
                    continue
                every = np.concatenate(nodes)
                links = np.bincount(i, copies[1][j], len(every)) + np.bincount(j + len(nodes[0]) * (not same), copies[0][i], len(every))
                root = every[_roots(len(every), i, j + len(nodes[0]) * (not same))]
                at = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(every[at]), pa.array(links[at].astype(np.int64)), pa.array(root[at])], ["node", "links", "root"]
                )

    return run


def similar_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with cosine >= ``threshold``, copies included;
    ``component_id`` is the smallest vec_id reachable over links and ``kept`` marks it.
    Vectors that are null, empty, zero or hold null or non-finite components are linked
    with nothing, as are vectors of another length than their neighbours'. Rows that repeat
    a vec_id count as separate vectors of one component. A row without a vec_id is kept
    with a null component. Only ``vec_id`` and ``embedding`` are read.
    """
    epsilon = math.sqrt(2 - 2 * threshold)
    spark = vectors.sparkSession
    n = shuffle_partitions(spark)
    good = usable(vectors)
    classes = stored(
        good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors"
    )
    parts = []
    for size in [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]:
        same_size = classes.where(F.size("embedding") == size)
        axes = leading_directions(same_size.withColumnRenamed("node", "vec_id"))
        placed = same_size.select("node", "embedding", "copies").mapInArrow(
            _place(axes, epsilon),
            "node long, embedding array<double>, copies long, place array<double>, " + ", ".join(f"{c} int" for c in _CELLS),
        )
        blocks = stored(
            placed.repartitionByRange(n, *_CELLS, "node").sortWithinPartitions(*_CELLS, "node")
            .select("node", "embedding", "copies", "place")
            .mapInArrow(_blocks, "block long, low array<double>, high array<double>, nodes binary, copies binary, rows binary"),
            "blocks",
        )
        parts.append(_linked(blocks, epsilon, threshold, size))
    if not parts:
        parts = [spark.createDataFrame([], "node long, links long, root long")]
    linked = parts[0]
    for more in parts[1:]:
        linked = linked.unionByName(more)
    linked = stored(linked, "linked")
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(counts, "node", "left").join(groups, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .join(classes, "embedding", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.expr("vec_id = component_id"), F.lit(True)))
    )


def _linked(blocks: DataFrame, epsilon: float, threshold: float, size: int) -> DataFrame:
    """Links of the vectors in ``blocks``: per compared pair of blocks node, links, root."""
    # Two rows of bounds per thousand vectors: their order numbers the intervals.
    numbered = stored(_numbered(blocks.select("block", "low", "high")), "bounds")
    pairs = near_intervals(numbered, epsilon)
    keyed = blocks.join(numbered.select("block", "place"), "block")
    side = lambda s: keyed.select(F.col("place").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("nodes", "copies", "rows")])
    n = shuffle_partitions(blocks.sparkSession)
    return pairs.repartition(n, "p", "q").join(side("p"), "p").join(side("q"), "q").mapInArrow(
        _compare(threshold, size), "node long, links long, root long"
    )


def _numbered(bounds: DataFrame) -> DataFrame:
    """Number blocks 0, 1, 2, ... in sequence: partitions' sizes give each its first number."""
    from pyspark.sql import Window

    part = F.shiftright("block", 32)
    sizes = bounds.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    first = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    return bounds.withColumn("part", part).join(F.broadcast(first), "part").select(
        "block", (F.col("first") + F.col("block").bitwiseAND(F.lit(2**32 - 1))).alias("place"), "low", "high"
    )
