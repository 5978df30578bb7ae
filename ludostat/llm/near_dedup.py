"""Near-duplicate documents: candidates from an LSH forest, links confirmed on full shingle sets.

1. Documents with the same shingle set form one class; its smallest doc_id stands for it.
2. Each tree of the forest is one order of the classes by ``DEPTH`` min-hashes. Where few
   documents share a prefix, all of them are candidates; where many do, the prefix is
   extended until few remain, and beyond its full length each keeps its next neighbours.
3. Candidates are first confirmed against the most central document near them, one
   comparison per document. Only candidates still in different classes are then compared
   pair by pair, since a link inside a class changes nothing.
4. Where many share a prefix, the documents still apart from the region's largest class are
   compared with the whole region, in blocks of bounded size: first by signature, then on
   full shingle sets.

No step gathers a group of copies in one task: the orders are range-partitioned by prefix
and id, and the comparisons are joins that adaptive execution may split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.components import components
from ludostat.llm.shingles import shingle_sets
from ludostat.llm.storage import release_held, shuffle_partitions, stored

TREES = 16
DEPTH = 6
# A pair at the threshold shares a prefix this long in at least one tree but for 2 in 10,000.
SHORTEST_PREFIX = 3
NEIGHBOURS = 8
PERCENT = 75
# Documents of either side in one block of a crowded region.
BLOCK = 1000
# Of 96 min-hashes a pair at the threshold shares fewer than this in about 5 of a million cases.
LEAST_ALIKE = 52

_FACTORS = np.random.default_rng(20240229).integers(1, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(shingles: np.ndarray) -> bytes:
    """The smallest value of every hash function over a set, big-endian so that bytes sort as numbers."""
    lowest = np.full(len(_FACTORS), 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        part = shingles[start : start + 1024]
        lowest = np.minimum(lowest, ((_FACTORS[:, None] * part[None, :]) >> np.uint64(32)).min(axis=1))
    return lowest.astype(">u4").tobytes()


def _sign(batches: Iterator) -> Iterator:
    import pyarrow as pa

    release_held()
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            part = batch.slice(start, 2000)
            sets = shingle_sets(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([min_hashes(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "content", "signature"],
            )


def tree_neighbours(trees: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate positions (i, j) among rows in tree order; ``keys`` holds their min-hashes."""
    n = len(trees)
    if n < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    same = np.cumprod(keys[1:] == keys[:-1], axis=1).sum(axis=1) * (trees[1:] == trees[:-1])
    crowd = np.zeros((DEPTH + 1, n), np.int64)
    for depth in range(SHORTEST_PREFIX, DEPTH + 1):
        cuts = np.flatnonzero(np.concatenate([[True], same < depth, [True]]))
        crowd[depth] = np.repeat(np.diff(cuts), np.diff(cuts))
    left, right = [], []
    shared = same
    for gap in range(1, min(NEIGHBOURS, n - 1) + 1):
        if gap > 1:
            shared = np.minimum(shared[:-1], same[gap - 1 :])
        at = np.flatnonzero(shared >= SHORTEST_PREFIX)
        if gap > 1:
            at = at[crowd[shared[at], at] <= NEIGHBOURS + 1]
        left.append(at)
        right.append(at + gap)
    return np.concatenate(left), np.concatenate(right)


def _forest_links(batches: Iterator) -> Iterator:
    """Candidate pairs of one stretch of the tree orders, and the stretch's outermost rows.

    The outermost rows let neighbours meet that lie on either side of a partition's edge.
    """
    import pyarrow as pa

    table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
    if table is None or not table.num_rows:
        return
    table = table.combine_chunks()
    trees, nodes = table["tree"].to_numpy(), table["node"].to_numpy()
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), ">u4").reshape(-1, DEPTH)
    i, j = tree_neighbours(trees, keys)
    pairs = np.unique(np.stack([np.maximum(nodes[i], nodes[j]), np.minimum(nodes[i], nodes[j])], 1), axis=0)
    empty = pa.nulls(len(pairs))
    names = ["a", "b", "tree", "key", "node"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), empty.cast(pa.int32()), empty.cast(pa.binary()), empty.cast(pa.int64())],
        names,
    )
    rows = np.arange(table.num_rows)
    edge = table.filter(pa.array((rows < NEIGHBOURS) | (rows >= len(rows) - NEIGHBOURS))).combine_chunks()
    empty = pa.nulls(edge.num_rows, pa.int64())
    yield pa.RecordBatch.from_arrays(
        [empty, empty, *(edge[c].combine_chunks() if edge[c].num_chunks != 1 else edge[c].chunk(0) for c in names[2:])], names
    )


_LINK_SCHEMA = "a long, b long, tree int, key binary, node long"


def _in_tree_order(rows: DataFrame, partitions: int) -> DataFrame:
    order = ["tree", "key", "node"]
    return rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)


def _tree_keys(classes: DataFrame) -> DataFrame:
    """``tree, key, node``: the min-hashes that place each class in each tree."""
    width = 4 * DEPTH
    trees = classes.where("node is not null and signature is not null").select(
        F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "node", "signature"
    )
    return trees.select("tree", F.expr(f"substring(signature, tree * {width} + 1, {width})").alias("key"), "node")


def forest_candidates(classes: DataFrame) -> DataFrame:
    """Distinct candidate pairs ``a > b`` among ``classes(node, signature)``."""
    n = shuffle_partitions(classes.sparkSession)
    inner = stored(_in_tree_order(_tree_keys(classes), n).mapInArrow(_forest_links, _LINK_SCHEMA), "forest")
    # At most 2 * NEIGHBOURS rows of each partition.
    edges = inner.where("node is not null").select("tree", "key", "node")
    across = _in_tree_order(edges, 1).mapInArrow(_forest_links, _LINK_SCHEMA)
    return inner.unionByName(across).where("a is not null and a <> b").select("a", "b").distinct()


def _confirm(batches: Iterator) -> Iterator:
    import pyarrow as pa

    name, kept = None, None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            b_ids = part.column(1).to_pylist()
            sets = shingle_sets(part.column(2).to_pylist())
            linked = []
            for row, b in enumerate(b_ids):
                # One text serves many rows in a row; rows that repeat a doc_id may differ in text.
                text = part.column(3)[row]
                if name != (b, text.as_buffer().size):
                    name, kept = (b, text.as_buffer().size), shingle_sets([text.as_py()])[0]
                both = len(np.intersect1d(sets[row], kept, assume_unique=True))
                linked.append(both > 0 and 100 * both >= PERCENT * (len(sets[row]) + len(kept) - both))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold; ``texts(node, text)``."""
    sides = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def crowd_members(classes: DataFrame) -> DataFrame:
    """``tree, prefix, node, alike`` where more share a prefix than ``forest_candidates`` pairs up.

    ``alike`` counts the classes with the same full key.
    """
    trees = _tree_keys(classes).withColumn("prefix", F.expr(f"substring(key, 1, {4 * SHORTEST_PREFIX})"))
    alike = trees.groupBy("tree", "prefix", "key").agg(F.count("*").alias("alike"))
    crowds = alike.groupBy("tree", "prefix").agg(F.sum("alike").alias("size")).where(F.col("size") > NEIGHBOURS + 1)
    members = trees.join(crowds, ["tree", "prefix"]).join(alike, ["tree", "prefix", "key"])
    return members.select("tree", "prefix", "node", "alike")


def crowd_centres(members: DataFrame) -> DataFrame:
    """``node, centre``: the most central document of the crowds that a node is in.

    An original shares more keys with its copies than they do with each other, so it has
    the largest sum of ``alike`` over the trees.
    """
    scores = members.groupBy("node").agg(F.sum("alike").alias("score"))
    best = (
        members.join(scores, "node")
        .groupBy("tree", "prefix")
        .agg(F.max(F.struct("score", F.col("node").alias("centre"))).alias("best"))
    )
    return members.join(best, ["tree", "prefix"]).groupBy("node").agg(F.max("best").alias("best")).select("node", "best.centre")


def _alike_in_block(block):
    """The rows of a block that resemble a row of the other side in another class."""
    import pyarrow as pa

    signatures = np.frombuffer(b"".join(block["signature"].to_pylist()), ">u4").astype(np.uint32).reshape(-1, TREES * DEPTH)
    classes, apart = block["class"].to_numpy(), block["apart"].to_numpy()
    tree = block["tree"][0].as_py()
    whole = np.flatnonzero(~apart)
    others, other_classes = signatures[whole], classes[whole]
    keep = np.zeros(len(apart), bool)
    for row in np.flatnonzero(apart):
        same = others == signatures[row]
        at = np.flatnonzero((np.count_nonzero(same, axis=1) >= LEAST_ALIKE) & (other_classes != classes[row]))
        # A pair that shares prefixes in several trees is compared in the first of them.
        first = same[at].reshape(-1, TREES, DEPTH)[:, :, :SHORTEST_PREFIX].all(axis=2).argmax(axis=1)
        at = at[first == tree]
        keep[whole[at]] = True
        keep[row] |= len(at) > 0
    return block.drop_columns(["signature"]).filter(pa.array(keep))


def _linked_in_block(block):
    """Pairs of classes that links between the two sides of a block join, none of them twice."""
    import pyarrow as pa

    sets = shingle_sets(block["text"].to_pylist())
    sizes = np.array([len(s) for s in sets])
    # Rows that repeat a doc_id may have texts without words.
    filled = np.flatnonzero(sizes)
    classes, apart, sizes = block["class"].to_numpy()[filled], block["apart"].to_numpy()[filled], sizes[filled]
    pairs = []
    if len(filled):
        values, places = np.unique(np.concatenate([sets[i] for i in filled]), return_inverse=True)
        ends = np.cumsum(sizes)
        marked = np.zeros(len(values), np.int64)
        for row in np.flatnonzero(apart):
            own = places[ends[row] - sizes[row] : ends[row]]
            marked[own] = 1
            both = np.add.reduceat(marked[places], ends - sizes)
            marked[own] = 0
            linked = (both > 0) & (100 * both >= PERCENT * (sizes + sizes[row] - both)) & (classes != classes[row])
            for other in np.unique(classes[linked]).tolist():
                pairs.append((int(classes[row]), other))
                classes = np.where(classes == other, classes[row], classes)
    return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})


def crowd_links(members: DataFrame, joined: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` between the classes of ``joined(node, component)`` that meet in a crowd.

    Every member outside a crowd's largest class is compared with all others of the crowd.
    """
    crowd = ["tree", "prefix"]
    placed = stored(
        members.join(joined, "node", "left").select(*crowd, "node", F.coalesce("component", "node").alias("class")), "placed"
    )
    split = (
        placed.groupBy(*crowd, "class")
        .agg(F.count("*").alias("n"))
        .groupBy(*crowd)
        .agg(F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("largest"))
        .where("largest.n < size")
        .select(
            *crowd,
            F.col("largest.class").alias("largest"),
            F.ceil(F.col("size") / BLOCK).alias("rows"),
            F.ceil((F.col("size") - F.col("largest.n")) / BLOCK).alias("columns"),
        )
    )
    placed = placed.join(split, crowd)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    whole = placed.select(*crowd, one("rows").alias("row"), every("columns").alias("column"), "node", "class", F.lit(False).alias("apart"))
    apart = placed.where(F.col("class") != F.col("largest")).select(
        *crowd, every("rows").alias("row"), one("columns").alias("column"), "node", "class", F.lit(True).alias("apart")
    )
    block = [*crowd, "row", "column"]
    schema = "tree int, prefix binary, row long, column long, node long, class long, apart boolean"
    sides = whole.unionByName(apart).join(classes.select("node", "signature"), "node")
    alike = stored(
        sides.select(*block, "node", "class", "apart", "signature").groupBy(*block).applyInArrow(_alike_in_block, schema), "alike"
    )
    compared = alike.join(texts.select("node", "text").hint("merge"), "node").select(*block, "class", "apart", "text")
    return compared.groupBy(*block).applyInArrow(_linked_in_block, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of five-word shingles overlap by 75 % or more
    of their union; ``component_id`` is the smallest doc_id reachable over links and ``kept``
    marks it. Exact copies need no comparison. A text without words, and a null one, is
    linked with nothing and kept. Rows that repeat a doc_id share a component. A null
    doc_id keeps its row, with a null component unless a copy or link has an id. Only
    ``doc_id`` and ``text`` are read, so other columns may have any names.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(
        docs.mapInArrow(_sign, "doc_id long, n_shingles long, content binary, signature binary"), "signed"
    )
    classes = stored(
        signed.where("content is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("node"), F.min_by("signature", "doc_id").alias("signature")),
        "classes",
    )
    candidates = stored(forest_candidates(classes), "candidates")
    groups = components(candidates)
    # Candidates grow with the corpus, so they are never broadcast, however few there are.
    texts = stored(
        docs.withColumnRenamed("doc_id", "node").join(groups.hint("merge"), "node").select("node", "component", "text"), "texts"
    )
    members = stored(crowd_members(classes), "crowds")
    centres = groups.join(crowd_centres(members), "node", "left").select(
        F.col("node").alias("a"), F.coalesce("centre", "component").alias("b")
    )
    first = stored(confirmed(centres.where("a <> b"), texts), "confirmed").distinct()
    label = lambda side: first.select(F.col("a").alias(side), F.col("b").alias(f"{side}_in"))
    apart = (
        candidates.join(label("a"), "a", "left")
        .join(label("b"), "b", "left")
        .where("coalesce(a_in, a) <> coalesce(b_in, b)")
        .select("a", "b")
    )
    joined = components(first.unionByName(confirmed(apart, texts)))
    across = crowd_links(members, joined, classes, texts)
    links = components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))
    merged = classes.join(links, "node", "left").select("content", F.coalesce("component", "node").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "content")
        .join(merged, "content", "left")
        .withColumn("component_id", F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )
