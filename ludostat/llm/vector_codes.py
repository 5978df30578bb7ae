"""Vectors compressed to short codes: product quantization with exact Orchard search.

A vector is cut into equal parts, and each part is written as the index of the nearest entry
of that part's codebook. The nearest entry is found by Orchard's search. Every entry keeps the
list of all others, nearest first. A search walks the list of the best entry so far and jumps
to the list of any better one, and never measures an entry twice. It ends where the list is
further than twice the current distance, since nothing beyond can be nearer.

All arithmetic is in whole numbers, so codes and codebooks do not depend on how the vectors
are dealt over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.vectors import matrix

SCALE = 256
# Components count as at most this size, so that no squared distance overflows.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """``entries`` by part, entry and component, for vectors of ``length`` components."""

    entries: np.ndarray
    length: int

    def text(self) -> str:
        """All components in order, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


class Orchard:
    """Exact nearest neighbours among a few entries (rows of whole numbers)."""

    def __init__(self, entries: np.ndarray):
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.entries = entries
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)
        self._by_first = np.argsort(entries[:, 0], kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower index among equals, and the squared distance.

        All points search side by side; those that are done drop out of the later steps.
        """
        size, n = len(self.entries), len(points)
        near = np.searchsorted(self.entries[self._by_first, 0], points[:, 0])
        best = self._by_first[np.minimum(near, size - 1)]
        distance = ((points - self.entries[best]) ** 2).sum(axis=1)
        visited = np.zeros((n, size), bool)
        visited[np.arange(n), best] = True
        place = np.zeros(n, np.int64)
        active = np.arange(n)
        while True:
            at, entry = place[active], best[active]
            open_ = at < size
            open_[open_] = self.gaps[entry[open_], at[open_]] <= 4 * distance[active[open_]]
            active = active[open_]
            if not len(active):
                return best, distance
            candidate = self.lists[entry[open_], at[open_]]
            place[active] += 1
            new = ~visited[active, candidate]
            rows, candidate = active[new], candidate[new]
            visited[rows, candidate] = True
            found = ((points[rows] - self.entries[candidate]) ** 2).sum(axis=1)
            better = (found < distance[rows]) | ((found == distance[rows]) & (candidate < best[rows]))
            rows = rows[better]
            best[rows], distance[rows], place[rows] = candidate[better], found[better], 0


def comparable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is neither null nor empty and holds only finite components."""
    finite = "x is not null and not isnan(x) and abs(x) < double('Infinity')"
    return vectors.withColumn("embedding", F.col("embedding").cast("array<double>")).where(
        f"size(embedding) > 0 and forall(embedding, x -> {finite})"
    )


def _parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """Rows of doubles as whole numbers, cut: part, row, component. Zeros fill up an uneven last part."""
    whole = np.clip(np.floor(rows * SCALE), -LARGEST, LARGEST).astype(np.int64)
    missing = -whole.shape[1] % parts
    whole = np.pad(whole, ((0, 0), (0, missing)))
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def _totals(codebooks: np.ndarray):
    """Per codebook entry: how many parts it is nearest to, and the sum of each of their components."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        parts, size, width = codebooks.shape
        searches = [Orchard(entries) for entries in codebooks]
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for part, points in enumerate(_parts(matrix(batch.column(0)), parts)):
                code, _ = searches[part].nearest(points)
                totals[part, :, width] += np.bincount(code, minlength=size)
                for i in range(width):
                    # A batch's sums stay far below 2^53, where doubles are still exact.
                    totals[part, :, i] += np.bincount(code, points[:, i], size).astype(np.int64)
        flat = totals.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["slot", "total"])

    return run


def fitted_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> Codebooks | None:
    """Codebooks of at most 256 entries a part, fitted to all comparable vectors, or None without any.

    They start from the vectors with the ``size`` smallest vec_ids. Each round moves every entry
    to the mean, rounded down, of the parts nearest to it; an entry without parts stays. Vectors
    whose length differs from the first one's take no part. The driver holds the codebooks only.
    """
    usable = comparable(vectors).select("vec_id", "embedding")
    order = [F.asc_nulls_last("vec_id"), "embedding"]
    first = usable.orderBy(*order).limit(1).collect()
    if not first:
        return None
    length = len(first[0]["embedding"])
    usable = usable.where(F.size("embedding") == length)
    start = usable.orderBy(*order).limit(size).collect()
    codebooks = np.ascontiguousarray(_parts(np.array([row["embedding"] for row in start]), parts))
    for _ in range(rounds):
        sums = usable.select("embedding").mapInArrow(_totals(codebooks), "slot long, total long")
        totals = np.zeros(codebooks.size + codebooks.shape[0] * codebooks.shape[1], np.int64)
        for slot, total in sums.groupBy("slot").agg(F.sum("total")).collect():
            totals[slot] = total
        totals = totals.reshape(*codebooks.shape[:2], -1)
        count = totals[:, :, -1:]
        codebooks = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), codebooks)
    return Codebooks(codebooks, length)


def coded_vectors(vectors: DataFrame, codebooks: Codebooks | None) -> DataFrame:
    """Add ``code`` (one byte per part) and ``error`` (squared distance to what the code stands for).

    Rows that are not comparable are left out. Vectors of another length than the codebooks'
    stay, with null for both. Returns vec_id, label, code and error; repeated rows stay repeated.
    """
    rows = comparable(vectors).select("vec_id", "label", "embedding")
    if codebooks is None:
        return rows.select("vec_id", "label", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("long").alias("error"))
    parts, length = len(codebooks.entries), codebooks.length

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc

        searches = [Orchard(entries) for entries in codebooks.entries]
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch.column(2)), length)
            own = batch.column(2).filter(fits)
            codes = np.zeros((len(own), parts), np.uint8)
            errors = np.zeros(len(own), np.int64)
            if len(own):
                for part, points in enumerate(_parts(matrix(own), parts)):
                    code, distance = searches[part].nearest(points)
                    codes[:, part] = code
                    errors += distance
            # Each fitting row takes the next code, the others none.
            place = pc.if_else(fits, pc.subtract(pc.cumulative_sum(fits.cast(pa.int64())), 1), None)
            code = pa.array([bytes(c) for c in codes], pa.binary()).take(place)
            error = pa.array(errors).take(place)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, error], ["vec_id", "label", "code", "error"])

    types = dict(rows.dtypes)
    return rows.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")


def decoded_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``codes(vec_id, code)`` as ``vec_id, embedding``: the middle of what each code can stand for."""
    entries, length = codebooks.entries, codebooks.length

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            known = batch.filter(batch.column(1).is_valid())
            code = np.frombuffer(b"".join(known.column(1).to_pylist()), np.uint8).reshape(-1, len(entries))
            rows = np.concatenate([own[code[:, part]] for part, own in enumerate(entries)], axis=1)[:, :length]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(((rows + 0.5) / SCALE).ravel()), length)
            yield pa.RecordBatch.from_arrays([known.column(0), lists.cast(pa.list_(pa.float64()))], ["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(run, f"vec_id {dict(codes.dtypes)['vec_id']}, embedding array<double>")


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all rows of the same label; rows without one count together.

    Sums are combined in every task first, and rows meet them in a plain join that Spark can split.
    """
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
