"""Token ids on disk as Simple-8b words, and reading them back.

Each 64-bit word has a 4-bit selector and 60 bits of payload: the selector says how many
ids share the payload and how wide each is. An id too wide for any payload is written by
the escape selector, whose payload is a position in the block's list of wide ids.

A store is a folder of Parquet files. Each row is one block: whole documents in ascending
doc_id order, with their ids and lengths, the packed words, and ``first``, the number of
ids before the block in its file. All words of a block are decoded at once, since the
running sum of the selectors' counts places every word's ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludostat.llm.bpe import LibraryEncoder, encoder
from ludostat.llm.storage import shuffle_partitions

END_ID = 1
BLOCK_IDS = 1 << 16
# Ids per word and bits per id, by selector; the last selector is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = 60 // COUNTS
ESCAPE = len(COUNTS) - 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative ids (uint64) as Simple-8b words and the list of wide ids."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    best = np.full(n, ESCAPE, np.uint8)
    for selector in range(ESCAPE - 1, -1, -1):
        count, fits = int(COUNTS[selector]), ids < np.uint64(1 << int(WIDTHS[selector]))
        if count > n or not fits.any():
            continue
        # fits[i] comes to mean that ids i .. i + run - 1 are all narrow enough.
        run = 1
        while run < count:
            step = min(run, count - run)
            fits = fits[:-step] & fits[step:]
            run += step
        best[: len(fits)][fits] = selector
    steps, at, starts = COUNTS[best].tolist(), 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen).tolist():
        at = np.flatnonzero(chosen == selector)
        if selector == ESCAPE:
            words[at] |= np.arange(len(at), dtype=np.uint64)
            continue
        first = starts[at]
        for k in range(int(COUNTS[selector])):
            words[at] |= ids[first + k] << np.uint64(k * WIDTHS[selector])
    return words, ids[starts[chosen == ESCAPE]]


def unpack(words: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` was given."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors]) if len(words) else np.zeros(1, np.int64)
    ids = np.empty(int(ends[-1]), np.uint64)
    starts = ends - COUNTS[selectors] if len(words) else ends[:0]
    for selector in np.unique(selectors).tolist():
        at = selectors == selector
        own, first = words[at], starts[at]
        if selector == ESCAPE:
            ids[first] = wide[(own & np.uint64(2**60 - 1)).astype(np.int64)]
            continue
        mask = np.uint64(2 ** int(WIDTHS[selector]) - 1)
        for k in range(int(COUNTS[selector])):
            ids[first + k] = own >> np.uint64(k * WIDTHS[selector]) & mask
    return ids


_SCHEMA = "file int, first long, n_ids long, doc_ids binary, lengths binary, words binary, wide binary"


def _write(vocabulary: str):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from pyspark import TaskContext

        enc, file, first = encoder(vocabulary, LibraryEncoder), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()

        def block(docs: list[int], texts: list[bytes]) -> pa.RecordBatch:
            lengths = np.array([len(t) // 4 for t in texts], np.int64)
            words, wide = pack(np.frombuffer(b"".join(texts), "<u4"))
            row = [file, first, int(lengths.sum()), np.array(docs, np.int64).tobytes(), lengths.tobytes(), words.tobytes(), wide.tobytes()]
            types = [pa.int32(), pa.int64(), pa.int64()] + [pa.binary()] * 4
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], _COLUMNS)

        docs: list[int] = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                for doc, ids in zip(part.column(0).to_pylist(), enc.encode_batch(part.column(1).to_pylist()), strict=True):
                    docs.append(doc)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield block(docs, texts)
                        first += held
                        docs, texts, held = [], [], 0
        if docs:
            yield block(docs, texts)

    return run


_COLUMNS = [c.split()[0] for c in _SCHEMA.split(", ")]


def write_tokens(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode every whole text, end it with id 1 and write all ids in ascending doc_id order.

    A null or empty text is just its end id. Rows that repeat a doc_id are all written, in
    the order of their texts; rows without a doc_id are left out, since nothing could ask
    for them. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null"
    )
    (
        docs.repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_write(vocabulary), _SCHEMA)
        .write.option("compression", "none")
        .parquet(path)
    )


def _read(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(np.frombuffer(row["words"], np.uint64), np.frombuffer(row["wide"], np.uint64)).astype("<u4")
            lengths = np.frombuffer(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            raw = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.frombuffer(row["doc_ids"], np.int64)),
                    pa.array(ends - lengths + row["start"]),
                    pa.array(lengths),
                    pa.array([bytes(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)], pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before it), n_tokens, ids."""
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    # One row per file, so the running sum and the broadcast stay small.
    sizes = blocks.groupBy("file").agg(F.sum("n_ids").alias("size"))
    before = sizes.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before"))
    return (
        blocks.join(F.broadcast(before), "file")
        .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "words", "wide")
        .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def checksum(ids: bytes) -> int:
    return zlib.crc32(ids)
