"""One keyed JSON file too large for any worker, read as many small ones.

The file is read in pieces that end with a closing brace, and every stretch of it (a split of the
storage layer) is scanned twice. The first scan sums up what a stretch does to the two things that
decide where a record ends: being inside quoted text, and the depth of nesting. Putting those
sums one after the other tells each stretch the state it starts in, so the second scan can cut it
into whole records on its own. Only records that cross from one stretch into the next are put
together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludostat.sources.files import new_folder, write_table

# A backslash takes the next character with it, so neither can open or close anything.
_ESCAPED = re.compile(r"\\.", re.DOTALL)
_BLANK = " \t\r\n"
_MAX_TEXT = 1 << 20
_SUMMARY = "start long, quotes long, depth_outside long, depth_inside long, pieces long, bytes long, last string"
_PARTS = "start long, number int, opens boolean, closes boolean, text string"


class CatalogFileError(ValueError):
    """The file is not exactly one JSON object; nothing was built from it."""


def _effect(piece: str) -> tuple[int, int, int]:
    """Quotes in a piece, and what it adds to the depth if it starts outside or inside quoted text.

    The closing brace behind the piece is not counted.
    """
    if "\\" in piece:
        piece = _ESCAPED.sub("", piece)
    spans = piece.split('"')
    depths = []
    for first in (0, 1):
        outside = "".join(spans[first::2])
        depths.append(outside.count("{") + outside.count("[") - outside.count("]"))
    return len(spans) - 1, depths[0], depths[1]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            part = batch.slice(begin, 1000)
            yield from zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each stretch: its whole effect, for both states that it may start in."""
    names = [c.split()[0] for c in _SUMMARY.split(", ")]
    found: dict[int, list] = {}
    for start, piece in _pieces(batches):
        total = found.setdefault(start, [start, 0, 0, 0, 0, 0, ""])
        quotes, *depths = _effect(piece)
        for state in (0, 1):
            inside = (state + total[1]) % 2
            # The brace behind the piece closes something unless quoted text goes on.
            closed = (inside + quotes) % 2 == 0
            total[2 + state] += depths[inside] - closed
        total[1] += quotes
        total[4] += 1
        total[5] += len(piece.encode())
        total[6] = piece[:100]
    if found:
        yield pa.RecordBatch.from_pylist([dict(zip(names, total, strict=True)) for total in found.values()])


def _cut(states: dict[int, tuple[int, int]]):
    """Cut each stretch into texts of whole members, of about a megabyte, and what crosses its ends."""
    schema = pa.schema([("start", pa.int64()), ("number", pa.int32()), ("opens", pa.bool_()), ("closes", pa.bool_()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, number, opens, held, size, whole, inside, depth = None, 0, False, [], 0, 0, 0, 0

        def emit(count: int, closes: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, opens, held, size, whole
            if count:
                row = {"start": stretch, "number": number, "opens": opens, "closes": closes, "text": "".join(held[:count])}
                yield pa.RecordBatch.from_pylist([row], schema)
                number, opens, held, size, whole = number + 1, closes, held[count:], 0, 0

        def finish() -> Iterator[pa.RecordBatch]:
            yield from emit(whole, True)
            yield from emit(len(held), False)

        for start, piece in _pieces(batches):
            if start != stretch:
                yield from finish()
                stretch, number, (inside, depth) = start, 0, states[start]
                opens = depth <= 1 and not inside
                begun = start != min(states)
            if depth == 0 and begun:
                if piece.strip(_BLANK):
                    raise CatalogFileError("text after the end of the catalog object")
                continue
            begun = True
            quotes, *depths = _effect(piece)
            depth += depths[inside]
            inside = (inside + quotes) % 2
            depth -= not inside
            # The file's own last brace belongs to no member.
            held.append(piece if depth == 0 else piece + "}")
            size += len(piece)
            if depth <= 1 and not inside:
                whole = len(held)
                # What began in an earlier stretch stays by itself.
                if not opens or size > _MAX_TEXT:
                    yield from emit(whole, True)
        yield from finish()

    return run


def _start_states(spark: SparkSession, pieces: DataFrame) -> dict[int, tuple[int, int]]:
    """Whether each stretch starts inside quoted text, and at which depth; one small row a stretch comes here."""
    summaries = pieces.select("start", "value").mapInArrow(_summaries, _SUMMARY)
    states, inside, depth, size, last = {}, 0, 0, 0, None
    for row in summaries.orderBy("start").collect():
        states[row["start"]] = (inside, depth)
        depth += row["depth_inside"] if inside else row["depth_outside"]
        inside = (inside + row["quotes"]) % 2
        size += row["bytes"] + row["pieces"]
        last = row["last"]
    known = pieces.select("size", "path").distinct().limit(2).collect()
    if len(known) != 1:
        raise CatalogFileError("the catalog must be one file that is not empty")
    # Without a brace at its very end, the file seems a byte longer and ends one level further up.
    unended = size - known[0]["size"]
    if inside or depth != -unended or (unended and last.strip(_BLANK)):
        raise CatalogFileError(f"{known[0]['path']} is not one whole JSON object")
    return states


def read_large_catalog(spark: SparkSession, path: str, work_folder: str) -> DataFrame:
    """The one file at ``path`` as rows of catalog files: shard_id, file_name, exported_at and body.

    Every body is a JSON object with some of the file's members, unchanged and in order; shard_id
    rises with their place. Their texts are stored under ``work_folder``. A file that is not one
    object by its braces and quotes raises ``CatalogFileError``; what is wrong inside a member
    makes that body unreadable.
    """
    lines = spark.read.option("lineSep", "}").text(path)
    pieces = lines.select(
        F.col("_metadata.file_block_start").alias("start"),
        "value",
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_path").alias("path"),
    )
    states = _start_states(spark, pieces)
    folder = new_folder(work_folder, "members")
    write_table(pieces.select("start", "value").mapInArrow(_cut(states), _PARTS), folder)
    parts = spark.read.schema(_PARTS).parquet(folder)

    crossing = parts.where("not (opens and closes)")
    owner, owners = None, []
    for start, number, opens in crossing.select("start", "number", "opens").orderBy("start", "number").collect():
        owner = (start, number) if opens else owner
        owners.append((start, number, *owner))
    owners = spark.createDataFrame(owners, "start long, number int, own_start long, own_number int")
    ordered = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    joined = (
        crossing.join(F.broadcast(owners), ["start", "number"])
        .groupBy(F.col("own_start").alias("start"), F.col("own_number").alias("number"))
        .agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "").alias("text"))
    )
    members = parts.where("opens and closes").select("start", "number", "text").unionByName(joined)

    places = spark.createDataFrame(list(zip(sorted(states), range(len(states)))), "start long, place long")
    first = (F.col("place") == 0) & (F.col("number") == 0)
    lead = F.when(first, "{").otherwise(",")
    rest = F.regexp_replace("text", r"\A[ \t\r\n]*[{,]", "")
    body = (
        # Members behind no comma, or a comma before no member, are left as text that is no object.
        F.when(F.regexp_extract("text", r"\A[ \t\r\n]*(.)", 1) != lead, F.col("text"))
        .when(~first & rest.rlike(r"\A[ \t\r\n]*\z"), F.lit("{,}"))
        .otherwise(F.concat(F.lit("{"), rest, F.lit("}")))
    )
    return (
        members.join(F.broadcast(places), "start")
        .where(~F.col("text").rlike(r"\A[ \t\r\n]*\z"))
        .select(
            (F.shiftleft("place", 24) + F.col("number")).alias("shard_id"),
            F.lit(path).alias("file_name"),
            F.lit(0).cast("timestamp").alias("exported_at"),
            body.alias("body"),
        )
    )
