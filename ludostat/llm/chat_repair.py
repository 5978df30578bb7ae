"""Mending damaged conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn. Blank turns and turns that repeat an earlier one must go. Others may be kept, given
another speaker or deleted, and empty turns may be inserted, each at a cost. Among the cheapest
edit sequences the one whose letters sort first is taken: Delete, Insert, Keep, Rerole.

The search runs backwards over a conversation and keeps its cost vectors only at about the
square root of its turns. Walking forward it works out one block of vectors again at a time and
follows edits that waste nothing. It sees one character per turn; texts are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.storage import shuffle_partitions, stored

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# A turn's character: its speaker's initial (x for any other), as a capital if its text is cut
# short and as a digit if it must go.
SPEAKERS, CUT_SHORT, MUST_GO = "suax", "SUAX", "1234"
_FOLLOWS = ("su", "ua", "au")
# States: 0 nothing yet, then the last speaker: 1 system, 2 user, 3 assistant.
_AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None), "x": (None,) * 4}
# The state after the one speaker that may be put next.
_NEXT = (2, 2, 3, 2)
# What is missing at the end: after a system turn a whole pair, after a user its answer.
_AT_END = (0, 2 * INSERT, INSERT, 0)
# Turns that are joined to one string at a time.
_BLOCK_BITS = 12


def _choices(turn: str, state: int, later: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Cost to the end, letter and next state of every edit that uses up ``turn``."""
    yield DELETE + later[state], "D", state
    if turn in MUST_GO:
        return
    extra = TRUNCATED if turn in CUT_SHORT else 0
    kept = _AFTER[turn.lower()][state]
    if kept is not None:
        yield extra + later[kept], "K", kept
    yield extra + REROLE + later[_NEXT[state]], "R", _NEXT[state]


def _earlier(turn: str, later: tuple[int, ...]) -> tuple[int, ...]:
    """The cost to the end from before ``turn`` in each state, given those from after it."""
    none, system, user, assistant = (min(c[0] for c in _choices(turn, state, later)) for state in range(4))
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(none, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost of mending a conversation and the first of its cheapest edit sequences."""
    block = isqrt(len(turns)) + 1
    costs, checkpoints = _AT_END, {}
    for at in range(len(turns) - 1, -1, -1):
        if (at + 1) % block == 0 or at + 1 == len(turns):
            checkpoints[at // block] = costs
        costs = _earlier(turns[at], costs)
    total, state, letters = costs[0], 0, []
    for number in range(len(checkpoints)):
        own = turns[number * block : (number + 1) * block]
        vectors = [checkpoints[number]]
        for turn in reversed(own):
            vectors.append(_earlier(turn, vectors[-1]))
        for turn in own:
            here, later = vectors.pop(), vectors[-1]
            while True:
                edits = [(letter, after) for cost, letter, after in _choices(turn, state, later) if cost == here[state]]
                if INSERT + here[_NEXT[state]] == here[state]:
                    edits.append(("I", _NEXT[state]))
                letter, state = min(edits)
                letters.append(letter)
                if letter != "I":
                    break
    return total, "".join(letters) + "I" * (_AT_END[state] // INSERT)


def _audits(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        turns = [t.as_py() for t in batch.column(1)]
        found = [cheapest_edits(t) for t in turns]
        speakers = [t.translate(str.maketrans(CUT_SHORT + MUST_GO, SPEAKERS * 2)) for t in turns]
        illegal = [sum(pair not in _FOLLOWS for pair in map("".join, zip(s, s[1:]))) for s in speakers]
        columns = [batch.column(0), pa.array(illegal, pa.int64()), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "illegal", "cost", "audit"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Store all turns with a ``number`` that rises with conv_id, turn (nulls first), role and text.

    A null role or text counts as one space. Rows are dealt by range, so a conversation of any
    length is spread over tasks, and copies of one row by chance.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("_salt", F.rand(17))
    dealt = rows.repartitionByRange(shuffle_partitions(turns.sparkSession), *order, "_salt").sortWithinPartitions(*order)
    return stored(dealt.drop("_salt").withColumn("number", F.monotonically_increasing_id()), "turns")


def audited(ordered: DataFrame) -> DataFrame:
    """Per conversation of ``ordered_turns``: its faults, and the edits that mend it.

    Columns: conv_id, gaps (turn numbers left out between the first and the last), blank,
    duplicate, truncated (turns by their first fault), illegal (neighbours who may not follow each
    other), cost and audit. Turns without a conv_id count as one conversation.
    """
    space = r"[\x20\x09-\x0D]"
    blank = ~F.col("text").rlike(rf"[^{space[1:]}")
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("_text")).agg(F.min("number").alias("number"))
    marked = (
        ordered.select(
            "conv_id",
            "number",
            F.when(F.substring("role", 1, 1).isin(*"sua"), F.substring("role", 1, 1)).otherwise("x").alias("speaker"),
            blank.alias("blank"),
            (~F.col("text").rlike(rf"[.!?]{space}*\z")).alias("cut"),
        )
        .join(first.select("number", F.lit(True).alias("first")), "number", "left")
        .withColumn("duplicate", ~F.col("blank") & F.col("first").isNull())
        .withColumn("truncated", F.col("cut") & ~F.col("blank") & ~F.col("duplicate"))
    )
    letter = (
        F.when(F.col("blank") | F.col("duplicate"), F.translate("speaker", SPEAKERS, MUST_GO))
        .when(F.col("truncated"), F.upper("speaker"))
        .otherwise(F.col("speaker"))
    )

    def joined(place: str, part) -> F.Column:
        parts = F.array_sort(F.collect_list(F.struct(F.col(place), part.alias("part"))))
        return F.array_join(F.transform(parts, lambda p: p["part"]), "").alias("turns")

    faults = ("blank", "duplicate", "truncated")
    blocks = marked.groupBy("conv_id", F.shiftright("number", _BLOCK_BITS).alias("block")).agg(
        joined("number", letter), *[F.count_if(F.col(c)).alias(c) for c in faults]
    )
    whole = blocks.groupBy("conv_id").agg(joined("block", F.col("turns")), *[F.sum(c).alias(c) for c in faults])
    gaps = (
        ordered.select("conv_id", "turn").distinct()
        .groupBy(F.col("conv_id").alias("_conv"))
        .agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    )
    audits = whole.select(F.col("conv_id").alias("_own"), "turns").mapInArrow(
        _audits, "conv_id long, illegal long, cost long, audit string"
    )
    counts = whole.select(F.col("conv_id").alias("_own"), *faults)
    return (
        audits.join(counts, F.col("conv_id").eqNullSafe(F.col("_own")))
        .join(gaps, F.col("conv_id").eqNullSafe(F.col("_conv")))
        .select("conv_id", "gaps", *faults, "illegal", "cost", "audit")
    )


def _mended(batches: Iterator) -> Iterator[tuple[int | None, str | None, str | None]]:
    """Every turn after its edits, as conversation, speaker and text; each conversation starts with nulls for both."""
    conversation, edits, last = None, iter(""), ""

    def inserted() -> Iterator[tuple[int | None, str, str]]:
        """The turns to insert before the next own one; leaves that one's letter in ``letter``."""
        nonlocal last, letter
        while (letter := next(edits, "")) == "I":
            last = _next_speaker(last)
            yield conversation, last, ""

    letter = ""
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for own, role, text, audit in zip(*[c.to_pylist() for c in part.columns], strict=True):
                yield from inserted()
                if audit is not None:
                    conversation, edits, last = own, iter(audit), ""
                    yield conversation, None, None
                elif letter != "D":
                    last = role if letter == "K" else _next_speaker(last)
                    yield conversation, last, text
    yield from inserted()


def _next_speaker(last: str) -> str:
    return "assistant" if last[:1] == "u" else "user"


def _in_order(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's edits, then its turns: what ``_mended`` reads. A task streams its conversations."""
    edits = audits.select("conv_id", F.lit(-1).cast("long").alias("number"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    turns = ordered.select("conv_id", "number", "role", "text", F.lit(None).cast("string").alias("audit"))
    rows = edits.unionByName(turns).repartition(shuffle_partitions(ordered.sparkSession), "conv_id")
    return rows.sortWithinPartitions("conv_id", "number").select("conv_id", "role", "text", "audit")


def repaired_turns(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, turn (from 0), role and text."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        turn, rows = -1, []
        for conversation, role, text in _mended(batches):
            turn = -1 if role is None else turn + 1
            if role is not None:
                rows.append({"conv_id": conversation, "turn": turn, "role": role, "text": text})
            if len(rows) == 1000:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return _in_order(ordered, audits).mapInArrow(run, "conv_id long, turn long, role string, text string")


def repaired_digests(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """conv_id and ``repaired_sha256``, of each mended conversation's ``role:text`` lines joined by line breaks."""

    def run(batches: Iterator) -> Iterator:
        found: list[tuple] = []
        empty = True
        for conversation, role, text in _mended(batches):
            if role is None:
                if len(found) == 1000:
                    yield table(found)
                    found = []
                found.append((conversation, hashlib.sha256()))
                empty = True
                continue
            found[-1][1].update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
        if found:
            yield table(found)

    def table(found: list[tuple]):
        import pyarrow as pa

        digests = pa.array([digest.hexdigest() for _, digest in found])
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()), digests], ["conv_id", "repaired_sha256"])

    return _in_order(ordered, audits).mapInArrow(run, "conv_id long, repaired_sha256 string")
