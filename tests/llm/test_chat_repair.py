"""Mending conversations, against a search that tries every edit. All turns are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from ludostat.llm import chat_repair

COLUMNS = "conv_id long, turn long, role string, text string"


FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_edits(turns):
    """Cheapest edits and, among them, the least letters, as (cost, letters); ``turns`` are (initial, fault) pairs."""

    @lru_cache(None)
    def search(at, last, inserts):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []

        def edit(letter, price, at, speaker, inserts=0):
            if speaker == last and letter == "D" or letter != "D" and speaker in FOLLOWS[last]:
                cost, letters = search(at, speaker, inserts)
                found.append((cost + price, letter + letters))

        for speaker in "ua" if inserts < 4 else "":
            edit("I", 3, at, speaker, inserts + 1)
        if at < len(turns):
            initial, fault = turns[at]
            edit("D", 4, at + 1, last)
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                edit("K", extra, at + 1, initial)
                edit("R", 3 + extra, at + 1, "u")
                edit("R", 3 + extra, at + 1, "a")
        return min(found, default=(10**9, ""))

    return search(0, "", 0)


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    codes = {c: ("suax"[i % 4], ("", "truncated", "gone")[i // 4]) for i, c in enumerate("suaxSUAX1234")}
    for n in list(range(7)) * 60 + [20, 30, 45, 60]:
        turns = "".join(rng.choice("uauauasuaxSUAX1234") for _ in range(n))
        assert chat_repair.cheapest_edits(turns) == best_edits(tuple(codes[c] for c in turns)), turns


def expected(rows):
    """One conversation's audit row and mended lines, told step by step."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    known = {t for t, _, _ in rows if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = best_edits(tuple((i or "x", f) for i, f in zip(initials, faults, strict=True)))
    lines, left, last = [], list(rows), ""
    for letter in audit:
        _, role, text = left.pop(0) if letter != "I" else (0, "", "")
        if letter in "IR":
            role = "assistant" if last[:1] == "u" else "user"
        if letter != "D":
            lines.append((role, text))
            last = role
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), lines


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(8)
    texts = ["Hello.", "Why?", "Because of", " \t", "", None, "It is so!  ", "a ", "No. ", "x" * 200_000 + "."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool"]
    found = {c: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for c in range(80)}
    # One conversation with most of the turns, and one without an id.
    found[500] = [(t // 2, ("user", "assistant")[t % 7 % 2], f"Turn {t // 3}.") for t in range(3000)]
    found[None] = [(1, "user", "Lost."), (2, "assistant", "Found.")]
    return found


def test_audits_and_mended_turns(spark, chats):
    rows = [(c, *turn) for c, turns in chats.items() for turn in turns]
    ordered = chat_repair.ordered_turns(spark.createDataFrame(rows, COLUMNS).selectExpr("*", "1 as number", "2 as first"))
    audits = chat_repair.audited(ordered).persist()
    got = {r[0]: tuple(r)[1:] for r in audits.collect()}
    turns, digests = {}, {r[0]: r[1] for r in chat_repair.repaired_digests(ordered, audits).collect()}
    for r in chat_repair.repaired_turns(ordered, audits).orderBy("conv_id", "turn").collect():
        turns.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(got) == set(chats) == set(digests)
    for c, own in chats.items():
        if c == 500:
            assert got[c][6].count("K") + got[c][6].count("R") > 500 and turns[c][0][0] == "user" and turns[c][-1][0] == "assistant"
            continue
        row, lines = expected(own)
        assert got[c] == row, own
        assert turns.get(c, []) == lines
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


def test_no_turns(spark):
    ordered = chat_repair.ordered_turns(spark.createDataFrame([], COLUMNS))
    audits = chat_repair.audited(ordered)
    assert audits.count() == chat_repair.repaired_turns(ordered, audits).count() == chat_repair.repaired_digests(ordered, audits).count() == 0
