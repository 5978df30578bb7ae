"""A character language model of the corpus, and restoring disguised words under it.

Writers disguise words by look-alike characters (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idioooot``). Every reading of such a stretch is a
path through a lattice: a character stands for itself, for a letter it resembles, or for
nothing. The Viterbi path under the language model and the costs of each disguise is the
restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludostat.llm.storage import release_held

# a-z and the accented Latin letters; 0 stands for a word boundary, the last for any other letter.
ALPHABET = "abcdefghijklmnopqrstuvwxyz" + "".join(chr(c) for c in range(0xDF, 0x100) if c != 0xF7)
SIZE = len(ALPHABET) + 2
SYMBOL = {c: i + 1 for i, c in enumerate(ALPHABET)}
OTHER = SIZE - 1

# Letters that each character is used in place of.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
SUBSTITUTED, DROPPED, COLLAPSED, JOINED = 1.0, 7.0, 0.5, 0.2

_letters = "[^\\W\\d_]"
# Three or more single letters with a space between each.
SPACED = re.compile(rf" {_letters}(?: {_letters}){{2,}}(?= )")
# A letter next to a look-alike or a separator inside a word, or one letter three times in a row.
DISGUISED = re.compile(rf"{_letters}[0-9@$!|+(*._\-]+{_letters}|^[0-9@$]{{1,2}}{_letters}|{_letters}[0-9$@]$|({_letters})\1\1")
_EDGE = re.compile(r"^[^\w@$]+|(?:[^\w$]|(?<=\W)\$|\$(?=\$))+$")


def _symbols() -> np.ndarray:
    table = np.zeros(1 << 16, np.int64)
    for code in range(128, 1 << 16):
        if chr(code).isalpha():
            table[code] = OTHER
    for char, symbol in SYMBOL.items():
        table[ord(char)] = symbol
    return table


def trigram_counts(docs: DataFrame) -> DataFrame:
    """``code, n``: how often each three characters follow each other in all of ``docs(text)``."""

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        release_held()
        table, total = _symbols(), np.zeros(SIZE**3, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                text = "\n".join(t for t in batch.column(0).slice(start, 500).to_pylist() if t)
                codes = table[np.frombuffer(text.lower().encode("utf-16-le", "surrogatepass"), np.uint16)]
                codes = np.concatenate([[0], codes, [0, 0]])
                # Between words one boundary is enough.
                codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
                total += np.bincount((codes[:-2] * SIZE + codes[1:-1]) * SIZE + codes[2:], minlength=SIZE**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["code", "n"])

    return docs.select("text").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


class LetterModel:
    """Costs (negative log probabilities) of a letter after the two before it."""

    def __init__(self, counts: np.ndarray, weight: float = 5.0):
        three = counts.reshape(SIZE, SIZE, SIZE).astype(float)
        two, one = three.sum(axis=0), three.sum(axis=(0, 1))
        base = (one + 1) / (one + 1).sum()
        after_one = (two + weight * base) / (two.sum(axis=1, keepdims=True) + weight)
        after_two = (three + weight * after_one) / (three.sum(axis=2, keepdims=True) + weight)
        self.costs = -np.log(after_two).astype(np.float32).ravel()

    @classmethod
    def of(cls, docs: DataFrame) -> LetterModel:
        """The model of all texts; its table is as large as the alphabet makes it, whatever the corpus."""
        counts = np.zeros(SIZE**3)
        for code, n in trigram_counts(docs).collect():
            counts[code] = n
        return cls(counts)

    def _readings(self, char: str, before: str) -> list[tuple[str, float]]:
        if char.isalpha():
            repeated = before[-2:] == char * 2 or (before[-1:] == char and len(before) > 1)
            return [(char, 0.0), ("", COLLAPSED)] if before[-1:] == char and repeated else [(char, 0.0)]
        if char in LOOKALIKES:
            return [(c, SUBSTITUTED) for c in LOOKALIKES[char]] + [("", DROPPED)]
        return [(" ", 0.0), ("", JOINED)]

    def restored(self, stretch: str) -> str:
        """The likeliest reading of a lower-case stretch of text."""
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        costs = self.costs
        for at, char in enumerate(stretch + " "):
            readings = self._readings(char, stretch[max(0, at - 2) : at]) if at < len(stretch) else [(" ", 0.0)]
            found: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for letter, extra in readings:
                    if not letter or (letter == " " and b == 0):
                        state, total, new = (a, b), cost + extra, path
                    else:
                        c = 0 if letter == " " else SYMBOL.get(letter, OTHER)
                        state, total, new = (b, c), cost + extra + float(costs[(a * SIZE + b) * SIZE + c]), (letter, path)
                    if state not in found or total < found[state][0]:
                        found[state] = (total, new)
            paths = found
        _, path = min(paths.values(), key=lambda p: p[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters)).strip()

    def restored_word(self, word: str) -> str:
        """A lower-case word without white space, restored if it looks disguised."""
        word = _EDGE.sub("", word)
        return self.restored(word) if DISGUISED.search(word) else word

    def joined_letters(self, text: str) -> list[str]:
        """The restored readings of a lower-case text's spaced-out stretches."""
        return [self.restored(m.group()[1:]) for m in SPACED.finditer(f" {text} ".replace("\n", " "))]
