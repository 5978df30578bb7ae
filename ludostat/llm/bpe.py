"""Byte-pair encoding of whole texts through a trie of their distinct words, and decoding.

A word's encoding ends in one last token, and what stands before that token is again the
encoding of a shorter prefix. So each trie node needs a single number, its last token, and
words that share a prefix share the work for it. A token may follow another exactly when
no merge would have crossed their boundary while both were still growing.

Texts are encoded whole. Words met before in the same Python process are looked up; the
table of known words is emptied at ``most_known`` entries, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludostat.llm.storage import held_by_worker

_END = "</w>"
_NEVER = 1 << 60
# The vocabulary's own rule for cutting normalized text into words.
_PUNCTUATION = string.punctuation.encode()
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


_BYTES = _byte_characters()


class WordEncoder:
    """Encodes texts word by word with a lower-casing byte-level BPE vocabulary with word ends.

    Subclasses say how distinct words are encoded.
    """

    most_known = 600_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.names = {i: name for name, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: name for name, i in self.special.items()}
        self._split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._known: dict[bytes, bytes] = {}
        # Cutting text needs the vocabulary's rules, not a second copy of its words.
        rules = spec | {"added_tokens": [], "model": spec["model"] | {"vocab": {}, "merges": []}}
        self._cut = Tokenizer.from_str(json.dumps(rules)).pre_tokenizer
        self._prepare(spec["model"])

    def _prepare(self, model: dict) -> None:
        """Set up what ``encode_words`` needs."""

    def _words(self, chunk: str) -> list[bytes]:
        """Cut a stretch without white space into words.

        Libraries disagree on rare characters, so only Latin text is cut by the pattern here.
        """
        if max(chunk) < "\u0250":
            return [w.encode("utf-8") for w in _WORD.findall(chunk)]
        cut = self._cut.pre_tokenize_str(chunk)
        return [bytes(_BYTES[c] for c in word) for word, _ in cut]

    def _learn(self, chunks: set[bytes]) -> None:
        """Add the encodings of unseen stretches between white space, words first."""
        known, parts, words = self._known, {}, set()
        for chunk in chunks:
            text = chunk.decode("utf-8")
            if text.isascii() and text.isalpha():
                words.add(chunk.decode("latin-1"))
                continue
            parts[chunk] = own = self._words(text)
            words.update(w.decode("latin-1") for w in own if w not in known)
        for word, ids in self.encode_words(words).items():
            known[word.encode("latin-1")] = ids
        for chunk, own in parts.items():
            known[chunk] = b"".join([known[w] for w in own])

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        split: list[list[bytes]] = []
        for text in texts:
            pieces = [text or ""]
            if self._split and text and "<|" in text:
                pieces = self._split.split(text)
            chunks: list[bytes] = []
            for piece in pieces:
                if piece in self.special:
                    # Special tokens stand apart from white space: a key no text can have.
                    chunks.append(b" " + piece.encode())
                    continue
                if not piece.isascii():
                    piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                chunks += piece.lower().encode("utf-8").split()
            split.append(chunks)
        if len(self._known) > self.most_known:
            self._known.clear()
        known = self._known
        for name, i in self.special.items():
            known[b" " + name.encode()] = array("I", [i]).tobytes()
        unseen = set().union(*split).difference(known)
        if unseen:
            self._learn(unseen)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' own spelling, word ends included, with a space between tokens."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


class LibraryEncoder(WordEncoder):
    """Leaves the words to the tokenizers library: the quicker way when most words are new."""

    most_known = 450_000

    def __init__(self, path: str):
        super().__init__(path)
        self._library = Tokenizer.from_file(path)
        self._spelling = {byte: char for char, byte in _byte_characters().items()}

    def _learn(self, chunks: set[bytes]) -> None:
        """Add the encodings of unseen stretches between white space.

        Most are one word, or one word and the punctuation behind it, which need no pattern.
        """
        known, encode = self._known, self._encode
        for chunk in chunks:
            stem = chunk.rstrip(_PUNCTUATION)
            text = stem.decode("utf-8")
            if text.isalpha() and max(text) < "\u0250":
                ids = known.get(stem) or encode(stem, text)
                if len(stem) < len(chunk):
                    tail = chunk[len(stem) :]
                    ids += known.get(tail) or encode(tail, tail.decode("ascii"))
                    known[chunk] = ids
            else:
                known[chunk] = b"".join([known.get(w) or encode(w, w.decode("utf-8")) for w in self._words(chunk.decode("utf-8"))])

    def _encode(self, word: bytes, text: str) -> bytes:
        plain = text.isascii() and text.isprintable()
        spelled = text if plain else word.decode("latin-1").translate(self._spelling)
        self._known[word] = ids = array("I", [t.id for t in self._library.model.tokenize(spelled)]).tobytes()
        return ids


class TrieEncoder(WordEncoder):
    """Encodes a batch's distinct words by one walk of their trie."""

    # The tables for walking the trie need room as well.
    most_known = 250_000

    def _prepare(self, model: dict) -> None:
        vocab = model["vocab"]
        # Each token's bytes (as Latin-1 text), and whether it closes a word.
        self._bytes: dict[int, str] = {}
        self._closes: dict[int, bool] = {}
        for char, byte in _byte_characters().items():
            for end in ("", _END):
                if char + end in vocab:
                    i = vocab[char + end]
                    self._bytes[i], self._closes[i] = chr(byte), bool(end)
        self._rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self._rank[a, b] = rank
            self._halves.setdefault(whole, (a, b, rank))
            self._bytes.setdefault(whole, self._bytes[a] + self._bytes[b])
            self._closes.setdefault(whole, self._closes[b])
        self._right_edge = lru_cache(None)(lambda t: self._edge(t, 1))
        self._left_edge = lru_cache(None)(lambda t: self._edge(t, 0))
        self._grow_suffix_states()
        self._follows: dict[int, bool] = {}

    def _grow_suffix_states(self) -> None:
        """States that name the longest token prefix ending at a position, and the tokens ending there.

        A word-closing character counts as its byte plus 256. Tokens that their own bytes
        would not encode to are left out: no encoding can hold them.
        """
        self._next: dict[int, int] = {}
        ends: list[tuple[tuple[int, int], ...]] = [()]
        order: list[tuple[int, int, int]] = []
        for token, text in self._bytes.items():
            halves = self._halves.get(token)
            if halves and self._crossing(halves[0], halves[1]) != halves[2]:
                continue
            symbols = [ord(c) for c in text]
            symbols[-1] += 256 * self._closes[token]
            state = 0
            for depth, symbol in enumerate(symbols):
                key = state << 9 | symbol
                if key not in self._next:
                    self._next[key] = len(ends)
                    order.append((depth, state, symbol))
                    ends.append(())
                state = self._next[key]
            ends[state] = ((len(symbols), token),)
        self._shorter = [0] * len(ends)
        for depth, parent, symbol in sorted(order):
            state = self._next[parent << 9 | symbol]
            if depth:
                self._shorter[state] = self._step(self._shorter[parent], symbol)
            ends[state] += ends[self._shorter[state]]
        self._ends = ends

    def _step(self, state: int, symbol: int) -> int:
        at = state
        while (found := self._next.get(at << 9 | symbol)) is None and at:
            at = self._shorter[at]
        return found or 0

    def _edge(self, token: int, side: int) -> tuple[tuple[int, int], ...]:
        """The pieces that touch one edge of a token while it grows, each with the rank that absorbs it."""
        pieces, absorbed = [(token, _NEVER)], self._halves.get(token)
        while absorbed:
            piece = absorbed[side]
            pieces.append((piece, absorbed[2]))
            absorbed = self._halves.get(piece)
        return tuple(reversed(pieces))

    def _crossing(self, left: int, right: int) -> int | None:
        """The rank of the first merge across the boundary of two tokens, or None."""
        lefts, rights = self._right_edge(left), self._left_edge(right)
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = lefts[i], rights[j]
            rank = self._rank.get((a, b))
            if rank is not None and rank < until_a and rank <= until_b:
                return rank
            if until_a == until_b == _NEVER:
                return None
            if until_a <= until_b:
                i += 1
            else:
                j += 1

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Encode distinct words (their bytes as Latin-1 text) by one walk of their trie.

        Sorted words are the depth-first order of their trie: each word keeps the path it
        shares with the one before and adds a node, a last token, for each further letter.
        """
        follows, step, ends, moves = self._follows, self._step, self._ends, {}
        if len(follows) > 2 * self.most_known:
            follows.clear()
        found: dict[str, bytes] = {}
        states, last, sizes = [0], [-1], [0]
        before = ""
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word)) - 1
            while shared < most and before[shared] == word[shared]:
                shared += 1
            before = word
            del states[shared + 1 :], last[shared + 1 :], sizes[shared + 1 :]
            closing = len(word)
            for depth in range(shared + 1, closing + 1):
                symbol = ord(word[depth - 1]) + 256 * (depth == closing)
                key = states[-1] << 9 | symbol
                state = moves.get(key)
                if state is None:
                    state = moves[key] = step(states[-1], symbol)
                for size, token in ends[state]:
                    if size == depth:
                        break
                    pair = last[depth - size] << 20 | token
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = self._crossing(last[depth - size], token) is None
                    if fits:
                        break
                states.append(state)
                last.append(token)
                sizes.append(size)
            ids = array("I")
            while closing:
                ids.append(last[closing])
                closing -= sizes[closing]
            ids.reverse()
            found[word] = ids.tobytes()
        return found


def encoder(path: str, kind: type[WordEncoder] = TrieEncoder) -> WordEncoder:
    """The process's encoder for a vocabulary file; known words carry over between tasks."""
    return held_by_worker((path, kind), lambda: kind(path))


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids, decoded_sha256, ids_sha256.

    A null or empty text has no tokens. Repeated rows give repeated results; a null doc_id
    is kept. Only ``doc_id`` and ``text`` are read, so other columns cannot clash.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        enc = encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                ids = enc.encode_batch(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                        pa.array([hashlib.sha256(enc.decode(x).encode("utf-8")).hexdigest() for x in ids]),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    )
