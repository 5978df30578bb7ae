"""Distinct word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xC2B2AE3D27D4EB4F | 1
# Bytes hashed together, each of which takes about 20 more meanwhile; one longer text is still hashed whole.
_BLOCK = 1 << 18
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept up to one block."""
    kept = _powers.get(base)
    if kept is None or len(kept) < n:
        size = max(n, _BLOCK + 1)
        kept = np.full(size, base & (2**64 - 1), np.uint64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        if size <= _BLOCK + 1:
            _powers[base] = kept
    return kept[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _hash_block(texts: list[bytes]) -> list[np.ndarray]:
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    totals = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(joined)), out=totals[1:])
    words = _mix((totals[ends] - totals[starts]) * _power(_BASE_INVERSE, len(joined))[starts])
    rolled = words[: max(0, len(words) - WORDS + 1)].copy()
    for k in range(1, WORDS):
        rolled += words[k : k + len(rolled)] * np.uint64(pow(_STEP, k, 1 << 64))
    rolled = _mix(rolled)
    bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    found = []
    for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - first >= WORDS:
            found.append(np.unique(rolled[first : end - WORDS + 1]))
        elif end > first:
            few = sum(int(w) * pow(_STEP, k + 7, 1 << 64) for k, w in enumerate(words[first:end]))
            found.append(_mix(np.array([(few + end - first) % (1 << 64)], np.uint64)))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Each text's set of distinct five-word shingles.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with fewer words
    is one shingle; one without words, or a null, has the empty set.
    """
    found: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8").lower()
        if block and size + len(raw) > _BLOCK - len(block) - 2:
            found += _hash_block(block)
            block, size = [], 0
        block.append(raw)
        size += len(raw)
    return found + (_hash_block(block) if block else [])
