"""Finding secrets in texts: by pattern, and by decoding what looks encoded and parsing it.

Patterns find assigned passwords and tokens, access-key ids and long hexadecimal digests.
Private keys and signed tokens have no telling spelling, so a long base64 or hexadecimal run
is decoded, and reported only if its bytes have the structure: nested lengths that end exactly
where they should around a key encoding, or a token's header that names an algorithm whose
signature is as long as the one given.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN_KINDS = ("assign", "access", "hex")
# Spans that start together are listed in this order.
KINDS = (*PATTERN_KINDS, "key", "signed")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_ENCODED = "[A-Za-z0-9+/_-]"
_RUN = re.compile(rf"(?:\\[rn])?({_ENCODED}{{24,}})")
# Encoded keys are broken into lines; inside quoted strings the breaks are written as \n.
_LINE = re.compile(rf"(?:\r?\n[ \t]*|(?:\\r)?\\n)?({_ENCODED}+)")
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{16,})(?![A-Za-z0-9_.-])")
# No private key in use is longer; what claims to be is not read further.
LONGEST_KEY = 1 << 16
# Bytes of a signature by the algorithm that a token's header names; RSA's are as long as the key.
_SIGNATURES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
_RSA = {f"{kind}{bits}" for kind in ("RS", "PS") for bits in (256, 384, 512)}
_INTEGER, _BYTES, _NAME, _SEQUENCE = 0x02, 0x04, 0x06, 0x30
_OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, with or without its padding."""
    text = text[: len(text) - (len(text) % 4 == 1)]
    return base64.b64decode(text.replace("-", "+").replace("_", "/") + "=" * (-len(text) % 4))


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, or None if its header is cut or overlong."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size >= 0x80:
        digits = size - 0x80
        if not 1 <= digits <= 3 or start + digits > len(data):
            return None
        size, start = int.from_bytes(data[start : start + digits], "big"), start + digits
    return tag, start, start + size


def _inside(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``start`` to ``end`` exactly; none if their lengths do not."""
    found = []
    while start < end:
        element = _element(data, start)
        if element is None or element[2] > end:
            return []
        found.append(element)
        start = element[2]
    return found


def _der_key_length(data: bytes) -> int | None:
    whole = _element(data, 0)
    if whole is None or whole[0] != _SEQUENCE or whole[2] > len(data):
        return None
    parts = _inside(data, *whole[1:])
    tags = [tag for tag, _, _ in parts]
    version = data[parts[0][1] : parts[0][2]] if tags[:1] == [_INTEGER] else None
    named = [i for i, (tag, start, end) in enumerate(parts) if tag == _SEQUENCE and [t for t, _, _ in _inside(data, start, end)][:1] == [_NAME]]
    fits = (
        # The numbers of an RSA key or of a DSA key.
        (version == b"\0" and tags in ([_INTEGER] * 9, [_INTEGER] * 6))
        # A point on a curve.
        or (version == b"\1" and tags[1:2] == [_BYTES] and all(t in (0xA0, 0xA1) for t in tags[2:]))
        # Any key behind the name of its algorithm, in the clear or encrypted.
        or (version in (b"\0", b"\1") and tags[1:3] == [_SEQUENCE, _BYTES] and 1 in named)
        or (tags == [_SEQUENCE, _BYTES] and 0 in named)
    )
    return whole[2] if fits else None


def _openssh_key_length(data: bytes) -> int | None:
    def sized(at: int, fields: int) -> int:
        """The end of so many fields, each behind its own length."""
        for _ in range(fields):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at

    # Cipher, key derivation and its options; the public keys behind their number; all private ones.
    at = sized(len(_OPENSSH), 3)
    keys = int.from_bytes(data[at : at + 4], "big")
    if not 1 <= keys <= 64:
        return None
    private = sized(at + 4, keys)
    end = sized(private, 1)
    return end if private + 4 < end <= len(data) else None


def key_length(data: bytes) -> int | None:
    """How many bytes the private key at the start of ``data`` takes; None if there is none."""
    return _openssh_key_length(data) if data.startswith(_OPENSSH) else _der_key_length(data)


def _key_end(text: str, start: int) -> int | None:
    """Where the base64 of a private key that starts at ``start`` ends, its padding included."""
    head = _decoded(text[start : start + 24])
    whole = _element(head, 0)
    if not head.startswith(_OPENSSH) and (whole is None or whole[0] != _SEQUENCE or whole[2] > LONGEST_KEY):
        return None
    lines, held, at = [], 0, start
    while held < LONGEST_KEY * 4 // 3 and (line := _LINE.match(text, at)):
        lines.append(line)
        held += line.end() - line.start(1)
        at = line.end()
    size = key_length(_decoded("".join(line[1] for line in lines)[: LONGEST_KEY * 4 // 3]))
    if size is None:
        return None
    left = -(-size * 4 // 3)
    for line in lines:
        own = line.end() - line.start(1)
        if left <= own:
            end = line.start(1) + left
            # Data behind the key's own end would mean that the lengths fit by chance.
            if left < own:
                return None
            return end + len(re.match("={0,2}", text[end : end + 2])[0])
        left -= own
    return None


def _is_signed(header: str, payload: str, signature: str) -> bool:
    try:
        head, body = json.loads(_decoded(header)), json.loads(_decoded(payload))
    except (ValueError, RecursionError):
        return False
    if not isinstance(head, dict) or not isinstance(body, dict):
        return False
    algorithm, size = head.get("alg"), len(_decoded(signature))
    if not isinstance(algorithm, str):
        return False
    return size == _SIGNATURES.get(algorithm) or (algorithm in _RSA and size >= 128)


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, in order; positions count characters."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    # All else is one long run without white space.
    if any(len(word) >= 16 for word in text.split()):
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
        found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
        behind = 0
        for m in _RUN.finditer(text):
            if m.start(1) >= behind and (end := _key_end(text, m.start(1))):
                found.append((m.start(1), "key", end))
                behind = end
        for m in _HEX_RUN.finditer(text):
            if len(m[0]) % 2 == 0 and key_length(bytes.fromhex(m[0])) == len(m[0]) // 2:
                found.append((m.start(), "key", m.end()))
        found += [(m.start(), "signed", m.end()) for m in _SIGNED.finditer(text) if _is_signed(*m.groups())]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1]), span[2]))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (kind, start, end) of every whole text.

    A null or empty text has none. Repeated rows give repeated results, and a null doc_id stays.
    Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for start, kind, end in secret_spans(text.as_py() or "")]
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "secrets"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, secrets array<struct<kind string, start long, end long>>")


def spans_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
