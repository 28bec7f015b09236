"""Secrets in texts, with weak candidates linked to the parts that complete them.

Three patterns are secrets by themselves: a long value assigned to a telling
name, an access key id, a long hexadecimal number. A short password, a login
name or an endpoint alone says nothing. Such weak parts are reported only when
a credential comes together: all parts of a text are joined as intervals with
the text's scopes (blocks without a blank line), and within a scope a part
counts if its complements stand close to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.shared import slices, texts_of

#: Most bytes between two parts of one credential.
REACH = 300
KINDS = ("assign", "access", "hex", "login", "password", "endpoint")
#: The role a kind plays in a credential; a hexadecimal number may be anything.
ROLES = {"assign": "secret", "access": "identifier", "login": "identifier", "password": "secret",
         "endpoint": "endpoint"}
#: What must stand close to a weak part, one of them at least.
COMPLEMENTS = {"login": {"secret"}, "password": {"identifier", "endpoint"}, "endpoint": {"secret"}}

_ASSIGN = re.compile(rb"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_LOGIN = re.compile(rb"\b(?:user(?:_?name)?|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?([\w.@+-]{3,})", re.I)
_PASSWORD = re.compile(rb"\b(?:password|passwd|pwd|pass|secret)[\"']?\x20*[:=]\x20*[\"']?([^\s\"',;]{6,})", re.I)
_ENDPOINT = re.compile(rb"\b[a-z][a-z0-9+]{1,15}://[\w.-]+(?::\d+)?[^\s\"'<>|]*|\bhost(?:name)?[\"']?\x20*[:=]\x20*[\"']?[\w.-]{4,}", re.I)
_BLANK_LINE = re.compile(rb"\n[\x20\t\r]*\n")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HEX = bytes(49 if chr(c) in "0123456789abcdef" else 48 for c in range(256))

Part = tuple[int, int, str]


def _hex_numbers(text: bytes) -> Iterator[Part]:
    """Runs of 16 hexadecimal digits or more, found as runs of ones."""
    marks = text.translate(_HEX)
    start = marks.find(b"1" * 16)
    while start >= 0:
        end = marks.find(b"0", start)
        end = len(text) if end < 0 else end
        yield start, end, "hex"
        start = marks.find(b"1" * 16, end)


def strong_parts(text: bytes, lower: bytes) -> list[Part]:
    """(start, end, kind) in bytes of everything that is a secret by itself."""
    found = list(_hex_numbers(text))
    if b"AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if any(word in lower for word in (b"passw", b"secret", b"token", b"apikey", b"api_key")):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return found


def weak_parts(text: bytes, lower: bytes) -> list[Part]:
    """(start, end, kind) of what may belong to a credential."""
    found = []
    for kind, pattern, words in (("login", _LOGIN, (b"user", b"login", b"client", b"account")),
                                 ("password", _PASSWORD, (b"pass", b"pwd", b"secret")),
                                 ("endpoint", _ENDPOINT, (b"://", b"host"))):
        if any(word in lower for word in words):
            found += [(*m.span(), kind) for m in pattern.finditer(text)]
    return found


def linked(text: bytes, strong: list[Part], weak: list[Part], reach: int = REACH) -> list[Part]:
    """The weak parts that have a complement in their scope, at most ``reach`` bytes away.

    Parts that overlap are one thing, not two, and complete nothing.
    """
    parts = sorted(p for p in strong + weak if p[2] in ROLES)
    breaks = np.array([m.start() for m in _BLANK_LINE.finditer(text)], np.int64)
    scope = np.searchsorted(breaks, [p[0] for p in parts], side="right")
    taken = {(s, e) for s, e, _ in strong}
    overlaps = lambda s, e: any(a < e and s < b for a, b in taken)
    kept = []
    for role in ("secret", "identifier", "endpoint"):
        own = [i for i, p in enumerate(parts) if ROLES[p[2]] == role]
        starts = np.array([parts[i][0] for i in own], np.int64)
        ends = np.array([parts[i][1] for i in own], np.int64)
        for i, (start, end, kind) in enumerate(parts):
            if role not in COMPLEMENTS.get(kind, ()) or not own:
                continue
            after = int(np.searchsorted(starts, end))
            before = int(np.searchsorted(starts, start)) - 1
            near = (after < len(own) and starts[after] - end <= reach and scope[own[after]] == scope[i]) or (
                before >= 0 and 0 <= start - ends[before] <= reach and scope[own[before]] == scope[i])
            if near:
                kept.append((start, end, kind))
    return sorted({p for p in kept if not overlaps(p[0], p[1])})


def secrets_of(text: bytes) -> list[Part]:
    """(start, end, kind) in code points of all secrets of a text, by start, then kind."""
    lower = text.translate(_LOWER)
    strong, weak = strong_parts(text, lower), weak_parts(text, lower)
    found = strong + (linked(text, strong, weak) if weak else [])
    if not found:
        return []
    if not text.isascii():
        points = np.r_[0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)]
        found = [(int(points[s]), int(points[e]), kind) for s, e, kind in found]
    return sorted(found, key=lambda p: (p[0], KINDS.index(p[2]), p[1]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets): kind, start and end of every secret of every text.

    Positions count code points, the end is exclusive. A null or empty text
    has no secrets; every row gives a row, repeated ones too, and columns other
    than ``doc_id`` and ``text`` are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 8 << 20):
                found = [secrets_of(t) for t in texts_of(batch.column("text"))]
                flat = [p for parts in found for p in parts]
                spans = pa.StructArray.from_arrays(
                    [pa.array([p[2] for p in flat], pa.string()), pa.array([p[0] for p in flat], pa.int64()),
                     pa.array([p[1] for p in flat], pa.int64())], ["kind", "start", "end"])
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)],
                    ["doc_id", "secrets"])

    rows = docs.select("doc_id", "text")
    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], T.StructField("secrets", T.ArrayType(span))]))
