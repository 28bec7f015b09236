"""Repair of conversations whose turns are lost, doubled, cut off or misattributed.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted,
at different costs, and the cheapest repair is wanted. What the rest of a
conversation costs from each state of the pattern is a short vector; with its
least value taken off, only few such vectors exist. So their transitions are
worked out beforehand for every block of four turns (the method of the Four
Russians), and a conversation is read block by block, from its end. The edits
are then traced from its start: each block is expanded again from the vector at
its end, which shows all cheapest edits, so that ties can be settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with some role initial leads from a state.
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
#: The one role that a changed or inserted turn can have in each state.
NEXT = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)
RENAME, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
BLOCK = 4
#: A turn as a symbol: role initial (or another one), then whether it is cut off; the last must go.
SYMBOLS = [(role, cut) for role in "sua?" for cut in (0, 1)] + [("", 0)]
GONE = len(SYMBOLS) - 1
#: Bytes of a conversation's texts held in memory; more are set aside in a file.
HELD = 32 << 20


def _closed(costs: list[float]) -> list[float]:
    """Costs from each state if turns may be inserted first."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[AFTER[q]]) for q, c in enumerate(costs)]
    return costs


def before(symbol: int, costs: tuple) -> list[float]:
    """Costs from each state before a turn, given those after it."""
    role, cut = SYMBOLS[symbol]
    found = []
    for q in range(4):
        best = DELETE + costs[q]
        if symbol != GONE:
            best = min(best, RENAME + CUT_OFF * cut + costs[AFTER[q]])
            if (q, role) in STEPS:
                best = min(best, CUT_OFF * cut + costs[STEPS[q, role]])
        found.append(best)
    return _closed(found)


class Tables:
    """All vectors of costs, and how turns and blocks of turns change them."""

    def __init__(self):
        end = _closed([0, float("inf"), float("inf"), 0])
        self.vectors, number = [tuple(end)], {tuple(end): 0}
        one, more = [], []
        for vector in self.vectors:  # grows while it is read
            found = [before(s, vector) for s in range(len(SYMBOLS))]
            least = [min(f) for f in found]
            reduced = [tuple(c - m for c in f) for f, m in zip(found, least)]
            for r in reduced:
                if r not in number:
                    number[r] = len(self.vectors)
                    self.vectors.append(r)
            one.append([number[r] for r in reduced])
            more.append(least)
        self.one, self.one_more = np.array(one), np.array(more, np.int64)
        to, cost = self.one, self.one_more
        for _ in range(BLOCK - 1):  # a turn before what is known so far
            first = self.one[to], self.one_more[to]
            to = first[0].swapaxes(1, 2).reshape(len(one), -1)
            cost = (cost[:, :, None] + first[1]).swapaxes(1, 2).reshape(len(one), -1)
        self.block, self.block_more = to, cost


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


def _code(symbols: bytes) -> int:
    code = 0
    for s in symbols:
        code = code * len(SYMBOLS) + s
    return code


@lru_cache(maxsize=200_000)
def _traced(symbols: bytes, end: int, state: int) -> tuple[str, int]:
    """The edits of a few turns, ASCII-least of the cheapest, and the state after them."""
    vectors = [tables().vectors[end]]
    for s in reversed(symbols):
        vectors.append(before(s, vectors[-1]))
    vectors.reverse()
    edits, i = [], 0
    while i < len(symbols):
        now, then = vectors[i], vectors[i + 1]
        role, cut = SYMBOLS[symbols[i]]
        if now[state] == DELETE + then[state]:
            edits.append("D")
        elif now[state] == INSERT + now[AFTER[state]]:
            edits.append("I")
            state = AFTER[state]
            continue
        elif (state, role) in STEPS and now[state] == CUT_OFF * cut + then[STEPS[state, role]]:
            edits.append("K")
            state = STEPS[state, role]
        else:
            edits.append("R")
            state = AFTER[state]
        i += 1
    return "".join(edits), state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and edits (Delete, Insert, Keep, Rename) of the cheapest repair.

    Of several the one whose initials come first in ASCII order is taken.
    """
    t, at, cost = tables(), 0, 0
    odd = len(symbols) % BLOCK
    ends = []
    for i in range(len(symbols) - BLOCK, odd - 1, -BLOCK):
        ends.append(at)
        code = _code(symbols[i:i + BLOCK])
        cost += int(t.block_more[at, code])
        at = int(t.block[at, code])
    first = at
    for s in reversed(symbols[:odd]):
        cost += int(t.one_more[at, s])
        at = int(t.one[at, s])
    cost += int(t.vectors[at][START])
    edits, state = _traced(symbols[:odd], first, START)
    found = [edits]
    for i in range(odd, len(symbols), BLOCK):
        edits, state = _traced(symbols[i:i + BLOCK], ends.pop(), state)
        found.append(edits)
    while state not in (START, ASSISTANT):
        found.append("I")
        state = AFTER[state]
    return cost, "".join(found)


class _Conversation:
    """Faults of the turns read so far; their texts wait for the edits."""

    def __init__(self):
        self.count = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.symbols, self.seen, self.turns = bytearray(), set(), []
        self.low = self.high = self.last_turn = self.initial = None
        self.distinct = 0
        self.lines, self.sizes = SpooledTemporaryFile(max_size=HELD), []

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        if turn is not None:
            self.low = turn if self.low is None else self.low
            self.distinct += turn != self.last_turn
            self.high = self.last_turn = turn
        initial = (role or "")[:1]
        if self.initial is not None:
            self.count["illegal"] += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        words = (text or "").rstrip(SPACE)
        key = sha256(repr((role, text)).encode("utf-8", "surrogatepass")).digest()[:16]
        if not words:
            fault = "blank"
        elif key in self.seen:
            fault = "duplicate"
        else:
            fault = "" if words[-1] in ".!?" else "truncated"
        self.seen.add(key)
        if fault:
            self.count[fault] += 1
        if fault in ("blank", "duplicate"):
            self.symbols.append(GONE)
            self.sizes.append((0, 0))
            return
        self.symbols.append(SYMBOLS.index((initial if initial and initial in "sua" else "?", int(fault == "truncated"))))
        name, line = (role or "").encode(), text.encode()
        self.lines.write(name + line)
        self.sizes.append((len(name), len(line)))

    def repaired(self, edits: str) -> Iterator[tuple[str, bytes, bytes]]:
        """(edit, role, text) of the repaired turns, in order."""
        self.lines.seek(0)
        sizes, state = iter(self.sizes), START
        for edit in edits:
            role, text = b"", b""
            if edit != "I":
                name, size = next(sizes)
                role, text = self.lines.read(name), self.lines.read(size)
            if edit == "D":
                continue
            if edit == "K":
                state = STEPS[state, role[:1].decode()]
            else:
                role, state = NEXT[state].encode(), AFTER[state]
            yield edit, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, _Conversation]]:
    """Each conversation of sorted turns, whole."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for name, turns in groupby(rows, key=lambda row: row[0]):
        found = _Conversation()
        for _, turn, role, text in turns:
            found.add(turn, role, text)
        yield name, found


def _sorted(turns: DataFrame) -> DataFrame:
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def audit(turns: DataFrame) -> DataFrame:
    """A row for each conversation: its faults, the cheapest repair, and a checksum of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are read by number, nulls first, those with one number by
    role and text. ``gaps`` counts the numbers missing between the first and the
    last, ``illegal`` the neighbours that the pattern doesn't allow. A turn has
    one fault at most: it is ``blank`` (also a null text), a ``duplicate`` of an
    earlier one, or ``truncated``, without an end of sentence. ``audit`` names the edits, and
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Rows with
    a null ``conv_id`` are one conversation; an empty table gives no rows.

    A conversation is read by one task, since a hash over it can't be divided,
    but its texts are never all in memory.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(name: object, found: _Conversation) -> tuple:
        cost, edits = cheapest_edits(bytes(found.symbols))
        whole, between = sha256(), b""
        for _, role, text in found.repaired(edits):
            whole.update(between + role + b":" + text)
            between = b"\n"
        gaps = 0 if found.low is None else found.high - found.low + 1 - found.distinct
        return name, gaps, *found.count.values(), cost, edits, whole.hexdigest()

    kinds = T.StructType([turns.schema["conv_id"], *[T.StructField(n, T.LongType()) for n in names],
                          T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])
    return _streamed(turns, kinds, lambda name, found: [report(name, found)])


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, edit, role, text): the repaired conversations, their turns numbered anew from 0."""
    kinds = T.StructType([turns.schema["conv_id"], T.StructField("turn", T.LongType()),
                          *[T.StructField(n, T.StringType()) for n in ("edit", "role", "text")]])

    def rows(name: object, found: _Conversation) -> Iterator[tuple]:
        _, edits = cheapest_edits(bytes(found.symbols))
        for i, (edit, role, text) in enumerate(found.repaired(edits)):
            yield name, i, edit, role.decode(), text.decode()

    return _streamed(turns, kinds, rows)


def _streamed(turns: DataFrame, kinds: T.StructType, rows_of) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for name, found in _conversations(batches):
            for row in rows_of(name, found):
                rows.append(row)
                size += 100 + len(row[-1]) + len(row[-2])
                if size > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return _sorted(turns).mapInArrow(run, kinds)
