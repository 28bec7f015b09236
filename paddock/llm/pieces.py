"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined to one text with a suffix array, in
which every piece of the vocabulary is looked up by binary search: the range
it finds lists all places of the piece. Each place is an edge from its start to
its end. Sorted by position, the edges are relaxed from left to right: an edge
extends the one piece known to end at its start if byte-pair merging would
leave the two side by side. That path is the encoding that merging gives.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from paddock.llm.bwt import FIRST, suffix_array
from paddock.llm.shared import ranges, slices, texts_of

SPACE = "▁"
#: Words whose ids a Python worker remembers from one batch to the next; beyond it the rarest are forgotten.
REMEMBERED = 200_000
#: Bytes of text that are encoded or decoded at a time.
AT_ONCE = 1 << 20
#: Characters of distinct words that are matched together.
MATCHED = 150_000
_WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
#: Latin letters. Where no piece joins one to another character, words end there too.
_LATIN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_RUN = f"{SPACE}*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+"


def _never() -> float:
    return float("inf")


@lru_cache(maxsize=1)
def spelling(path: str) -> list[bytes]:
    """What each id of a model stands for; special ids stand for nothing."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            found.append(bytes([int(piece[3:-1], 16)]))
        else:
            found.append(b"" if model.is_control(i) or model.is_unknown(i) else piece.encode())
    return found


def spelled_out(ids: np.ndarray, spelling: list[bytes]) -> str:
    """The text of some ids."""
    raw = b"".join(map(spelling.__getitem__, ids.tolist()))
    return raw.decode("utf-8", "replace").replace(SPACE, " ")[1:]


class Vocabulary:
    """Pieces of a BPE model with byte fallback, and how they merge."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        # Merging takes the pair of the best score; its order is a piece's rank.
        self.rank = {self.names[i]: -model.get_score(i) for i in range(size) if i not in special}
        self.number = {p: i for i, p in enumerate(self.names) if i not in special}
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.rank, key=len):
            if len(piece) > 1:
                self.merge(piece, self.parts)
        whole = [p for p in self.rank if (len(p) == 1 or p in self.parts) and p.count(SPACE) < 2]
        mixed = re.compile(f"[{_LATIN}][^{SPACE}{_LATIN}]|[^{SPACE}{_LATIN}][{_LATIN}]")
        self.word = re.compile(_WORD if any(map(mixed.search, self.rank)) else _RUN)
        keys = [p.encode() for p in whole]
        self.lookup, self.lengths = Lookup(keys), np.array([len(k) for k in keys])
        self.ids = np.array([self.number[p] for p in whole])
        self.known_pairs, self.allowed = np.empty(0, np.int64), np.empty(0, bool)
        self.edges: tuple[dict, dict] = {}, {}

    def merge(self, word: str, parts: dict | None = None) -> list[str]:
        """Plain byte-pair merging: the best pair first, the leftmost of equals."""
        row, n = list(word), len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pairs = [(self.rank[p], i, p) for i, p in enumerate(map("".join, zip(row, row[1:]))) if p in self.rank]
        heapify(pairs)
        while pairs:
            _, i, joined = heappop(pairs)
            j = after[i]
            if j == n or not row[i] or row[i] + row[j] != joined:
                continue  # one of the two has been merged since
            if parts is not None and joined == word:
                parts[word] = (row[i], row[j])
            row[i], row[j], after[i] = joined, "", after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := row[left] + row[right]) in self.rank:
                    heappush(pairs, (self.rank[pair], left, pair))
        return [s for s in row if s]

    def _edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """Symbols at one end of a piece while it is merged: (symbol, made at, used up at)."""
        if piece in self.edges[side]:
            return self.edges[side][piece]
        found, until = self.edges[side].setdefault(piece, []), float("inf")
        while True:
            made = self.rank[piece] if len(piece) > 1 else -float("inf")
            found.append((piece, made, until))
            if len(piece) == 1:
                return found
            piece, until = self.parts[piece][side], made

    def _apart(self, left: str, right: str) -> bool:
        """Whether merging never joins anything across the border of two pieces."""
        for a, made_a, until_a in self._edge(left, 1):
            for b, made_b, until_b in self._edge(right, 0):
                at = max(self.rank.get(a + b, _never()), made_a, made_b)
                if at < until_a and at <= until_b and at != float("inf"):
                    return False
        return True

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_apart`` for many pairs of ids, each distinct pair worked out once."""
        pairs = left * len(self.names) + right
        distinct, which = np.unique(pairs, return_inverse=True)
        at = np.searchsorted(self.known_pairs, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known_pairs)
        new[inside] = self.known_pairs[at[inside]] != distinct[inside]
        if new.any():
            fresh = distinct[new]
            verdicts = [self._apart(self.names[p // len(self.names)], self.names[p % len(self.names)])
                        for p in fresh.tolist()]
            self.known_pairs = np.insert(self.known_pairs, at[new], fresh)
            self.allowed = np.insert(self.allowed, at[new], verdicts)
            at = np.searchsorted(self.known_pairs, distinct)
        return self.allowed[at][which]


class Lookup:
    """Finds every place of some pieces in a text, by binary search in its suffix array."""

    def __init__(self, pieces: list[bytes]):
        self.count = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        self.longest = int(lengths.max())
        #: For each seven bytes of the pieces: which ones are that long, and their least and greatest key.
        self.steps = []
        for depth in range(0, self.longest, FIRST):
            own = np.flatnonzero(lengths > depth)
            padded = b"".join(pieces[p][depth:depth + FIRST].ljust(FIRST, b"\xff") for p in own.tolist())
            table = (np.frombuffer(padded, np.uint8).astype(np.uint64) + np.uint64(1)).reshape(-1, FIRST)
            table[np.arange(FIRST) >= (lengths[own] - depth)[:, None]] = 0
            shift = np.arange(FIRST - 1, -1, -1, dtype=np.uint64) * np.uint64(9)
            most = np.where(table == 0, np.uint64(511), table)
            self.steps.append((own, (table << shift).sum(axis=1, dtype=np.uint64),
                               (most << shift).sum(axis=1, dtype=np.uint64)))

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(piece, start) of every place of every piece in ``text`` (bytes plus 1, ends 0)."""
        order, _, _ = suffix_array(text)
        wide = np.r_[text, np.zeros(self.longest + 2 * FIRST, text.dtype)].astype(np.uint64)
        key = np.zeros(len(wide) - FIRST, np.uint64)
        for i in range(FIRST):
            key = (key << np.uint64(9)) | wide[i:i + len(key)]
        low, high = np.zeros(self.count, np.int64), np.full(self.count, len(text))
        for step, (own, least, most) in enumerate(self.steps):
            if step == 0:  # the whole array is one range
                keys = key[order]
                low[own] = np.searchsorted(keys, least)
                high[own] = np.searchsorted(keys, most, side="right")
                continue
            open_ = low[own] < high[own]
            own, least, most = own[open_], least[open_], most[open_]
            ends = []
            for bound, strict in ((least, False), (most, True)):
                a, b = low[own], high[own]
                while (left := a < b).any():
                    mid = (a + b) // 2
                    seen = key[order[np.minimum(mid, len(order) - 1)] + step * FIRST]
                    right = left & ((seen <= bound) if strict else (seen < bound))
                    a, b = np.where(right, mid + 1, a), np.where(left & ~right, mid, b)
                ends.append(a)
            low[own], high[own] = ends
        count = high - low
        return np.repeat(np.arange(self.count), count), order[ranges(low, count)]


class Encoder:
    """Encodes UTF-8 texts; each distinct word is matched once."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        self.code: dict[str, int] = {}
        self.ids, self.lengths, self.uses = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keep the words met most often, at most half of those that may be remembered."""
        often = np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2]
        kept = np.sort(often[self.uses[often] > 1])
        starts, words = np.cumsum(self.lengths) - self.lengths, list(self.code)
        self.ids = self.ids[ranges(starts[kept], self.lengths[kept])]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept]
        self.code = {words[k]: i for i, k in enumerate(kept.tolist())}

    def _fallback(self, symbols: list[str]) -> list[int]:
        number = self.vocabulary.number
        return [i for s in symbols
                for i in ([number[s]] if s in number else self.vocabulary.bytes[list(s.encode())].tolist())]

    def match(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words that hold no run of spaces, and how many each has."""
        v, raw = self.vocabulary, [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.frombuffer(b"\xff".join(raw) + b"\xff", np.uint8).astype(np.uint16) + 1
        text[begins + sizes] = 0
        piece, start = v.lookup.occurrences(text)
        length = v.lengths[piece]
        piece = v.ids[piece]
        # A character that is no piece is an edge of its own, for the byte fallback.
        first = np.flatnonzero((text > 0) & ~((text >= 0x81) & (text <= 0xC0)))
        width = np.diff(np.r_[first, len(text)])
        width = np.minimum(width, np.select([text[first] <= 0x80, text[first] <= 0xE0, text[first] <= 0xF0], [1, 2, 3], 4))
        single = np.zeros(len(text), np.int64)
        np.maximum.at(single, start, np.where(length == np.select(
            [text[start] <= 0x80, text[start] <= 0xE0, text[start] <= 0xF0], [1, 2, 3], 4), 1, 0))
        odd = single[first] == 0
        start, length = np.r_[start, first[odd]], np.r_[length, width[odd]]
        piece = np.r_[piece, np.full(int(odd.sum()), -1)]
        word = np.searchsorted(begins, start, side="right") - 1
        end = start + length - begins[word]
        by_end = np.argsort(end, kind="stable")
        start, length, piece, word, end = (x[by_end] for x in (start, length, piece, word, end))
        last = np.full(len(text) + 1, -2)
        came = np.zeros(len(text) + 1, np.int64)
        steps = np.flatnonzero(np.r_[True, end[1:] != end[:-1], True]) if len(end) else []
        for a, b in zip(steps[:-1], steps[1:]):
            at, own = start[a:b], piece[a:b]
            before = np.where(at == begins[word[a:b]], -1, last[at])
            good = before != -2
            asked = good & (before >= 0) & (own >= 0)
            if asked.any():
                good[asked] = v.apart(before[asked], own[asked])
            to = at[good] + length[a:b][good]
            last[to], came[to] = own[good], at[good]
        # Back from every word's end at once, a piece each time.
        at, left, path = begins + sizes, np.arange(len(words)), []
        while len(left):
            path.append((left, at, last[at]))
            at = came[at]
            on = at > begins[left]
            left, at = left[on], at[on]
        word, end, piece = (np.concatenate(c) for c in zip(*path))
        order = np.lexsort((end, word))
        word, end, piece = word[order], end[order], piece[order]
        width = np.where(piece >= 0, 1, end - came[end])
        ids = np.repeat(piece, width)
        byte = text[ranges(end - width, width)] - 1
        ids = np.where(ids >= 0, ids, v.bytes[np.minimum(byte, 255)])
        return ids, np.bincount(word, weights=width, minlength=len(words)).astype(np.int64)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        words = self.vocabulary.word.findall
        split = [words(SPACE + t.decode("utf-8", "replace").replace(" ", SPACE)) if t else []
                 for t in texts]
        if len(self.code) > REMEMBERED:
            self._forget()
        new = list(set().union(*split) - self.code.keys())
        if new:
            plain = [w for w in new if w.count(SPACE) < 2]
            runs = [w for w in new if w.count(SPACE) >= 2]
            ends = np.cumsum([len(w) for w in plain]) // MATCHED
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(plain)] if plain else []
            matched = [self.match(plain[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            rest = [self._fallback(self.vocabulary.merge(w)) for w in runs]
            self.code.update(zip(plain + runs, range(len(self.code), len(self.code) + len(new))))
            self.ids = np.concatenate([self.ids, *[i.astype(np.int32) for i, _ in matched],
                                       *[np.array(r, np.int32) for r in rest]])
            self.lengths = np.concatenate([self.lengths, *[n for _, n in matched],
                                           np.array([len(r) for r in rest], np.int64)])
            self.uses = np.r_[self.uses, np.zeros(len(new), np.int64)]
        starts = np.cumsum(self.lengths) - self.lengths
        codes = [np.fromiter(map(self.code.__getitem__, w), np.int64, len(w)) for w in split]
        if codes:
            self.uses += np.bincount(np.concatenate(codes), minlength=len(self.uses))
        return [self.ids[ranges(starts[c], self.lengths[c])] for c in codes]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, *kept: str, model: str | None = None) -> DataFrame:
    """(doc_id, ids) of every text; ids are little-endian unsigned 32-bit numbers.

    A null text has no ids, like an empty one. Columns named in ``kept`` are
    returned too.
    """
    path, kept = _model(model), ["doc_id", *kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", AT_ONCE):
                ids = encoder(path).encode(texts_of(batch.column("text")))
                ids = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, ids], [*kept, "ids"])

    fields = docs.select(*kept).schema.fields
    rows = docs.select(*dict.fromkeys([*kept, "text"]))
    return rows.mapInArrow(run, T.StructType([*fields, T.StructField("ids", T.BinaryType())]))


def decode(encoded: DataFrame, *kept: str, model: str | None = None) -> DataFrame:
    """(doc_id, ids, text): the texts that ``encode`` was given; null ids give an empty text.

    Columns named in ``kept`` are returned too. A character U+2581 comes back
    as the space that it stands for among the pieces.
    """
    path, kept = _model(model), ["doc_id", "ids", *kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "ids", AT_ONCE):
                texts = [spelled_out(np.frombuffer(i or b"", "<u4"), spelling(path))
                         for i in batch.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(kept).columns, pa.array(texts, pa.string())], [*kept, "text"])

    rows = encoded.select(*kept)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))
