"""Removal of passages that an earlier document has too, exact to the byte.

Every string of ``length`` bytes holds an anchor: of the hashed 16-byte strings
in it, the one with the least hash. Where texts that are read together have a
stretch in common, only the first of them passes it on, so that a passage which
many documents share is thinned out at once. Equal strings have equal anchors, so a
first exchange of anchors finds the stretches of text that may repeat in
another document, and a second one brings those stretches together by anchor.
There a suffix array and its Burrows-Wheeler transform tell which of them share
``length`` bytes (see ``bwt``), and all but the earliest document's are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.blobs import blocks, cuts, small, wide
from paddock.llm.bwt import groups
from paddock.llm.shared import parts_for, ranges, slices, texts_of

ANCHOR = 16
#: Starts of a stretch, whose number is stored in two bytes; longer ones are divided.
LONGEST = 65_535
#: Text of one part: the unit in which documents meet what was found about them.
PART_BYTES = 4 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)]


def _part(ids: np.ndarray, parts: int) -> np.ndarray:
    return (ids ^ (ids >> 12) ^ (ids >> 25)) % parts


def _part_column(ids: Column, parts: int) -> Column:
    mixed = ids.bitwiseXOR(F.shiftright(ids, 12)).bitwiseXOR(F.shiftright(ids, 25))
    return F.coalesce(F.pmod(mixed, F.lit(parts)), F.lit(0)).cast("int")


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, and where each begins, with the end."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def anchors(text: np.ndarray, begins: np.ndarray, length: int):
    """(hash, document, start, run) of each stretch of strings with one anchor.

    A stretch is ``run`` starts long, at most ``LONGEST``; strings reach at most to the end of
    their document.
    """
    n = len(text)
    buffer = np.r_[text, np.zeros(length + 16, np.uint8)]
    eight = np.ndarray(n + length, "<u8", buffer, strides=(1,))
    least = (eight[:-8] * _ODD[0]) ^ (eight[8:] * _ODD[1])
    least ^= least >> np.uint64(29)
    least *= _ODD[2]
    least ^= least >> np.uint64(32)
    window, done = length - ANCHOR + 1, 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    starts = np.maximum(np.diff(begins) - length + 1, 0)
    at = ranges(begins[:-1], starts)
    least = least[at]
    new = np.r_[True, least[1:] != least[:-1]] if len(at) else np.empty(0, bool)
    new[(np.cumsum(starts) - starts)[starts > 0]] = True
    first = np.flatnonzero(new)
    pieces = -(-np.diff(np.r_[first, len(at)]) // LONGEST)
    first = np.repeat(first, pieces) + LONGEST * ranges(np.zeros(len(pieces), int), pieces)
    doc = np.searchsorted(begins, at[first], side="right") - 1
    return least[first], doc, at[first] - begins[doc], np.diff(np.r_[first, len(at)])


def copied(text: np.ndarray, begins: np.ndarray, ids: np.ndarray, key: np.ndarray, doc: np.ndarray,
           start: np.ndarray, run: np.ndarray, length: int) -> np.ndarray:
    """Which stretches equal one of a document with a smaller id, byte for byte."""
    own = ids[doc]
    order = np.lexsort((own, run, key))
    new = np.r_[True, (key[order][1:] != key[order][:-1]) | (run[order][1:] != run[order][:-1])] if len(key) else []
    first = np.empty(len(key), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))] if len(key) else []
    found = np.flatnonzero(own[first] < own)
    at, size = begins[doc] + start, run[found] + length - 1
    same = text[ranges(at[found], size)] == text[ranges(at[first[found]], size)]
    equal = np.zeros(len(key), bool)
    if len(found):
        equal[found] = np.logical_and.reduceat(same, np.cumsum(size) - size)
    return equal


def _marks(texts: list[bytes], rows: np.ndarray) -> np.ndarray:
    """A hash of the text of each of ``rows``."""
    used, which = np.unique(rows, return_inverse=True)
    return np.array([xxhash.xxh32_intdigest(texts[i]) for i in used.tolist()], np.uint32)[which]


def _found_anchors(docs: DataFrame, parts: int, length: int) -> DataFrame:
    """Anchored stretches by bucket of their anchor.

    Stretches already known to be repeats stand in a bucket below zero for the
    part of their document, with a hash of its text in place of the anchor's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                text, edges = _bytes(batch.column("text"))
                key, doc, start, size = anchors(text, edges, length)
                ids = batch.column("doc_id").to_numpy()
                known = copied(text, edges, ids, key, doc, start, size, length)
                bucket = ((key >> np.uint64(32)) % np.uint64(parts)).astype(int)
                bucket[known] = -1 - _part(ids[doc[known]], parts)
                key = key.astype(np.uint32)
                if known.any():
                    key[known] = _marks(texts_of(batch.column("text")), doc[known])
                order, bucket, begins = cuts(bucket)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), blocks(key[order], begins),
                     blocks(small(ids[doc])[order], begins),
                     blocks(start.astype(np.uint32)[order], begins),
                     blocks(size.astype(np.uint16)[order], begins)],
                    ["bucket", "hash", "doc", "start", "run"])

    return docs.mapInArrow(run, "bucket int, hash binary, doc binary, start binary, run binary")


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, starts and runs of all rows."""
    rows = [table.column(c).to_pylist() for c in ("doc", "start", "run")]
    join = lambda x, kind: np.concatenate([np.empty(0, kind), *x]).astype(kind)
    return (join([wide(d, len(s) // 4) for d, s in zip(rows[0], rows[1])], np.int64),
            join([np.frombuffer(s, np.uint32) for s in rows[1]], np.int64),
            join([np.frombuffer(r, np.uint16) for r in rows[2]], np.int64))


def _to_parts(bucket: int, doc: np.ndarray, start: np.ndarray, run: np.ndarray,
              parts: int) -> pa.Table:
    order, part, begins = cuts(_part(doc, parts))
    return pa.table({"part": pa.array(part, pa.int32()),
                     "bucket": pa.array(np.full(len(part), bucket), pa.int32()),
                     "doc": blocks(small(doc)[order], begins),
                     "start": blocks(start.astype(np.uint32)[order], begins),
                     "run": blocks(run.astype(np.uint16)[order], begins),
                     "mark": blocks(np.empty(0, np.uint32), np.zeros(len(begins), np.int64))})


_PARTED = "part int, bucket int, doc binary, start binary, run binary, mark binary"


def _shared_anchors(found: DataFrame, parts: int) -> DataFrame:
    """The stretches whose anchor another document has too, and the known repeats."""

    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:  # known repeats of one part pass through together
            marks = np.concatenate([np.frombuffer(h, np.uint32) for h in table.column("hash").to_pylist()])
            known = _to_parts(-1, *_columns(table), parts)
            return known.set_column(known.schema.get_field_index("mark"), "mark", blocks(marks, np.array([0, len(marks)])))
        key = np.concatenate([np.frombuffer(h, np.uint32) for h in table.column("hash").to_pylist()])
        doc, start, size = _columns(table)
        order = np.argsort(key, kind="stable")
        key, own = key[order], doc[order]
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        several = np.minimum.reduceat(own, begins) != np.maximum.reduceat(own, begins)
        kept = order[np.repeat(several, np.diff(np.r_[begins, len(key)]))]
        return _to_parts(bucket, doc[kept], start[kept], size[kept], parts)

    return found.groupBy("bucket").applyInArrow(run, _PARTED)


def _rows_of(ids: pa.ChunkedArray, wanted: np.ndarray) -> np.ndarray:
    """The first row with each wanted id."""
    known = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
    order = np.argsort(known, kind="stable")
    return order[np.searchsorted(known[order], wanted)]


def _in_order(docs: pa.Table, id_col: str, text_col: str) -> pa.Table:
    return docs.sort_by([(id_col, "ascending"), (text_col, "ascending")])


def _stretches(docs: DataFrame, part: str, shared: DataFrame, id_col: str, text_col: str,
               length: int) -> DataFrame:
    """The text of those stretches, by bucket of their anchor; known repeats pass by without one."""

    def run(texts: pa.Table, rows: pa.Table) -> pa.Table:
        texts = _in_order(texts.select([id_col, text_col]), id_col, text_col)
        text, begins = _bytes(texts.column(text_col))
        pack, found = zstandard.ZstdCompressor(level=1), []
        for part, bucket, doc, start, size, mark in zip(*(rows.column(c).to_pylist() for c in rows.column_names)):
            if bucket < 0:
                found.append((-1 - part, b"", doc, start, size, mark))
                continue
            ids = wide(doc, len(start) // 4)
            row = _rows_of(texts.column(id_col), ids)
            at = begins[row] + np.frombuffer(start, np.uint32)
            bytes_ = np.frombuffer(size, np.uint16).astype(np.int64) + length - 1
            # Another text may bear the same id: what lies outside this one is left out.
            bytes_ = np.where(at + bytes_ <= begins[row + 1], bytes_, 0)
            whole = bytes_ > 0
            found.append((bucket, pack.compress(text[ranges(at, bytes_)].tobytes()),
                          small(ids[whole]).tobytes(),
                          np.frombuffer(start, np.uint32)[whole].tobytes(),
                          np.frombuffer(size, np.uint16)[whole].tobytes(), b""))
        names = ["bucket", "text", "doc", "start", "run", "mark"]
        kinds = [pa.int32(), *[pa.binary()] * 5]
        columns = list(zip(*found)) or [[]] * 6
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.groupBy(part).cogroup(shared.groupBy("part")).applyInArrow(
        run, "bucket int, text binary, doc binary, start binary, run binary, mark binary")


def repeated_starts(text: bytes, doc: np.ndarray, start: np.ndarray, run: np.ndarray, length: int):
    """(document, start, run) of strings of ``length`` that an earlier document has too."""
    sizes = run + length - 1
    ends = np.cumsum(sizes)
    number: dict[bytes, int] = {}
    piece = np.array([number.setdefault(text[a:b], len(number))
                      for a, b in zip((ends - sizes).tolist(), ends.tolist())], np.int64)
    distinct = np.array([len(p) for p in number], np.int64)
    begins = np.cumsum(distinct) - distinct
    group = groups(np.frombuffer(b"".join(number), np.uint8), distinct, length)
    earliest = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(earliest, piece, doc)
    least = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
    has = group >= 0
    np.minimum.at(least, group[has], np.repeat(earliest, distinct)[has])
    gone = least[group[ranges(begins[piece], run)]] < np.repeat(doc, run)
    # Runs of removed starts, none across two stretches.
    edge = np.zeros(len(gone) + 1, bool)
    edge[np.r_[0, np.cumsum(run)]] = True
    on = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]]))
    off = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False]))
    owner = np.searchsorted(np.cumsum(run), on, side="right")
    return doc[owner], start[owner] + on - (np.cumsum(run) - run)[owner], off - on + 1


def _removed(stretches: DataFrame, parts: int, length: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        if bucket < 0:
            part = pa.array([-1 - bucket] * len(table), pa.int32())
            return table.drop_columns("text").add_column(0, "part", part)
        unpack = zstandard.ZstdDecompressor()
        text = b"".join(unpack.decompress(t) for t in table.column("text").to_pylist())
        doc, start, size = _columns(table)
        if len(doc):
            doc, start, size = repeated_starts(text, doc, start, size, length)
        return _to_parts(bucket, doc, start, size, parts)

    return stretches.groupBy("bucket").applyInArrow(run, _PARTED)


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                    text_col: str = "text", kept_col: str = "kept",
                    spans_col: str = "removed") -> DataFrame:
    """``docs`` with what is left of each text, and the spans that were removed.

    A byte goes if a string of ``length`` bytes that covers it also begins in a
    document with a smaller id; strings are judged on the texts as given.
    ``kept`` holds the bytes that are left, ``removed`` the maximal spans of
    the others (start and end in bytes). Null texts count as empty. Rows with
    a null id keep their whole text and take nothing from others; so do rows
    that give an id a second, different text. Columns with the names of the new
    ones are replaced, all others stay as they are.
    """
    docs = docs.drop(kept_col, spans_col)
    part = "_".join(["part", *docs.columns])  # no column has this name
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    parts = parts_for(docs, PART_BYTES, total)
    parts = 2 * parts + 1
    ids = F.col(id_col).cast("long")
    parted = docs.withColumn(part, _part_column(ids, parts))
    found = _found_anchors(docs.select(ids.alias("doc_id"), F.col(text_col).alias("text"))
                           .where("doc_id IS NOT NULL AND octet_length(text) > 0"), parts, length)
    stretches = _stretches(parted, part, _shared_anchors(found, parts), id_col, text_col, length)
    removed = _removed(stretches, parts, length)
    names = docs.columns

    def run(rows: pa.Table, gone: pa.Table) -> pa.Table:
        rows = _in_order(rows.select(names), id_col, text_col)
        text, begins = _bytes(rows.column(text_col))
        doc, start, size = _columns(gone)
        change = np.zeros(len(text) + 1, np.int32)
        if len(doc):
            row = _rows_of(rows.column(id_col), doc)
            marks = [np.frombuffer(m, np.uint32) if m else np.full(len(s) // 4, -1)
                     for m, s in zip(gone.column("mark").to_pylist(), gone.column("start").to_pylist())]
            mark = np.concatenate(marks).astype(np.int64)
            told = np.flatnonzero(mark >= 0)
            if len(told):  # found in a text that may be another one with the same id
                own = rows.column(text_col).cast(pa.binary()).to_pylist()
                other = told[_marks([t or b"" for t in own], row[told]) != mark[told]]
                row, start, size = (np.delete(x, other) for x in (row, start, size))
            at = begins[row] + start
            np.add.at(change, at, 1)
            np.add.at(change, at + size + length - 1, -1)
        out = np.cumsum(change)[:-1] > 0
        same = np.flatnonzero(pc.equal(rows.column(id_col)[1:], rows.column(id_col)[:-1])
                              .fill_null(False).to_numpy()) if len(rows) > 1 else []
        for i in same:  # a row given twice
            if rows.column(text_col)[int(i)] == rows.column(text_col)[int(i) + 1]:
                out[begins[i + 1]:begins[i + 2]] = out[begins[i]:begins[i + 1]]
        first = np.zeros(len(text) + 1, bool)
        first[begins] = True
        on = np.flatnonzero(out & (first[:-1] | ~np.r_[False, out[:-1]]))
        off = np.flatnonzero(out & (first[1:] | ~np.r_[out[1:], False])) + 1
        row = np.searchsorted(begins, on, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(on - begins[row]), pa.array(off - begins[row])],
                                           ["start", "end"])
        per_row = np.searchsorted(row, np.arange(len(rows) + 1))
        left = np.r_[0, np.cumsum(~out)][begins]
        return (rows.append_column(kept_col, blocks(text[~out], left))
                .append_column(spans_col, pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), spans)))

    span = T.StructType().add("start", "long").add("end", "long")
    kinds = T.StructType([*docs.schema.fields, T.StructField(kept_col, T.BinaryType()),
                          T.StructField(spans_col, T.ArrayType(span))])
    return parted.groupBy(part).cogroup(removed.groupBy("part")).applyInArrow(run, kinds)
