"""Packing of documents into sequences of equal length: concatenate and cut.

All token ids stand in one line, cut every ``length`` ids. A first pass
encodes the texts, stores the ids and adds them up within each partition; the
running sum over the partition totals (one number for each partition) then
places every document. A second pass cuts the documents at the window
boundaries. Only the very last sequence needs padding.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import ranges, slices, texts_of
from paddock.llm.tokens import encoder
from paddock.workspace import checkpoint_root

END = 1


def encode(docs: DataFrame, tokenizer: str, end: int = END) -> DataFrame:
    """(part, before, doc_id, ids): the ids of each document, ``end`` after them.

    ``ids`` are little-endian unsigned 32-bit numbers, ``before`` counts the
    ids of the partition ``part`` that come before them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in slices(whole, "text", 4 << 20):
                ids = [np.r_[i, end].astype("<u4")
                       for i in encoder(tokenizer).encode(texts_of(batch.column("text")))]
                ends = before + np.cumsum([len(i) for i in ids])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ids), pa.int32()),
                     pa.array(np.r_[before, ends[:-1]].astype(np.int64)), batch.column("doc_id"),
                     pa.array([i.tobytes() for i in ids], pa.binary())],
                    ["part", "before", "doc_id", "ids"])
                before = int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "part int, before long, doc_id long, ids binary")


def pack(docs: DataFrame, length: int = 2048, tokenizer: str | None = None,
         end: int = END) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): a row for each piece.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text is the id ``end`` alone. ``start`` counts the document's ids
    before the piece, ``offset`` those before it in its sequence. Every row is
    packed, repeated ones as often as they occur. ``tokenizer`` is the file of
    a tokenizer, by default the lower-casing word BPE in $TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    encode(docs, tokenizer, end).write.parquet(stored)
    encoded = spark.read.parquet(stored)
    totals = (encoded.groupBy("part").agg(F.max(F.col("before") + F.octet_length("ids") / 4)
                                          .cast("long").alias("n")).orderBy("part").collect())
    sums = np.cumsum([0, *(r["n"] for r in totals)])
    first = {r["part"]: int(n) for r, n in zip(totals, sums)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "ids", 8 << 20):
                base = np.array([first[p] for p in batch.column("part").to_pylist()])
                begin = base + batch.column("before").to_numpy()
                ids = batch.column("ids").to_pylist()
                size = np.array([len(i) // 4 for i in ids])
                pieces = (begin + size - 1) // length - begin // length + 1
                doc = np.repeat(np.arange(len(ids)), pieces)
                window = ranges(begin // length, pieces)
                low = np.maximum(window * length, begin[doc])
                high = np.minimum((window + 1) * length, (begin + size)[doc])
                start = low - begin[doc]
                cut = [ids[d][4 * a:4 * b] for d, a, b in
                       zip(doc.tolist(), start.tolist(), (high - begin[doc]).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), pa.array(start),
                     pa.array(high - low), pa.array(cut, pa.binary()), pa.array(size[doc]),
                     pa.array(window), pa.array(low % length)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return encoded.mapInArrow(run, "doc_id long, start long, length long, ids binary, "
                                   "doc_tokens long, sequence_id long, offset long")
