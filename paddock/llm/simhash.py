"""Near-duplicate documents by SimHash fingerprints, found with BK-trees.

Fingerprints that differ in at most ``distance`` bits agree wholly on two of
``distance + 2`` bit blocks. Every pair of blocks therefore deals the distinct
fingerprints into shards, and a BK-tree for each shard finds the links in it.
All trees together grow with the corpus, so they are not broadcast: a shard's
tree is built in the task that holds the fingerprints to look up in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.bktree import linked
from paddock.llm.components import components
from paddock.llm.shared import cut_lineage, slices, texts_of

#: Shards with more fingerprints are dealt into cells, one for each pair of their parts.
SHARD_ROWS = 20_000
#: Fingerprints whose trees are grown and searched together.
FOREST_ROWS = 200_000
#: Shingles hashed at once.
STEP = 200_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text over its word shingles, repeats included.

    Letters A-Z are lower-cased and words end at ASCII white space. Each
    shingle is hashed with XXH64 (seed 42); a bit is set if more than half of
    the hashes have it. A text with fewer words is one shingle; one without
    words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    width = min(shingle_words, len(words))
    starts = np.r_[0, spaces + 1][: len(words) - width + 1]
    ends = np.r_[spaces, len(line)][width - 1:]
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    counts = np.zeros((8, 256), np.int64)
    lanes = np.arange(8) * 256
    for at in range(0, len(starts), STEP):
        pairs = zip(starts[at:at + STEP].tolist(), ends[at:at + STEP].tolist())
        hashes = np.array([digest(line[a:b]) for a, b in pairs], dtype="<u8")
        bytewise = hashes.view(np.uint8).reshape(-1, 8) + lanes
        counts += np.bincount(bytewise.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ _BITS).ravel() * 2 > len(starts)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(doc_id, print): the 64 fingerprint bits of each document as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 16 << 20):
                prints = [fingerprint(t, shingle_words) for t in texts_of(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                    ["doc_id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, print long")


def _shards(prints: DataFrame, distance: int) -> DataFrame:
    """(shard, cell, print) for each pair of bit blocks."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    keys = [F.struct(F.lit(i).alias("table"),
                     F.col("print").bitwiseAND(F.lit(int(np.uint64(m).view(np.int64)))).alias("bits"))
            for i, m in enumerate(masks)]
    dealt = prints.select("print", F.explode(F.array(*keys)).alias("shard"))
    dealt = dealt.select("print", "shard.table", "shard.bits")
    large = (dealt.groupBy("table", "bits").count().where(F.col("count") > SHARD_ROWS)
             .select("table", "bits", F.ceil(F.col("count") / SHARD_ROWS).cast("int").alias("n")))
    own = F.pmod(F.xxhash64("print"), F.col("n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("n", F.lit(1)) - 1))
    return (dealt.join(large, ["table", "bits"], "left")
            .select("table", "bits", "print", F.coalesce(own, F.lit(0)).alias("own"),
                    other.alias("other"))
            .select("table", "bits", F.least("own", "other").alias("low"),
                    F.greatest("own", "other").alias("high"), "print"))


def links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(a, b): links that join exactly the fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints. Within a shard the linked ones are
    hung on one of them instead of being returned pair by pair.
    """
    shard = ["table", "bits", "low", "high"]

    def search(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        keys = [rows.column(c).to_numpy() for c in shard]
        new = np.zeros(rows.num_rows, bool)
        new[0] = True
        for k in keys:
            new[1:] |= k[1:] != k[:-1]
        tree = np.cumsum(new) - 1
        several = np.bincount(tree)[tree] > 1
        own = rows.column("print").to_numpy()[several]
        tree = np.unique(tree[several], return_inverse=True)[1]
        first = linked(own.view(np.uint64), tree, distance)
        moved = first != np.arange(len(own))
        return pa.RecordBatch.from_arrays([pa.array(own[moved]), pa.array(own[first[moved]])],
                                          ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if count >= FOREST_ROWS:
                last = [held[-1].column(c)[-1].as_py() for c in shard]
                same = np.ones(batch.num_rows, bool)
                for c, v in zip(shard, last):
                    same &= batch.column(c).to_numpy() == v
                n = int(same.sum())
                if n < batch.num_rows:
                    yield search([*held, batch.slice(0, n)])
                    held, count, batch = [], 0, batch.slice(n)
            held.append(batch)
            count += batch.num_rows
        if held:
            yield search(held)

    dealt = _shards(prints, distance).repartition(*shard).sortWithinPartitions(*shard)
    return dealt.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, print, component_id) for every document.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the least id that links lead to, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like any other. Rows with a null id are left out; an id that occurs
    twice is returned twice. Other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words)
                         .where("doc_id IS NOT NULL"))
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("node")))
    ends = links(nodes.select("print"), distance)
    by_print = lambda end: nodes.select(F.col("print").alias(end), F.col("node").alias(f"{end}_node"))
    edges = (ends.join(by_print("a"), "a").join(by_print("b"), "b")
             .select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    found = components(edges)
    groups = (nodes.join(found, "node", "left")
              .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(cut_lineage(groups), "print").select("doc_id", "print", "component_id")
