"""Exact top-k inner products with a bit-sliced index.

A block of vectors is stored by bits: one bitmap for each bit of each
attribute. A query adds the bitmaps of its attributes with carry-save adders,
which gives every row's score in slices, but for the lowest attribute bits.
Going down from the most significant slice finds the score the k-th row
reaches; the rows that the left-out bits could lift above it are few, and are
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one index block, and queries that are answered on it in one go.
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
#: Low attribute bits that the slices leave out.
DROPPED = 3


def _slices(values: np.ndarray) -> np.ndarray:
    """Bitmaps of the rows' values: (attribute, bit, row / 64)."""
    bits = max(1, int(values.max()).bit_length())
    spread = (values.T[:, None, :] >> np.arange(bits)[:, None]) & 1
    packed = np.packbits(spread.astype(np.uint8), axis=2, bitorder="little")
    pad = -packed.shape[2] % 8
    return np.pad(packed, ((0, 0), (0, 0), (0, pad))).view(np.uint64)


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _add(stacks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum of bitmaps; ``stacks[w]`` holds those of weight 2 ** w. One bitmap a bit comes out."""
    total, w = [], 0
    while w < len(stacks):
        stack = np.concatenate(stacks[w]) if stacks[w] else np.empty((0, 0), np.uint64)
        carries = []
        while len(stack) > 1:
            if len(stack) == 2:
                carries.append((stack[0] & stack[1])[None])
                stack = (stack[0] ^ stack[1])[None]
                break
            third = len(stack) // 3
            a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            stack = np.concatenate([half ^ c, stack[3 * third:]])
        if carries:
            if w + 1 == len(stacks):
                stacks.append([])
            stacks[w + 1] += carries
        total.append(stack[0] if len(stack) else None)
        w += 1
    return total


class Index:
    """Bit slices of a block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        self.up = _slices((vectors - self.low) >> DROPPED)
        self.down = _slices((self.high - vectors) >> DROPPED)
        rows = np.ones(len(ids), np.uint8)
        self.all = _slices(rows[:, None])[0, 0]

    def _scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the rows' weighted sums; a negative weight counts the complement."""
        size, stacks = np.abs(query), [[] for _ in range(64)]
        for b in range(int(size.max()).bit_length()):
            on = (size >> b) & 1 == 1
            for table, side in ((self.up, on & (query > 0)), (self.down, on & (query < 0))):
                if side.any():
                    picked = table[side]
                    for j in range(table.shape[1]):
                        stacks[b + j].append(picked[:, j])
        while stacks and not stacks[-1]:
            stacks.pop()
        none = np.zeros_like(self.all)
        return [none if s is None else s for s in _add(stacks)]

    def top(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those of id ``own``, ties to the smaller id."""
        slices = self._scores(query)
        mine = self.ids == own
        others = _slices((~mine).astype(np.uint8)[:, None])[0, 0] if mine.any() else self.all
        sure, tied, reached = np.zeros_like(others), others, 0
        for w in range(len(slices) - 1, -1, -1):
            ahead = tied & slices[w]
            if _count(sure | ahead) >= k:
                tied, reached = ahead, reached + (1 << w)
            else:
                sure, tied = sure | ahead, tied & ~slices[w]
        # What the dropped bits can add to a row, in units of the sliced sum.
        least = max(0, reached - int(np.abs(query).sum()))
        over, equal = np.zeros_like(others), others
        for w in range(max(len(slices), least.bit_length()) - 1, -1, -1):
            slice_ = slices[w] if w < len(slices) else np.zeros_like(self.all)
            if least >> w & 1:
                equal = equal & slice_
            else:
                over, equal = over | (equal & slice_), equal & ~slice_
        rows = np.flatnonzero(np.unpackbits((over | equal).view(np.uint8), bitorder="little"))
        score = self.vectors[rows] @ query
        best = np.lexsort((self.ids[rows], -score))[:k]
        return self.ids[rows[best]], score[best]


def quantised(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(flat * scale).astype(np.int64).reshape(len(vectors), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows of ``vectors`` for each query.

    A component x counts as floor(scale * x); the score is the integer inner
    product. Rows with a query's id are never its results; ties go to the smaller
    id. Of several queries with one id the least vector counts, while every row
    of ``vectors`` is a result of its own, even if its id is repeated.
    Vectors that are null or empty or hold a null, NaN or infinite component
    take no part, and vectors are only compared with those of their length.
    """
    def usable(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
        return (df.select(F.col(id_col).cast("long").alias("id"), x.alias("vector"))
                .where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad)))

    data, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = -(-data.count() // BLOCK_ROWS) or 1
    asks = -(-asked.count() // QUERY_ROWS) or 1
    at = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["length", "block", "ask"]
    data = data.withColumns({"length": F.size("vector"), "block": at(blocks)}).withColumn("ask", every(asks))
    asked = asked.withColumns({"length": F.size("vector"), "ask": at(asks)}).withColumn("block", every(blocks))

    def run(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(wanted):
            index = Index(rows.column("id").to_numpy(), quantised(rows.column("vector"), scale))
            for own, query in zip(wanted.column("id").to_pylist(), quantised(wanted.column("vector"), scale)):
                ids, score = index.top(own, query, k)
                found.append((np.full(len(ids), own), ids, score))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = data.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
