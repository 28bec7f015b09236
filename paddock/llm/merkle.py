"""Merkle manifest of a dataset: one root hash, and proofs for single documents.

The documents of a source are the leaves of a tree, in order of their ids;
sixteen nodes in a row make one node above them, and the roots of all sources
are the leaves of a last tree. Only every third level is stored. A proof needs
the levels between too: each subtree of 4096 stored nodes is worked out again
where its nodes are, gives its part of the proofs, and is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.shared import cut_lineage

#: Nodes that one node above them covers.
WIDTH = 16
#: Levels from one stored level to the next.
STRIDE = 3
SPAN = WIDTH ** STRIDE
#: Stands in a step of a proof for the hash that is to be proved.
SLOT = "."


def hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(columns: Sequence[Column]) -> Column:
    """Hash of a row: each value with its length before it, ``-`` for null."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _levels(nodes: list[str], size: int) -> list[list[str]]:
    """``nodes`` of a tree that has ``size`` of them on this level, and the levels above, up to the next stored one."""
    levels = [nodes]
    while size > 1 and len(levels) <= STRIDE:
        below = levels[-1]
        levels.append([hashed("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
        size = -(-size // WIDTH)
    return levels


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``at``, their place in their ``tree``, and the tree's ``size``.

    Rows are dealt to partitions by range, so that a tree may span many of
    them; a place is the rank within the partition after the tree's rows in
    earlier partitions.
    """
    ranged = cut_lineage(nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select("tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    rank = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order))
    placed = ranged.withColumn("rank", rank).join(counts, ["tree", "part"])
    return cut_lineage(placed.withColumn("at", F.col("first") + F.col("rank") - 1).drop("part", "rank", "first"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Stored levels of all trees, from the given nodes to the roots."""

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("at")
        size = group["size"][0].as_py()
        top = _levels(group["hash"].to_pylist(), size)[-1]
        return pa.table({"tree": group["tree"][:1], "at": pa.array([group["at"][0].as_py() // SPAN], pa.int64()),
                         "size": pa.array([-(-size // SPAN)], pa.int64()), "hash": top})

    stored = [nodes]
    while len(stored) == 1 or (stored[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = stored[-1].select("tree", "at", "size", "hash")
        above = below.groupBy("tree", F.floor(F.col("at") / SPAN)).applyInArrow(
            run, "tree string, at long, size long, hash string")
        stored.append(cut_lineage(above))
    return stored


def _paths(stored: list[DataFrame], above: DataFrame, kept: Sequence[str]) -> DataFrame:
    """``kept`` and ``proof`` of every node of the lowest level, from the top down.

    ``above`` has the ``proof`` of each ``tree``'s own root.
    """

    def prove(columns: Sequence[str]):
        def run(group: pa.Table, above: pa.Table) -> pa.Table:
            group = group.sort_by("at")
            levels = _levels(group["hash"].to_pylist(), group["size"][0].as_py())
            proofs = above["proof"].to_pylist()
            for level in reversed(levels[:-1]):
                proofs = [["".join(level[i - i % WIDTH:i]) + SLOT + "".join(level[i + 1:i - i % WIDTH + WIDTH]),
                           *proofs[i // WIDTH]] for i in range(len(level))]
            steps = pa.array([s for proof in proofs for s in proof], pa.string())
            ends = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
            return group.select(columns).append_column("proof", pa.ListArray.from_arrays(ends, steps))
        return run

    above = above.withColumn("at", F.lit(0).cast("long"))
    for depth in range(len(stored) - 2, -1, -1):
        level = stored[depth]
        columns = ["tree", "at"] if depth else list(kept)
        kinds = T.StructType([*level.select(columns).schema.fields,
                              T.StructField("proof", T.ArrayType(T.StringType()))])
        above = (level.groupBy("tree", F.floor(F.col("at") / SPAN)).cogroup(above.groupBy("tree", "at"))
                 .applyInArrow(prove(columns), kinds))
    return above


def prove(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", source_col: str = "source",
          kept: Sequence[str] = ()) -> DataFrame:
    """(id, kept columns, leaf, subroot, root, proof) of every row.

    A leaf is the hash of a row's ``columns``. The leaves of a source stand in
    order of their ids, nulls first, those of equal ids by their hashes; rows
    without a source are a source of their own, the first. ``proof`` has a step
    for each level: the hashes of the row's neighbours there, with a dot for its
    own; see ``folded``. An empty table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("-"))
    rows = docs.select(F.col(id_col).alias("id"), tree.alias("tree"),
                       leaf_hash([F.col(c) for c in columns]).alias("hash"),
                       F.struct(*kept).alias("kept") if kept else F.lit(True).alias("kept"))
    stored = _climb(_placed(cut_lineage(rows), ["id", "hash"]))
    subroots = stored[-1].select("tree", F.col("hash").alias("subroot"))
    sources = _climb(_placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"),
                                             F.col("subroot").alias("hash")), ["source"]))
    root = sources[-1].select("hash").first()
    whole = docs.sparkSession.createDataFrame([("", [])], "tree string, proof array<string>")
    above = _paths(sources, whole, ["source"]).withColumnRenamed("source", "tree")
    found = _paths(stored, above, ["id", "tree", "hash", "kept"])
    return found.join(subroots, "tree").select(
        F.col("id").alias(id_col), *[F.col(f"kept.{c}").alias(c) for c in kept], F.col("hash").alias("leaf"),
        "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.replace(step, F.lit(SLOT), own), 256))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one text, from the leaf's level to the root's."""
    return F.replace(F.array_join(proof, ""), F.lit(SLOT), F.lit(""))
