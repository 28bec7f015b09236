"""Sharding by a k-d tree over document metadata, into shards of nearly equal bytes.

Each node of the tree is split along its widest dimension at the weighted
quantile that gives both sides their share of the bytes, until every leaf is
one shard. The quantiles of all nodes of a level are found together: Spark
adds up the bytes in a few hundred ranges for each node, and the range that
holds the quantile is divided again. Only those sums reach the driver.
"""

from __future__ import annotations

import bisect
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.shared import cut_lineage

RANGES = 256
#: How far a cut may be from the exact quantile, as a part of a shard's bytes.
TOLERANCE = 0.002
#: How far it may be to keep a group of equal texts whole.
GROUP_TOLERANCE = 0.04
#: Rows numbered together within a shard, about.
SLOT_ROWS = 20_000
#: Low bits of a coordinate that come from the text's hash and keep equal texts together.
_HASH_BITS = 33


@dataclass
class Node:
    """A box of the tree that becomes ``leaves`` shards, the first being ``shard``."""

    shard: int
    leaves: int
    axis: str = ""
    #: Rows with (coordinate, place) below ``cut`` go left.
    cut: tuple[int, int] = (0, 0)
    below: float = 0
    bounds: tuple[int, int] = (0, 0)
    fixed: int | None = None
    children: list["Node"] = field(default_factory=list)


def metadata(text: Column) -> dict[str, Column]:
    """The dimensions: characters, extra bytes of multi-byte characters, and lines."""
    text = F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    return {"chars": F.length(text), "extra": size - F.length(text),
            "lines": size - F.octet_length(F.translate(text, "\n", ""))}


def _beside(rows: DataFrame, nodes: list[Node], kinds: str, values) -> DataFrame:
    """``rows`` of the given nodes with what ``values`` says of their node.

    There are at most as many nodes as shards, so their table is broadcast.
    """
    table = rows.sparkSession.createDataFrame(
        [(n.shard, n.axis, *values(n)) for n in nodes], f"node int, axis string, {kinds}")
    return rows.join(F.broadcast(table), "node")


def _along(axes: list[str]) -> Column:
    """A row's coordinate on the axis of its node."""
    return F.coalesce(*[F.when(F.col("axis") == a, F.col(a)) for a in axes])


def _narrow(rows: DataFrame, searched: list[Node], axes: list[str], shard_bytes: float) -> list[Node]:
    """Divide the range of each searched node once; returns those not settled yet."""
    step = {n.shard: max(1, -(-(n.bounds[1] - n.bounds[0] + 1) // RANGES)) for n in searched}
    held = _beside(rows, searched, "fixed long, low long, high long, width long",
                   lambda n: (n.fixed, *n.bounds, step[n.shard])).withColumn("along", _along(axes))
    at = F.when(F.col("fixed").isNull(), F.col("along")).when(F.col("along") == F.col("fixed"),
                                                             F.col("place"))
    sums = (held.withColumn("at", at).where("at BETWEEN low AND high")
            .groupBy("node", F.expr("(at - low) DIV width").alias("range"))
            .agg(F.sum("size").alias("size")).collect())
    left = []
    for node in searched:
        own = sorted((r["range"], r["size"]) for r in sums if r["node"] == node.shard)
        ends = np.cumsum([s for _, s in own]).tolist()
        at = min(bisect.bisect_left(ends, node.below), len(own) - 1)
        begin = node.bounds[0] + own[at][0] * step[node.shard]
        before, after = (ends[at - 1] if at else 0), ends[at]
        end = begin + step[node.shard]
        near_end = after - node.below < node.below - before
        off = min(node.below - before, after - node.below) / shard_bytes
        if off <= TOLERANCE or (off <= GROUP_TOLERANCE and node.fixed is None and end - begin == 1):
            edge = end if near_end else begin
            node.cut = (edge, -1 << 63) if node.fixed is None else (node.fixed, edge)
        elif end - begin > 1:
            node.bounds, node.below = (begin, end - 1), node.below - before
            left.append(node)
        elif node.fixed is None:
            # One group of equal texts is too heavy for either side: its rows' places divide it.
            node.fixed, node.below, node.bounds = begin, node.below - before, (0, 0)
            left.append(node)
        else:
            node.cut = (node.fixed, end if near_end else begin)
    return left


def _split(rows: DataFrame, nodes: list[Node], axes: list[str], widths: dict[str, float],
           shard_bytes: float) -> None:
    """Give each node its axis, cut and children."""
    ends = rows.groupBy("node").agg(
        F.sum("size").alias("size"),
        *[f(a).alias(f"{f.__name__}_{a}") for a in axes for f in (F.min, F.max)]).collect()
    boxes = {r["node"]: r for r in ends}
    searched = []
    for node in nodes:
        half = node.leaves // 2
        node.children = [Node(node.shard, half), Node(node.shard + half, node.leaves - half)]
        if node.shard in boxes:
            box = boxes[node.shard]
            spread = lambda a: ((box[f"max_{a}"] >> _HASH_BITS) - (box[f"min_{a}"] >> _HASH_BITS)) / widths[a]
            node.axis = max(axes, key=spread)
            node.bounds = (box[f"min_{node.axis}"], box[f"max_{node.axis}"])
            node.below = box["size"] * half / node.leaves
            searched.append(node)
    while searched:
        fresh = [n for n in searched if n.fixed is not None and n.bounds == (0, 0)]
        if fresh:
            held = (_beside(rows, fresh, "fixed long", lambda n: (n.fixed,))
                    .where(_along(axes) == F.col("fixed")).groupBy("node").agg(F.min("place").alias("a"), F.max("place").alias("b")).collect())
            for r in held:
                next(n for n in fresh if n.shard == r["node"]).bounds = (r["a"], r["b"])
        searched = _narrow(rows, searched, axes, shard_bytes)


def _move(rows: DataFrame, nodes: list[Node], axes: list[str]) -> DataFrame:
    """``rows`` with ``node`` the child they go to; other nodes' rows stay where they are."""
    names = rows.columns
    cuts = rows.sparkSession.createDataFrame(
        [(n.shard, n.axis, *n.cut, n.children[1].shard) for n in nodes if n.axis],
        "node int, axis string, edge long, own long, right int")
    held = rows.join(F.broadcast(cuts), "node", "left").withColumn("along", _along(axes))
    goes_right = F.expr("along > edge OR (along = edge AND place >= own)")
    return held.withColumn("node", F.when(goes_right, F.col("right")).otherwise(F.col("node"))).select(names)


def shard_by_bytes(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row of ``docs``.

    Give the number of shards, or the bytes a shard should hold. The size of a
    document is its UTF-8 bytes (none for a null text) plus 8. Equal texts
    share a shard unless that would put a cut more than 4% of a shard's bytes
    out of place; then the group is divided by id. ``slot`` counts the rows of a
    shard from 0 without gaps. Rows with a null id come first in their group;
    other columns are ignored.
    """
    text = F.col(text_col)
    print_ = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - _HASH_BITS)
    dims = metadata(text)
    # Rows without an id take any place; it is stored, so it stays the same.
    place = F.coalesce(F.col(id_col).cast("long"), F.monotonically_increasing_id() - (1 << 62))
    rows = cut_lineage(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), place.alias("place"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        *[F.shiftleft(c.cast("long"), _HASH_BITS).bitwiseOR(print_).alias(a) for a, c in dims.items()]))
    total = rows.agg(F.sum("size").alias("size"), F.count("*").alias("n"),
                     *[F.max(a).alias(a) for a in dims]).first()
    size = total["size"] or 0
    shards = shards or max(1, math.ceil(size / target_bytes))
    widths = {a: max(1, (total[a] or 0) >> _HASH_BITS) for a in dims}
    rows, level = rows.withColumn("node", F.lit(0)), [Node(0, shards)]
    while level := [n for n in level if n.leaves > 1]:
        if not size:
            break
        _split(rows, level, list(dims), widths, size / shards)
        rows = cut_lineage(_move(rows, level, list(dims)))
        level = [c for n in level for c in n.children]
    return _slots(rows.withColumnRenamed("node", "shard"), total["n"] / shards)


def _slots(rows: DataFrame, shard_rows: float) -> DataFrame:
    """Number the rows of each shard: within small groups, after the groups before."""
    groups = max(8, math.ceil(shard_rows / SLOT_ROWS))
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(groups)))
    sizes = rows.groupBy("shard", "group").count()
    ahead = Window.partitionBy("shard").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "group", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32")
    return (rows.withColumn("row", F.row_number().over(order)).join(first, ["shard", "group"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("row") - 1).cast("long").alias("slot")))
