"""Merkle proofs against trees built in one go."""

from hashlib import sha256

from paddock.llm.merkle import folded, prove, siblings
from pyspark.sql import functions as F


def hashed(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([hashed(*found[-1][i:i + 16]) for i in range(0, len(found[-1]), 16)])
    return found


def neighbours(tree, i):
    for level in tree[:-1]:
        run = level[i - i % 16:i - i % 16 + 16]
        yield from run[:i % 16] + run[i % 16 + 1:]
        i //= 16


def leaf(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def test_proofs_equal_those_of_whole_trees(spark):
    sizes = {None: 1, "": 16, "a": 17, "b": 5000, "é": 300}
    rows = [(i * 3 + n, s, None if i == 5 else f"text {i}") for n, (s, size) in enumerate(sizes.items())
            for i in range(size)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, source string, text string")
    trees = {s: levels([leaf(i, t) for i, source, t in rows if source == s]) for s in sizes}
    top = levels([tree[-1][0] for tree in trees.values()])
    found = prove(docs, ["doc_id", "text"], kept=["source", "text"]).select(
        "doc_id", "source", "leaf", "subroot", "root", siblings(F.col("proof")).alias("all"),
        folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == len(rows)
    place = {(s, i * 3 + n): (n, i) for n, (s, size) in enumerate(sizes.items()) for i in range(size)}
    for r in found:
        n, i = place[r.source, r.doc_id]
        tree = trees[r.source]
        assert (r.leaf, r.subroot, r.root, r.folded) == (tree[0][i], tree[-1][0], top[-1][0], top[-1][0])
        assert r.all == "".join([*neighbours(tree, i), *neighbours(top, n)])


def test_odd_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (2, None, "")]
    docs = spark.createDataFrame([(*r, "t", 0) for r in rows], "doc_id long, source string, text string, tree string, at int")
    found = prove(docs, ["text"]).select("doc_id", "root", folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()
    assert len(found) == 4 and all(r.root == r.folded for r in found) and len({r.root for r in found}) == 1
    changed = prove(docs, ["text"]).select(folded(F.sha2(F.lit("other"), 256), F.col("proof")).alias("folded")).collect()
    assert not {r.folded for r in changed} & {r.root for r in found}
    assert prove(docs.limit(0), ["text"]).count() == 0
    alone = prove(docs.limit(1), ["text"]).first()
    assert alone.leaf == alone.root and alone.proof == []
