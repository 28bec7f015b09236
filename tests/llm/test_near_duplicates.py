"""SimHash components against all pairs of fingerprints."""

import numpy as np
import xxhash

from paddock.llm.bktree import linked
from paddock.llm.components import components
from paddock.llm.simhash import fingerprint, near_duplicates


def slow_print(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_by_definition(prose):
    for text in ["", "  \t", "One", "two Words", "a b c", prose(1, 50), prose(2, 51).title() + "\n\x0b x"]:
        assert fingerprint(text.encode(), 3) == slow_print(text)


def test_trees_find_every_link():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 62, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([seeds ^ (np.uint64(1) << rng.integers(0, 60, 30).astype(np.uint64))
                                       for _ in range(20)]))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(prints))
    while True:
        least = np.where(near, label[None], len(prints)).min(axis=1)
        if (least == label).all():
            break
        label = least
    assert (linked(prints, np.zeros(len(prints), int), 3) == label).all()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_documents_with_odd_rows(spark, prose):
    long = prose(1, 3000)
    rows = [(5, long), (3, long + " end"), (8, prose(2, 200)), (9, None), (4, ""), (4, ""), (None, long)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, print int")
    found = sorted((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (4, 4), (5, 3), (8, 8), (9, 4)]
    assert near_duplicates(docs.limit(0)).count() == 0
