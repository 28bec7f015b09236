"""Burkhard-Keller trees over 64-bit fingerprints, many trees at a time.

The children of a node are keyed by their integer Hamming distance to it. All
trees of a forest grow and are searched level by level with numpy, so a tree
of two fingerprints costs no Python call of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paddock.llm.shared import ranges

#: Child keys of one node: distances 0 to 64.
KEYS = 65
#: Fingerprint pairs compared at once.
FRONTIER = 2_000_000


@dataclass
class Forest:
    """Nodes in breadth-first order; ``edge`` (parent * KEYS + distance) ascends."""

    item: np.ndarray
    edge: np.ndarray
    root: np.ndarray


def grow(prints: np.ndarray, tree: np.ndarray) -> Forest:
    """Build one tree for each value of ``tree`` (ascending from 0, no gaps)."""
    rest, place = np.arange(len(prints)), tree.astype(np.int64)
    items, edges, count = [], [], 0
    while len(rest):
        order = np.argsort(place, kind="stable")
        rest, place = rest[order], place[order]
        first = np.r_[True, place[1:] != place[:-1]]
        node = count + np.cumsum(first) - 1
        pivots = rest[first]
        items.append(pivots)
        edges.append(place[first] if count else np.full(len(pivots), -1))
        distance = np.bitwise_count(prints[rest] ^ prints[pivots][node - count])
        place = (node * KEYS + distance)[~first]
        rest = rest[~first]
        count += len(pivots)
    roots = len(items[0]) if items else 0
    join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
    return Forest(join(items), join(edges), np.arange(roots))


def search(forest: Forest, prints: np.ndarray, queries: np.ndarray, tree: np.ndarray,
           radius: int):
    """Yield arrays (query, item) of fingerprints within ``radius`` in the same tree.

    From a node at distance d only edges d - radius to d + radius can lead to
    a match; the others are never followed.
    """
    stack = [(queries, forest.root[tree])]
    while stack:
        asked, node = stack.pop()
        if len(asked) > FRONTIER:
            half = len(asked) // 2
            stack += [(asked[:half], node[:half]), (asked[half:], node[half:])]
            continue
        distance = np.bitwise_count(prints[asked] ^ prints[forest.item[node]]).astype(np.int64)
        near = distance <= radius
        if near.any():
            yield asked[near], forest.item[node[near]]
        low = np.searchsorted(forest.edge, node * KEYS + np.maximum(distance - radius, 0))
        high = np.searchsorted(forest.edge, node * KEYS + np.minimum(distance + radius, 64),
                               side="right")
        width = high - low
        if width.any():
            stack.append((np.repeat(asked, width), ranges(low, width)))


def merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a`` and ``b`` in ``label``; a set is known by its least member."""
    while len(a):
        a, b = label[a], label[b]
        while True:
            up, vp = label[a], label[b]
            if (up == a).all() and (vp == b).all():
                break
            a, b = up, vp
        differ = a != b
        a, b = a[differ], b[differ]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))


def linked(prints: np.ndarray, tree: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one of its tree that links of ``radius`` lead to."""
    label = np.arange(len(prints))
    if len(prints):
        forest = grow(prints, tree)
        for a, b in search(forest, prints, np.arange(len(prints)), tree, radius):
            merge(label, a, b)
        while (label[label] != label).any():
            label = label[label]
    return label
