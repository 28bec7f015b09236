"""Which positions of some strings begin with a common prefix of a given length.

The strings are joined to one cyclic text and its suffix array is built by
prefix doubling. Longest common prefixes of neighbouring suffixes then come
out of the Burrows-Wheeler transform by increasing value: the intervals of
all n-grams are extended backward by one symbol, breadth first, and each new
right end found at depth n marks a common prefix of n - 1. At the wanted
length the search stops; what is still unmarked is at least as long.
"""

from __future__ import annotations

import numpy as np

from paddock.llm.shared import ranges

#: Symbols of nine bits that fit a 64-bit key.
FIRST = 7


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rotations of ``text``, their ranks, and their sorted first keys."""
    n = len(text)
    wide = np.r_[text, np.resize(text, FIRST)].astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(FIRST):
        key = (key << np.uint64(9)) | wide[i:i + n]
    order = np.argsort(key, kind="stable")
    keys = key[order]
    new = np.r_[True, keys[1:] != keys[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    step = FIRST
    while step < 2 * n:
        tied = np.flatnonzero(~(new & np.r_[new[1:], True]))
        if not len(tied):
            break
        item = order[tied]
        head, tail = rank[item], rank[(item + step) % n]
        again = np.argsort(head * n + tail, kind="stable")
        item, head, tail = item[again], head[again], tail[again]
        order[tied] = item
        fresh = np.r_[True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]
        new[tied] = fresh
        rank[item] = np.maximum.accumulate(np.where(fresh, tied, 0))
        step *= 2
    rank[order] = np.arange(n)
    return order, rank, keys


def short_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and where a suffix shares under ``length`` symbols with the one before."""
    order, rank, keys = suffix_array(text)
    n = len(text)
    back = rank[order - 1]  # where the suffix one symbol longer stands
    behind = np.empty(n, np.int64)
    behind[back] = np.arange(n)
    symbol = text[order]
    same = np.r_[symbol[1:] == symbol[:-1], False]
    # A common prefix shorter than the first key shows in the keys themselves.
    low = np.r_[True, keys[1:] != keys[:-1], True]
    last = np.uint64(511)
    ended = np.r_[(keys[1:] ^ keys[:-1]) <= last, False] & low[1:]
    ends = np.flatnonzero(ended)
    begins = np.flatnonzero(low[:-1])
    begins = begins[np.searchsorted(begins, ends, side="right") - 1]
    marked = low
    for _ in range(FIRST + 1, length + 1):
        if not len(ends):
            break
        width = ends - begins + 1
        row = ranges(begins, width)
        to = back[row]
        right = to[~(same[to] & (behind[np.minimum(to + 1, n - 1)] <= np.repeat(ends, width)))]
        left = to[~(np.r_[False, same[:-1]][to] & (behind[to - 1] >= np.repeat(begins, width)))]
        right.sort()
        left.sort()
        fresh = ~marked[right + 1]
        ends, begins = right[fresh], left[fresh]
        marked[ends + 1] = True
    return order, marked[:-1]


def groups(pieces: np.ndarray, lengths: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the distinct strings ``pieces`` a number for the ``length`` bytes from there.

    Equal numbers mean equal bytes; where fewer bytes are left it is -1.
    """
    ends = np.cumsum(lengths)
    at = np.arange(len(pieces)) + np.repeat(np.arange(len(lengths)), lengths)
    text = np.zeros(len(pieces) + len(lengths), np.uint16)
    text[at] = pieces.astype(np.uint16) + 1
    order, new = short_prefixes(text, length)
    number = np.empty(len(text), np.int64)
    number[order] = np.cumsum(new)
    found = number[at]
    found[np.repeat(ends, lengths) - np.arange(len(pieces)) < length] = -1
    return found
