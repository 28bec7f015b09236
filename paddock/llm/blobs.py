"""Columns of numbers shuffled in blocks: one row for each key and batch, not for each number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def small(numbers: np.ndarray) -> np.ndarray:
    """``numbers`` in 4 bytes each where they fit, else in 8."""
    fits = not len(numbers) or (numbers.min() >= 0 and numbers.max() < 1 << 32)
    return numbers.astype(np.uint32 if fits else np.int64)


def wide(blob: bytes, count: int) -> np.ndarray:
    """The numbers of a ``small`` array of ``count``."""
    return np.frombuffer(blob, np.uint32 if len(blob) == 4 * count else np.int64).astype(np.int64)


def cuts(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by ``key``, its distinct values, and where each begins, with the end."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, int)
    return order, key[begins], np.r_[begins, len(key)]


def blocks(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """A binary for each stretch of ``values``."""
    offsets = (begins * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1,
                                 [None, pa.py_buffer(offsets.tobytes()),
                                  pa.py_buffer(np.ascontiguousarray(values).tobytes())])
