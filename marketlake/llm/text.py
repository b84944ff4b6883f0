"""Words of whole texts, read and hashed a batch at a time.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. ``word_array`` finds them with Spark's own
functions; ``Words`` finds and hashes the words of an Arrow column with a few
array operations, without a Python step per word. A missing text
counts as an empty one everywhere.

Hashes have 64 bits and depend on nothing but the bytes hashed, so they agree
between tasks, machines and runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15  # any large odd number
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_array(text: Column) -> Column:
    """The words of a text, in order, as an array; empty for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        made = np.full(max(n, _BLOCK), base, np.uint64)
        made[0] = 1
        known = np.multiply.accumulate(made)
        if n <= _BLOCK:
            _powers[base] = known
    return known[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of ascending bounds."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, low + _BLOCK, "right")))
        high = int(ends[upto - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * powers(_BASE, high - low),
                  out=sums[1:])
        s, e = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = mixed((sums[e] - sums[s]) * powers(_INVERSE, high - low + 1)[s]
                               + (e - s).astype(np.uint64))
        done = upto
    return out


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column one after the other, and each row's bounds in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if len(bounds) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]


class Words:
    """Where the words of a string column lie; row i has words bounds[i] to bounds[i + 1]."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.rows = utf8_bytes(column)
        if lower:
            self.data = _LOWER[self.data]
        n = len(self.data)
        inside = ~_SPACE[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.rows] = True
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | cut[:-1]))
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.rows)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)


def small_batches(batches, column: str, most_bytes: int = 4 << 20):
    """The same rows in slices of a few megabytes of text, whole rows each.

    Working arrays are several times as large as the text they describe, so
    their size should not follow the size of the batches that Spark sends.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        done = 0
        while done < len(batch):
            before = sizes[done - 1] if done else 0
            upto = max(done + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
            yield batch.slice(done, upto - done)
            done = upto
