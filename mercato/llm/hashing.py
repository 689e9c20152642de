"""Vectorised hashing of many texts at once.

Texts arrive as Arrow columns and stay one byte buffer with offsets: words,
lines and windows are hashed for thousands of texts by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
#: A random value per byte, and the odd base of the polynomial hash.
BYTE = _random.integers(1, 2**64, 256, np.uint64)
BASE = _random.integers(2**60, 2**61, dtype=np.uint64) * np.uint64(8) + np.uint64(5)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
MULTIPLY = _random.integers(2**62, 2**63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffers(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``most`` bytes: first row, bytes, offsets.

    Nulls count as empty.  A longer text is a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes that do not cross texts: starts, ends, and the first run of each text."""
    before = np.zeros(len(member), bool)
    before[1:] = member[:-1]
    inner = offsets[:-1][offsets[:-1] < len(member)]
    before[inner] = False
    starts = np.flatnonzero(member & ~before)
    after = np.zeros(len(member), bool)
    after[:-1] = member[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def running_sums(values: np.ndarray) -> np.ndarray:
    """What ``hashes_between`` needs of a value sequence, for any number of spans."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][:-1], out=sums[1:])
    return sums


def hashes_between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; equal contents hash alike wherever they stand."""
    down = powers(len(sums))[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * MULTIPLY[7])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of the value sequence."""
    return hashes_between(running_sums(values), starts, ends)
