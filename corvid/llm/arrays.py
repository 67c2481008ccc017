"""Whole-batch text work in numpy: UTF-8 bytes, words and their hashes.

Spark hands text to Python in Arrow batches.  The helpers here read a batch's
byte buffer directly, so splitting and hashing words costs a few array
operations per batch and no Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""Each byte with A-Z lower-cased."""

_BYTE_VALUES = constants(256, seed=7)[LOWER]
_BASE = np.uint64(0x5851F42D4C957F2D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[name]) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps)
    return _powers[name][:n]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one row:
    the memory of array work then follows the slice, not the batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows end to end, and where each row starts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 64-bit values from each start to its end, in order."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table("up", _BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table("down", _INVERSE, n + 1)[starts])


class Words(NamedTuple):
    """Words of a batch: row ``i`` owns words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Maximal runs of bytes marked in ``inside`` (256 booleans) within each row,
    with a 64-bit hash of each run in which A-Z equal a-z."""
    n = len(data)
    mask = inside[data]
    before = np.zeros(n, bool)
    before[1:] = mask[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(mask & ~before)
    after = np.zeros(n, bool)
    after[:-1] = mask[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(mask & ~after) + 1
    hashes = sequence_hashes(_BYTE_VALUES[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def byte_class(*ranges: tuple[int, int], invert: bool = False) -> np.ndarray:
    """256 booleans that mark the given inclusive byte ranges."""
    marked = np.zeros(256, bool)
    for low, high in ranges:
        marked[low : high + 1] = True
    return ~marked if invert else marked


NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D), invert=True)
"""Bytes of words that ASCII white space separates."""

WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
"""Bytes of words made of ASCII letters, digits and every non-ASCII character."""


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, by in enumerate(constants(size, seed=size)):
        total += hashes[i : i + n] * by
    return mix(total)
