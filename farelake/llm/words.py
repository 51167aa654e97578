"""Vectorised words and hashes of whole batches of texts, for use inside Arrow tasks.

A word is a run of bytes other than ASCII white space, as in the pattern
``[^\\x20\\x09-\\x0D]+``.  All functions work on the bytes of many texts laid
end to end, so a batch costs a few numpy passes instead of a Python step per
word.  Texts are never cut: a batch is sliced between rows only.
"""

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64, kept per worker and grown on demand."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (two multiply and xor-shift steps)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Texts:
    """Some texts as one byte array; word i is data[starts[i]:ends[i]].

    bounds[d]:bounds[d + 1] are the words of text d, offsets[d]:offsets[d + 1] its bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hasher(self, lower: bool = False) -> "SpanHasher":
        return SpanHasher(_LOWER[self.data] if lower else self.data)


class SpanHasher:
    """64-bit hashes of any byte spans of one array, from running sums."""

    def __init__(self, data: np.ndarray):
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
        self._sums, self._shift = sums, _powers_of(_BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])


def byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column laid end to end, and each row's offsets; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_texts(column: pa.Array) -> Texts:
    data, offsets = byte_buffers(column)
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads] = inside[heads]
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches between rows so that each part holds about SLICE_BYTES of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Give back what finished batches took.  Spark keeps a task's worker, and idle workers would hold on to it."""
    pa.default_memory_pool().release_unused()
    # The C library keeps freed blocks below any that is still in use, unless asked to return them (glibc only).
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values: run d is offsets[d]:offsets[d + 1]; empty runs give 0."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
