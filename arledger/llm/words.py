"""Words of whole batches of texts, found on their raw UTF-8 bytes with numpy.

Nothing here loops over texts or words in Python, so a task handles millions of words a
second. Batches are cut into pieces of bounded size first; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

#: A-Z in lower case, any other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that separate words: white space, or everything in ASCII but letters.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NO_LETTER = (np.arange(256) < 128) & ~np.isin(LOWER, np.arange(ord("a"), ord("z") + 1))

PIECE_BYTES = 2 << 20

#: An odd number, so it has an inverse among the 64-bit integers.
_BASE = 0x9E3779B97F4A7C15
_BYTE_KEYS = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and where each text begins (one more
    entry than texts). Null texts count as empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have `limit` bytes together, or one text."""
    for batch in batches:
        _, at = text_buffers(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {"n": 0}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i for i below n, modulo 2^64."""
    if _POWERS["n"] < n:
        size = max(n, 2 * _POWERS["n"])
        _POWERS.update(n=size, up=_powers(size, _BASE), down=_powers(size, pow(_BASE, -1, 2**64)))
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, one to one."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """data: the texts' bytes with A-Z in lower case; start, end: of each word in them;
    row: the number of each text's first word, with one more entry than texts."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, blank: np.ndarray = BLANK) -> Words:
        raw, at = text_buffers(column)
        data = LOWER[raw]
        solid = ~blank[data]
        edge = np.zeros(len(data) + 1, bool)  # a text begins or ends before this byte
        edge[at] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | edge[1:-1]
        ends[:-1] &= ~solid[1:] | edge[1:-1]
        start = np.flatnonzero(begins)
        return cls(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.row)

    @cached_property
    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word, equal on every machine."""
        up, down = powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def joined(self) -> tuple[bytes, np.ndarray, np.ndarray]:
        """All words with one space after each, and each word's start and end there."""
        size = self.end - self.start
        end = np.cumsum(size + 1) - 1
        out = np.full(int(end[-1]) + 1 if len(end) else 0, 0x20, np.uint8)
        out[np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)] = self.data[ranges(self.start, size)]
        return out.tobytes(), end - size, end


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for size[0] entries, then the same for the next."""
    before = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - before, size)
