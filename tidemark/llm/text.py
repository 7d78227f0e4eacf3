"""Vectorised access to the words and bytes of an Arrow text column.

Everything here works on one Arrow batch inside a task. Words are maximal runs
of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_is_space = np.zeros(256, dtype=bool)
_is_space[list(SPACES)] = True

_no_letter = np.zeros(256, dtype=bool)
_no_letter[:128] = [not chr(b).isalpha() for b in range(128)]

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def multipliers(n: int, salt: int = 1) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit numbers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt)) | np.uint64(1)


_byte_value = multipliers(256, 77)
#: Bytes of words that are hashed at once.
_HASHED_TOGETHER = 1 << 17


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(all bytes of the column, offsets of each row and of the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def row_chunks(table: pa.Table, text: str, most_bytes: int = 1 << 20) -> Iterator[pa.Table]:
    """Cut a table into runs of rows holding about most_bytes of text, to bound scratch arrays.

    A single longer text makes a chunk of its own.
    """
    _, at = text_bytes(table[text])
    row = 0
    while row < table.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most_bytes, side="right")) - 1)
        yield table.slice(row, end - row)
        row = end


@dataclass
class Words:
    """Words of a batch: byte range and row of each, in text order."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each row's first word, and the number of words

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, salt: int = 1) -> np.ndarray:
        """A 64-bit hash of each word's bytes; it depends on nothing but the word."""
        size = self.end - self.start
        until = np.cumsum(size)
        by = multipliers(int(size.max(initial=0)), salt)
        each = np.zeros(len(size), np.uint64)
        a = 0
        while a < len(size):  # a run of words at a time, as scratch arrays take many bytes for each byte of text
            b = max(a + 1, int(np.searchsorted(until, until[a] - size[a] + _HASHED_TOGETHER, side="right")))
            some = size[a:b]
            first = np.cumsum(some) - some
            place = np.arange(some.sum()) - np.repeat(first, some)
            terms = _byte_value[self.data[place + np.repeat(self.start[a:b], some)]] * by[place]
            each[a:b] = np.add.reduceat(terms, first)
            a = b
        return mix64(each + size.astype(np.uint64))


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = True, letters: bool = False) -> Words:
    """Find the words of every row; lower turns A-Z into a-z.

    With letters, every ASCII character that is not a letter parts words too.
    """
    data, at = text_bytes(column)
    if lower:
        data = _lower[data]
    solid = ~(_no_letter if letters else _is_space)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], solid[:-1])) if len(solid) else solid
    after = np.concatenate((solid[1:], [False])) if len(solid) else solid
    start = np.flatnonzero(solid & (~before | edge[:-1]))
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def ngram_hashes(words: np.ndarray, first: np.ndarray, n: int, salt: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each run of n words inside a row, index of each row's first run and their number)."""
    count = np.maximum(np.diff(first) - (n - 1), 0)
    bounds = np.concatenate(([0], np.cumsum(count)))
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    by = multipliers(n, salt + n)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * by[k]
    here = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], count)
    return mix64(total[here]), bounds
