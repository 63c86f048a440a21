"""Words of Arrow text columns as numpy arrays, with 64-bit hashes of words and word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Sums modulo 2**64 give every hash in a few vector
operations, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 19

IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASES = {"bytes": 0x9E3779B97F4A7C15, "words": 0xD6E8FEB86659FD93}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Word positions of several texts: word i covers data[start[i]:end[i]]; text r has words first[r] to first[r + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        codes = self.data.astype(np.uint64)
        codes += np.uint64(1)
        return run_hashes(codes, self.start, self.end, "bytes")

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(kind: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if kind not in _powers or len(_powers[kind][0]) < length:
        size = max(length, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASES[kind], pow(_BASES[kind], -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        if size > 4 * CHUNK_BYTES:  # a very long text: don't keep its tables
            return tables[0], tables[1]
        _powers[kind] = (tables[0], tables[1])
    return _powers[kind]


def run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, kind: str = "words") -> np.ndarray:
    """A hash of each run codes[start:end], equal for runs of equal codes wherever they lie."""
    up, down = _power_tables(kind, len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers live on between stages and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES, rows: int = 1 << 31) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of a text column with their first row; nulls are empty.

    A slice has at most ``rows`` texts and ``limit`` bytes, or one longer text.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "")
    ends = np.cumsum(np.asarray(pc.binary_length(texts), dtype=np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = min(row + rows, max(row + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield row, texts.slice(row, stop - row)
        row = stop
    give_back_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end as last entry)."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text of one chunk (see ``text_chunks``); ``lower`` folds A-Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))
