"""Vectorised words of Arrow text batches: positions and 64-bit hashes, with numpy.

A word is a maximal run of bytes that are not separators. All functions work on
whole batches, cut into slices of about a megabyte so that memory stays bounded
however many documents a batch holds; one document is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.zeros(256, bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but digits and lower-case letters.
NON_ALPHANUMERIC = np.zeros(256, bool)
NON_ALPHANUMERIC[[*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = True
# Byte map that lower-cases A-Z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """The words of some consecutive documents.

    ``first[d]`` to ``first[d + 1]`` are the words of document ``d``; ``start`` and
    ``end`` are byte positions in ``data``, which holds the documents' UTF-8 bytes
    (``text_start[d]`` to ``text_start[d + 1]``).
    """

    row: int
    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, document and word position of every run of ``k`` words in one document."""
        owner = self.owner()
        if len(owner) < k:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(owner[:len(owner) - k + 1] == owner[k - 1:])
        return rolling(self.hash, k)[at], owner[at], at - self.first[owner[at]]


def rolling(h: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of ``k`` neighbours of ``h``."""
    n = len(h) - k + 1
    out = h[:n].copy()
    for j in range(1, k):
        out *= _STEP
        out += h[j:j + n]
    return mix(out)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def hash_of(words: list[str]) -> np.ndarray:
    """Hashes of single words, equal to those of the same words in a text."""
    raw = [w.encode() for w in words]
    end = np.cumsum([len(w) for w in raw], dtype=np.int64)
    start = end - np.array([len(w) for w in raw], np.int64)
    return hash_words(np.frombuffer(b"".join(raw), np.uint8), start, end)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the position where each begins (nulls count as empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes, or of one row."""
    row = 0
    while row < len(at) - 1:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, stop
        row = stop


def words_of(texts: pa.Array, separators: np.ndarray = BLANKS, fold: np.ndarray | None = None) -> Iterator[Words]:
    """The words of a text column, slice by slice."""
    raw, at = text_buffers(texts)
    for row, stop in slices(at):
        lo, hi = int(at[row]), int(at[stop])
        data = raw[lo:hi]
        if fold is not None:
            data = fold[data]
        text_start = at[row:stop + 1] - lo
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~separators[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[text_start] = True
        before = np.concatenate(([False], inside[:-1]))
        start = np.flatnonzero(inside & (~before | edge))
        end = np.flatnonzero(before & (~inside | edge))
        first = np.searchsorted(start, text_start)
        yield Words(row, data, text_start, first, start, end, hash_words(data, start, end))


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, first all lowest bytes, then the next ones, which compresses well."""
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(raw: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(dtype).ravel()
