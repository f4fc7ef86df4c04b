"""Words of many texts as 64-bit hashes, computed on whole Arrow columns.

A text's words are runs of bytes outside a set of separator bytes.  All
separators used here are ASCII, and ASCII bytes never occur inside a longer
UTF-8 character, so words can be found on the bytes.  Hashes are polynomial
(Rabin-Karp) over random byte values, modulo 2**64, and then mixed; they are
the same on every executor.  Two different words, or runs of words, share a
hash with a probability of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 18  # bytes or words hashed at once: bounds memory for any length of text

PORTION = 1 << 22  # bytes of text that a task works on at once

_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F | 5
_WINDOW_INVERSE = pow(_WINDOW_BASE, -1, 2**64)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(b).isalnum() for b in range(128)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
UNCHANGED = np.arange(256, dtype=np.uint8)


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are the words of text ``d``; ``start``
    and ``end`` are byte positions in ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=4)  # one table for each base
def _known_powers(base: int) -> np.ndarray:
    return _powers(base, BLOCK + 1024)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    return _known_powers(base)[:n] if n <= BLOCK + 1024 else _powers(base, n)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def portions(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts in ``column`` have about ``PORTION`` bytes together; a longer text comes alone."""
    for batch in batches:
        end = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)), dtype=np.int64)
        at = 0
        while at < len(batch):
            before = end[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(end, before + PORTION, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and where each text begins; a null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray = UNCHANGED) -> Words:
    """Words of every text of an Arrow string column; ``fold`` maps bytes before hashing."""
    data, offsets = text_bytes(column)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _word_hashes(data, start, end, separators, fold))


def _word_hashes(data, start, end, separators, fold) -> np.ndarray:
    value = np.where(separators, np.uint64(0), _BYTE_VALUES[fold])
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + BLOCK, "right")))
        lo, hi = start[i], end[j - 1]
        terms = value[data[lo:hi]]
        terms *= powers(_BASE, hi - lo)
        at = start[i:j] - lo
        out[i:j] = np.add.reduceat(terms, at) * powers(_BASE_INVERSE, hi - lo)[at]
        i = j
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` hashes, by where it begins."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for i in range(0, n, BLOCK):
        part = hashes[i:min(n, i + BLOCK) + size - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers(_WINDOW_BASE, len(part)), out=sums[1:])
        out[i:i + BLOCK] = (sums[size:] - sums[:-size]) * powers(_WINDOW_INVERSE, len(part) - size + 1)
    return mix(out)


def inside_one_text(first: np.ndarray, size: int) -> np.ndarray:
    """For every window of all words, whether it lies in a single text."""
    n = int(first[-1]) - size + 1
    ok = np.zeros(max(n, 0) + 1, np.int32)
    length = np.diff(first)
    fits = length >= size
    np.add.at(ok, first[:-1][fits], 1)
    np.add.at(ok, first[:-1][fits] + length[fits] - size + 1, -1)
    return np.cumsum(ok[:-1]).astype(bool)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``length[0]`` numbers, then the same for the next."""
    total = np.cumsum(length)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(start - (total - length), length)
