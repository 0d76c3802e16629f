"""Vectorised word finding and word hashing over the UTF-8 bytes of Arrow text columns.

Texts stay in Arrow's buffers: words are found by a table of separator bytes, and hashed with one running
polynomial (Karp-Rabin) over the bytes, so the cost is a few nanoseconds per byte and no Python string is
made per word. ``A``-``Z`` hash like ``a``-``z``. Equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: the arrays of a slice stay near the size of a CPU cache.
SLICE_BYTES = 1 << 18

BLANKS = np.zeros(256, bool)
BLANKS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Everything in ASCII but letters and digits parts words; bytes of longer characters belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _byte_values() -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()
_powers: dict[int, np.ndarray] = {}


class Texts(NamedTuple):
    data: np.ndarray     # the UTF-8 bytes of all texts, one after the other
    offsets: np.ndarray  # text i holds data[offsets[i]:offsets[i + 1]]


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray   # text i holds the words bounds[i] to bounds[i + 1]


def as_texts(column: pa.Array) -> Texts:
    """Bytes and offsets of a text column; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(column):
        return Texts(data[:0], np.zeros(1, np.int64))
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Consecutive runs of whole texts of about ``size`` bytes, each with the position of its first text."""
    texts = as_texts(column)
    first, n = 0, len(texts.offsets) - 1
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1
        last = min(n, max(last, first + 1))
        cut = texts.offsets[first:last + 1]
        yield first, Texts(texts.data[cut[0]:cut[-1]], cut - cut[0])
        first = last


def find_words(texts: Texts, separators: np.ndarray = BLANKS) -> Words:
    """Maximal runs of bytes that are not separators; no word reaches over the end of a text."""
    inside = ~separators[texts.data]
    begins, lasts = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    lasts[:-1] &= ~inside[1:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    lasts[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(lasts) + 1, np.searchsorted(starts, texts.offsets))


def _power(name: int, base: np.uint64, n: int) -> np.ndarray:
    held = _powers.get(name)
    if held is None or len(held) < n:
        held = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        held[0] = 1
        held = np.cumprod(held)
        if n <= 4 * SLICE_BYTES:
            _powers[name] = held
    return held[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word, blind to the case of ASCII letters."""
    n = len(texts.data)
    running = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[texts.data] * _power(0, _BASE, n), out=running[1:])
    return mixed((running[words.ends] - running[words.starts]) * _power(1, _BASE_INVERSE, n + 1)[words.starts])


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring words, by Horner's rule; one entry per possible start."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _BASE + hashes[k:k + n]
    return mixed(total)
