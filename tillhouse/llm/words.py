"""Words, their hashes and the hashes of word sequences, computed for many texts at once.

Texts are handled as one run of UTF-8 bytes with the offsets of the documents,
which is how Arrow holds them; nothing here makes a Python object per word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Small enough for the arrays of a slice to stay in a core's cache.
SLICE_BYTES = 256 << 10

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z to a-z; all other bytes stay.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
SAME = _BYTES
#: The separators are 0x20 and 0x09 to 0x0D.
SPACE_SEPARATED = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words are runs of digits, a-z and every character beyond ASCII.
ALPHANUMERIC = (_BYTES < 0x80) & ~((_BYTES >= 0x30) & (_BYTES <= 0x39)) & ~((_BYTES >= 0x61) & (_BYTES <= 0x7A))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit image of each value (one to one)."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


#: A random-looking number for each byte, so that hashes of texts don't depend on the bytes' order.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return _first_powers(base)[:count] if count <= 2 * SLICE_BYTES else _new_powers(base, count)


@functools.cache
def _first_powers(base: np.uint64) -> np.ndarray:
    """As many as a slice needs; every slice uses the same."""
    return _new_powers(base, 2 * SLICE_BYTES)


def _new_powers(base: np.uint64, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    if count:
        steps[0] = 1
    return np.multiply.accumulate(steps)


class SequenceHashes:
    """64-bit hashes of values[start:end] from sums of prefixes; equal sequences hash alike wherever they stand."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_STEP, len(values)), out=self.sums[1:])
        self.shifts = _powers(_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shifts[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SequenceHashes(values)(starts, ends)


def doc_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of whole documents of about ``limit`` bytes."""
    at, count = 0, len(offsets) - 1
    while at < count:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to
        at = to


@dataclass
class Words:
    """Words of a run of documents: byte bounds, document index, hash, and first word of each document."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """Index of each word that starts ``length`` consecutive words of its document."""
        count = max(0, len(self.doc) - length + 1)
        return np.flatnonzero(self.doc[:count] == self.doc[length - 1 : length - 1 + count]) if count else np.zeros(0, np.int64)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, fold: np.ndarray = SAME) -> Words:
    """Words of documents data[offsets[i]:offsets[i+1]], after folding the bytes."""
    data = fold[data]
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes = np.empty(len(start), np.uint64)
    for a, b in doc_slices(offsets):
        low, own = offsets[a], slice(first[a], first[b])
        hashes[own] = sequence_hashes(BYTE_VALUES[data[low : offsets[b]]], start[own] - low, end[own] - low)
    return Words(start, end, doc, hashes, first)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the offsets of each; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole documents of about ``limit`` bytes: index of the first, bytes, offsets."""
    data, offsets = text_bytes(texts)
    for a, b in doc_slices(offsets, limit):
        yield a, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
