"""Words and word n-grams of whole Arrow text columns, hashed with numpy.

Texts are handled in chunks of about a megabyte, all documents of a chunk at
once, so the cost is a few array operations per byte whatever the document
lengths. Hashes are 64-bit polynomial sums: the hash of any run of words is a
difference of two running sums, so a run of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers start, start + 1, ... of every range, and the range each belongs to."""
    owner = np.repeat(np.arange(len(start)), count)
    return owner, start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: np.uint64):
        self.base = base
        self.inverse = np.uint64(pow(int(base), -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, self.base)]), dtype=np.uint64)
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, self.inverse)]), dtype=np.uint64)
        return self.up[:n], self.down[:n]


_byte_powers = _Powers(_BYTE_BASE)
_word_powers = _Powers(_WORD_BASE)


class Runs:
    """Hashes of runs of a value sequence: ``hash(first, last)`` for any index arrays."""

    def __init__(self, values: np.ndarray, powers: _Powers = _word_powers):
        up, self._down = powers.get(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def hash(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values ``first`` (inclusive) to ``end`` (exclusive)."""
        return mix((self._sums[end] - self._sums[first]) * self._down[first] + (end - first).astype(np.uint64))


def byte_class(pattern_bytes: bytes, invert: bool = False) -> np.ndarray:
    """Table of 256 flags: the given byte values, or all others."""
    table = np.zeros(256, bool)
    table[np.frombuffer(pattern_bytes, np.uint8)] = True
    return ~table if invert else table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = byte_class(b" \t\n\x0b\x0c\r", invert=True)

#: Byte table that lower-cases A-Z and leaves all other bytes.
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass
class Words:
    """Words of a chunk of documents, in order; ``doc`` is the index within the chunk."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each document's first word; one more entry than documents
    hash: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_BLANK) -> Words:
    """Words of the documents stored back to back in ``data``; no word crosses a document's end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, doc, first, Runs(_BYTE_VALUES[data], _byte_powers).hash(start, end))


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of about ``limit`` bytes each; null is an empty text.

    A text longer than the limit is a chunk of its own, never cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop
