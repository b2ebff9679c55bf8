"""Words, n-grams and their hashes for whole Arrow text columns, by array operations.

Texts are read as UTF-8 bytes. A word is a longest run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return. Null texts
read as empty. Hashes have 64 bits and depend on the content alone, so equal
words and equal word sequences have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundscope.functions.shipping import ship_by_value

ship_by_value(__name__)

_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@dataclass
class TextChunk:
    """Consecutive documents: rows ``first`` to ``last`` of the column; document i has the bytes data[offsets[i]:offsets[i + 1]]."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def lower(self) -> TextChunk:
        """The same texts with A-Z in lower case."""
        return TextChunk(self.first, self.last, _LOWER[self.data], self.offsets)


@dataclass
class Words:
    """Words in text order: byte ranges, hashes, and the range of words of each document."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_chunks(column: pa.Array, chunk_bytes: int = 1 << 21) -> Iterator[TextChunk]:
    """The column in runs of documents of about ``chunk_bytes``; a longer document makes a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, len(column))
        yield TextChunk(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


_POWERS: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of ``base`` and of its inverse, modulo 2**64."""
    size = 1 << max(16, int(length).bit_length())
    if (base, size) not in _POWERS:
        both = []
        for b in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[base, size] = both[0], both[1]
    return _POWERS[base, size]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for every pair of bounds; it does not depend on where the span lies."""
    power, inverse = _power_tables(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start])


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))


def words_of(chunk: TextChunk) -> Words:
    """All words of the chunk's documents."""
    inside = ~_WHITE[chunk.data]
    filled = np.diff(chunk.offsets) > 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first_byte, last_byte = chunk.offsets[:-1][filled], chunk.offsets[1:][filled] - 1
    begins[first_byte] = inside[first_byte]
    ends[last_byte] = inside[last_byte]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, span_hashes(_BYTE_VALUES[chunk.data], start, end, _BYTE_BASE),
                 np.searchsorted(start, chunk.offsets))


def shingle_hashes(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words that lie within one document, and the number of each run's first word."""
    n = len(words.hash) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    document = words.document()
    first = np.flatnonzero(document[:n] == document[k - 1:])
    return span_hashes(words.hash, first, first + k, _WORD_BASE), first


def sums_by_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each document's range; 0 where it is empty."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
