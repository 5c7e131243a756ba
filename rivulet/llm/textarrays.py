"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow column.

A block of texts is one byte array and the offsets of its rows.  Words are found
and hashed with array operations, so no Python object is made for a word.  Long
blocks are hashed in segments, which bounds the memory of the 8-byte work arrays.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SEGMENT = 1 << 16
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Bytes that separate words: ASCII white space.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
WORDLIKE = np.zeros(256, bool)
WORDLIKE[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


class Texts(NamedTuple):
    """UTF-8 bytes of all rows, and where each row begins (one more offset at the end)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words, and the index of each row's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text; a longer row is a run of its own."""
    for batch in batches:
        offsets = texts_of(batch.column(column)).offsets
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
        pa.default_memory_pool().release_unused()  # a worker outlives its task
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # what numpy has freed goes back too, where the C library can
    if trim:
        trim(0)


def words_of(texts: Texts, wordlike: np.ndarray) -> Words:
    """Runs of ``wordlike`` bytes within each row."""
    inside = np.take(wordlike, texts.data)
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, texts.offsets))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(1, np.uint64)
    return tuple(
        np.concatenate([ones, np.multiply.accumulate(np.full(2 * SEGMENT, base, np.uint64))])
        for base in (BASE, BASE_INVERSE)
    )


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    return values[LOWER] if lower else values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal spans; ``start`` ascends.  ``lower`` ignores ASCII case."""
    values, (powers, inverses) = _byte_values(lower), _powers()
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        base = start[at]
        to = max(at + 1, int(np.searchsorted(end, base + SEGMENT, "right")))
        part = data[base : end[to - 1]]
        if len(part) > 2 * SEGMENT:  # one very long span
            out[at] = _long_hash(part, values)
        else:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
            out[at:to] = (sums[end[at:to] - base] - sums[start[at:to] - base]) * inverses[start[at:to] - base]
        at = to
    return mix(out + (end - start).astype(np.uint64))


def _long_hash(part: np.ndarray, values: np.ndarray) -> np.uint64:
    """The same sum for a span of any length, piece by piece."""
    powers, total, scale = _powers()[0], 0, 1
    for at in range(0, len(part), SEGMENT):
        piece = part[at : at + SEGMENT]
        total += scale * int((values[piece] * powers[: len(piece)]).sum(dtype=np.uint64))
        scale = scale * pow(BASE, len(piece), 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; one shorter array than the words by ``length - 1``."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + hashes[k : len(hashes) - length + 1 + k]
    return mix(total)


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indices first[i] .. first[i] + count[i] - 1 of all i, one after another."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(int(count.sum()))
