"""Words of many texts at once, as NumPy arrays over one buffer of UTF-8 bytes.

An Arrow batch keeps all its texts in one buffer.  Finding and hashing words over that buffer
costs a few nanoseconds a byte, where a Python loop over words costs a hundred times as much.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, so that the working arrays stay in the processor's cache.
BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C13


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is True for the bytes inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for lo, hi in ranges:
        table[lo:hi + 1] = True
    return table


#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of a batch: byte positions in ``data``, a 64-bit hash each, and where each text begins."""

    data: np.ndarray    # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    hashes: np.ndarray  # uint64
    first: np.ndarray   # text i has words first[i] to first[i + 1]

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets between them; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


@lru_cache(None)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes (capitals share those of small letters), powers of the base, inverse powers."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = np.full(BLOCK, _BASE, np.uint64)
    inverse = np.full(BLOCK, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def find_words(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Words (longest runs of ``word_bytes``) of every text, whole, with equal hashes for equal words.

    With ``fold_case``, A-Z count as a-z.  Hashes depend on the word alone, so they can be
    compared between batches, tasks and runs.
    """
    data, offsets = text_bytes(column)
    inside = word_bytes[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    begins[cuts] |= inside[cuts]
    stops[cuts - 1] |= inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    values, powers, inverse = _tables()
    values = np.where(word_bytes, values[LOWER] if fold_case else values, np.uint64(0))
    hashes = np.zeros(len(starts), np.uint64)
    blocks = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
    for k, at in enumerate(range(0, len(data), BLOCK)):
        lo, hi = blocks[k], blocks[k + 1]
        part = data[at:at + BLOCK]
        weighed = values[part] * powers[:len(part)]
        if lo and ends[lo - 1] > at:  # a word that began in an earlier block
            run = int(weighed[:min(ends[lo - 1] - at, len(part))].sum(dtype=np.uint64))
            run *= pow(_BASE, int(at - starts[lo - 1]), 1 << 64)
            hashes[lo - 1] = (int(hashes[lo - 1]) + run) % (1 << 64)
        if hi > lo:
            own = starts[lo:hi] - at
            if ends[hi - 1] - at < len(part):
                weighed[ends[hi - 1] - at:] = 0
            hashes[lo:hi] += np.add.reduceat(weighed, own) * inverse[own]
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a text, and the first word of each."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = words.hashes[:n].copy()
    for j in range(1, size):
        h = h * np.uint64(_BASE) + words.hashes[j:n + j]
    text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(text_of[:n] == text_of[size - 1:])
    return mix(h[whole]), whole


def slices(column: pa.Array, most_bytes: int = 4 << 20):
    """Row ranges of a column that hold about ``most_bytes`` each (one text at least), to bound memory."""
    _, offsets = text_bytes(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + most_bytes, "right")) - 1)
        yield lo, min(hi, len(column))
        lo = hi
