"""b-bit MinHash signatures of word-shingle sets, in NumPy."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sightline.llm.arrays import NOT_SPACE, Words, find_words, mix, windows

BITS = 2  # kept of each minimum


class Plan(NamedTuple):
    """``bands`` bands of ``rows`` minima each; equal minima in any band make two documents candidates."""

    shingle: int
    bands: int
    rows: int

    @property
    def size(self) -> int:
        return self.bands * self.rows


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    hashes, at = windows(words, size)
    first = np.searchsorted(at, words.first)
    short = {}
    for n in range(1, size):
        own, begin = windows(words, n) if (np.diff(words.first) == n).any() else ((), ())
        short[n] = dict(zip(np.asarray(begin).tolist(), np.asarray(own).tolist()))
    out = []
    for i, n in enumerate(np.diff(words.first)):
        out.append(np.unique(hashes[first[i]:first[i + 1]]) if n >= size or not n else np.array([short[n][words.first[i]]], np.uint64))
    return out


def _mix32(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    h = (h ^ (h >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return h ^ (h >> np.uint32(16))


@lru_cache(4)
def _functions(size: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    odd = rng.integers(0, 1 << 31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd[:, None], rng.integers(0, 1 << 32, size, dtype=np.uint32)[:, None]


def minima(shingles: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of the set under each of ``size`` hash functions."""
    factor, shift = _functions(size)
    low = np.full(size, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 1024):
        part = x[None, at:at + 1024] * factor
        part ^= part >> np.uint32(15)
        part += shift
        np.minimum(low, part.min(1), out=low)
    return low


def pack(low: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, side by side in 64-bit integers."""
    bits = _mix32(low) & np.uint32((1 << BITS) - 1)
    per = 64 // BITS
    bits = np.append(bits, np.zeros(-len(bits) % per, np.uint32)).reshape(-1, per).astype(np.uint64)
    return np.bitwise_or.reduce(bits << (np.arange(per, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def band_keys(low: np.ndarray, plan: Plan) -> np.ndarray:
    """One 64-bit key for each band, equal when all minima of the band are."""
    key = np.arange(plan.bands, dtype=np.uint64)
    for column in low.reshape(plan.bands, plan.rows).T.astype(np.uint64):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key


def describe(column: pa.Array, plan: Plan) -> list[pa.Array]:
    """Shingle count, 128-bit fingerprint of the set, band keys and packed signature of each text."""
    sizes, prints, bands, packed, seen = [], [], [], [], {}
    for own in shingle_sets(find_words(column, NOT_SPACE), plan.shingle):
        sizes.append(len(own))
        mark = np.array([own.sum(dtype=np.uint64), mix(own ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)]).tobytes()
        prints.append(mark)
        if not len(own):
            bands.append(np.zeros(0, np.int64))
            packed.append(np.zeros(0, np.int64))
            continue
        if mark not in seen:  # copies in one batch are described once
            low = minima(own, plan.size)
            seen[mark] = band_keys(low, plan).view(np.int64), pack(low).view(np.int64)
        bands.append(seen[mark][0])
        packed.append(seen[mark][1])
    longs = pa.list_(pa.int64())
    return [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(bands, longs), pa.array(packed, longs)]


def similarity(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for bits that agree by chance."""
    differ = a ^ b
    low = np.uint64(sum(1 << i for i in range(0, 64, BITS)))
    spread = differ
    for i in range(1, BITS):
        spread = spread | (differ >> np.uint64(i))
    equal = 1 - np.bitwise_count(spread & low).sum(-1, dtype=np.int64) / size
    chance = 1 / (1 << BITS)
    return (equal - chance) / (1 - chance)
