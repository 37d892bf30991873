"""Token counts of the sections of a document, from one encoding of the whole text.

Encoding sections one by one counts more tokens than a model sees, because tokens never cross a border
then.  Here the whole text is encoded once and each token is given to a section by where it lies.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.llm.arrays import text_bytes
from sightline.llm.frames import with_results

#: How byte-level vocabularies cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULTS = "n_tokens long, section_tokens array<long>, outside_tokens long"
RULES = ("most", "first")


@lru_cache(2)
def _encoder(ranks: bytes):
    """The encoding of a rank file's bytes, and each token's length in bytes."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={}), sizes


def share_out(ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Give each token to a section; returns tokens per section and tokens outside all of them.

    ``ends`` are byte ends of consecutive tokens; sections are sorted, apart from each other and may be empty.
    With "most", a token goes to the section that holds most of its bytes, the earlier one if equal; with
    "first", to the section that holds its first byte.
    """
    counts = np.zeros(len(starts), np.int64)
    if not len(ends) or not len(starts):
        return counts, len(ends)
    begins = np.concatenate([[0], ends[:-1]])
    lo = np.searchsorted(stops, begins, "right")   # first section that ends after the token begins
    if rule == "first":
        at = np.minimum(lo, len(starts) - 1)
        inside = (lo < len(starts)) & (starts[at] <= begins)
        np.add.at(counts, at[inside], 1)
        return counts, int((~inside).sum())
    hi = np.searchsorted(starts, ends, "left")     # sections from lo to hi meet the token
    one = hi - lo == 1
    np.add.at(counts, lo[one], 1)
    for i in np.flatnonzero(hi - lo > 1):
        held = np.minimum(stops[lo[i]:hi[i]], ends[i]) - np.maximum(starts[lo[i]:hi[i]], begins[i])
        counts[lo[i] + int(np.argmax(held))] += 1
    return counts, int((hi <= lo).sum())


def _count_batch(batch: pa.RecordBatch, text_col: str, sections_col: str | None, ranks: bytes, rule: str) -> list:
    encoding, sizes = _encoder(ranks)
    data, offsets = text_bytes(batch.column(text_col))
    given = batch.column(sections_col).to_pylist() if sections_col else None
    totals, sections, outside = [], [], []
    for i, (lo, hi) in enumerate(zip(offsets[:-1], offsets[1:])):
        raw = data[lo:hi]
        ends = np.cumsum(sizes[encoding.encode_to_numpy(raw.tobytes().decode())]) if hi > lo else np.zeros(0, np.int64)
        if given is None:  # lines, each with its line feed
            stops = np.flatnonzero(raw == 10) + 1
            stops = np.append(stops, len(raw)) if not len(stops) or stops[-1] < len(raw) else stops
            stops = stops if len(raw) else stops[:0]
            starts = np.concatenate([[0], stops[:-1]]) if len(stops) else stops
        else:
            at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
            own = given[i] or []
            starts = at[np.minimum(np.array([s["start"] for s in own], np.int64), len(at) - 1)]
            stops = at[np.minimum(np.array([s["end"] for s in own], np.int64), len(at) - 1)]
        counts, rest = share_out(ends, starts, stops, rule)
        totals.append(len(ends))
        sections.append(counts)
        outside.append(rest)
    return [pa.array(totals, pa.int64()), pa.array(sections, pa.list_(pa.int64())), pa.array(outside, pa.int64())]


def count_section_tokens(docs: DataFrame, ranks: bytes, sections_col: str | None = None, text_col: str = "text", rule: str = "most") -> DataFrame:
    """Add ``n_tokens`` of the whole text, ``section_tokens`` for each section and ``outside_tokens``.

    ``ranks`` are the bytes of a rank file (a token in base64 and its rank a line), read by the caller and
    broadcast, so tasks need no file.  ``sections_col`` holds sorted character spans (``start``, ``end``) that
    don't overlap; without it, each line with its line feed is a section.  A token across a border goes to the
    section with most of its bytes, the earlier one if equal (``rule="most"``), or to the one with its first
    byte (``"first"``).  The counts always add up to ``n_tokens``.  A null or empty text has no tokens; null
    sections are none.  Columns of the same names are replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return with_results(docs, text_col, RESULTS, lambda b: _count_batch(b, text_col, sections_col, shared.value, rule))
