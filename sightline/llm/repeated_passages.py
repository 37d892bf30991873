"""Find every byte that an earlier place of the corpus repeats, by sorting suffixes to a limited depth.

A window of ``size`` bytes is repeated when it also begins earlier.  Sorting all suffixes by their first ``size``
bytes would show that: suffixes that stay equal begin with the same window.  The sort goes most significant bytes
first, and whatever is alone after a pass leaves it, as nothing can equal it any more:

1. Suffixes are dealt out by :data:`GRAM` bytes.  Windows next to each other mostly share the gram with the smallest
   hash, and equal windows always choose the same one; so one row stands for all windows around a gram.
2. Rows that met are sorted again, by the bytes that every :data:`CELL` neighbouring windows share.
3. What is left is sorted window by window, to the full depth.

Rows whose windows are all equal need no further pass: the earliest stays and the others are repeats.  So long
copies end in the first pass, and only the places where copies begin or end are looked at more closely.
Windows are known by 64-bit hashes, beside those of the bytes that already brought them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.llm.arrays import mix, slices, text_bytes
from sightline.llm.frames import likely_in, mark_likely, settle, without
from sightline.session import ship_package

#: Bytes that the first pass sorts by.
GRAM = 32
#: Neighbouring windows that the second pass takes together.
CELL = 8
#: Window starts looked at together, so that memory does not depend on the length of a text.
CHUNK = 1 << 18
#: Odd number whose powers weigh the bytes.
BASE = 0xA0761D6478BD642F
#: Low bits that hold a place within a chunk.
PLACE = np.uint64((1 << 20) - 1)

PLACES = "doc long, tie int, at long, n long"


@lru_cache(4)
def _weights(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, powers of the base and their inverses."""
    powers, inverse = (np.full(n, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    return np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64), np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of weighted bytes along the last axis, and what takes a place's weight away.

    Two sums and one product give the hash of any run of bytes, wherever it stands.
    """
    n = data.shape[-1]
    values, powers, inverse = _weights(1 << int(n).bit_length())
    sums = np.zeros((*data.shape[:-1], n + 1), np.uint64)
    np.cumsum(values[data] * powers[:n], axis=-1, out=sums[..., 1:])
    return sums, inverse


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` neighbouring values."""
    span = 1
    while 2 * span <= n:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (n - span)], values[n - span:]) if n > span else values


def _ranges(data: np.ndarray, offsets: np.ndarray, at: int, size: int) -> tuple[np.ndarray, ...]:
    """Windows that begin in one chunk of a row of texts, taken together around their gram of smallest hash.

    Gives the first window's start, the number of windows, the gram's distance from the first start, and hashes
    of the gram and of all bytes that the windows cover.
    """
    part = data[at:at + CHUNK + size - 1]
    texts = slice(max(0, int(np.searchsorted(offsets, at, "right")) - 1), int(np.searchsorted(offsets, at + len(part), "left")))
    ends = np.clip(offsets[texts.start + 1:texts.stop + 1] - at, 0, len(part))
    room = np.repeat(ends, np.diff(np.concatenate([[0], ends]))) - np.arange(len(part))
    starts = np.flatnonzero(room[:max(0, len(part) - size + 1)] >= size)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    sums, inverse = _sums(part)
    n = len(part) - GRAM + 1
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:n])
    gram = (_lowest((grams & ~PLACE) | np.arange(n, dtype=np.uint64), size - GRAM + 1)[starts] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    lo, gram, count = starts[first], gram[first], np.diff(np.concatenate([first, [len(starts)]]))
    covered = (sums[lo + count + size - 1] - sums[lo]) * inverse[lo]
    return lo + at, count, gram - lo, grams[gram].view(np.int64), mix(covered + mix(((gram - lo) * size + count).astype(np.uint64))).view(np.int64)


def _merged(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans in order, with those that overlap as one."""
    if not len(lo):
        return lo, hi
    order = np.argsort(lo, kind="stable")
    lo, reach = lo[order], np.maximum.accumulate(hi[order])
    new = np.flatnonzero(np.concatenate([[True], lo[1:] >= reach[:-1]]))
    return lo[new], reach[np.concatenate([new[1:] - 1, [len(lo) - 1]])]


def _first_pass(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of windows with their gram as key; those that repeat within a text's chunk come as spans without a key."""
    for batch in batches:
        for first, last in slices(batch.column("text")):
            rows = batch.slice(first, last - first)
            data, offsets = text_bytes(rows.column("text"))
            for at in range(0, len(data), CHUNK):
                lo, count, gram, key, covered = _ranges(data, offsets, at, size)
                text = np.searchsorted(offsets, lo, "right") - 1
                once = np.zeros(len(lo), bool)
                once[np.unique(covered ^ mix(text.astype(np.uint64)).view(np.int64), return_index=True)[1]] = True
                begin, end = _merged(lo[~once], (lo + count + size - 1)[~once])
                known = np.searchsorted(offsets, begin, "right") - 1
                text, start = np.concatenate([text[once], known]), np.concatenate([lo[once], begin])
                gone = np.arange(len(text)) >= once.sum()
                pad = np.zeros(len(begin), np.int64)
                columns = [np.concatenate([count[once], end - begin - size + 1]), np.concatenate([gram[once], pad]), np.concatenate([key[once], pad]), np.concatenate([covered[once], pad])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc").take(pa.array(text)), rows.column("tie").take(pa.array(text)), pa.array(start - offsets[text]), pa.array(columns[0]), pa.array(columns[1]),
                     pa.array(columns[2], mask=gone), pa.array(columns[3], mask=gone)], names=["doc", "tie", "at", "n", "gram", "key", "covered"])


def _second_pass(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Up to :data:`CELL` neighbouring windows a row, keyed by the bytes they share.

    ``covered`` has the other bytes, from before and after those, behind a byte with the number of the former.
    Window i of a row holds the bytes from i on, as many as all shared ones leave.
    """
    width = 2 * size - GRAM                                  # bytes that the windows around one gram can cover
    for batch in batches:
        for row in range(len(batch)):
            data, offsets = text_bytes(batch.column("text").slice(row, 1))
            asked = batch.column("asked").slice(row, 1).flatten()
            starts, counts, grams = (asked.field(k).to_numpy() for k in range(3))
            for i in range(0, len(starts), 4096):
                at, n, gram = starts[i:i + 4096], counts[i:i + 4096], grams[i:i + 4096]
                piece = data[np.minimum(at[:, None] + np.arange(width), len(data) - 1)]
                sums, inverse = _sums(piece)
                r = np.repeat(np.arange(len(at)), n)
                window = np.arange(len(r)) - np.repeat(np.cumsum(n) - n, n)
                cell = (gram[r] - window) // CELL
                first = np.flatnonzero(np.concatenate([[True], (r[1:] != r[:-1]) | (cell[1:] != cell[:-1])]))
                many = np.diff(np.concatenate([first, [len(r)]]))
                r, lo, cell = r[first], window[first], cell[first]
                begin, end = gram[r] - cell * CELL, gram[r] - np.minimum(cell * CELL + CELL - 1, size - GRAM) + size
                key = mix((sums[r, end] - sums[r, begin]) * inverse[begin] + mix(cell.astype(np.uint64)))
                before = begin - lo
                sizes = 1 + before + (lo + many + size - 1 - end)
                edges = np.concatenate([[0], np.cumsum(sizes)])
                of, place = np.repeat(np.arange(len(r)), sizes), np.arange(edges[-1]) - np.repeat(edges[:-1], sizes) - 1
                place = place + np.where(place < before[of], lo[of], end[of] - before[of])
                covered = piece[r[of], place]
                covered[edges[:-1]] = before
                same = lambda name: pa.array(np.full(len(r), batch.column(name)[row].as_py()))
                covered = pa.Array.from_buffers(pa.binary(), len(r), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(covered)])
                yield pa.RecordBatch.from_arrays([same("doc"), same("tie").cast(pa.int32()), pa.array(at[r] + lo), pa.array(many), pa.array(key.view(np.int64)), covered],
                                                 names=["doc", "tie", "at", "n", "key", "covered"])


def _sorted_out(rows: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Spans that an earlier row with the same bytes repeats, and the rows that the next pass has to tell apart.

    The latter are the earliest rows with their bytes, where other bytes have the same key.
    """
    more = [c for c in rows.columns if c not in ("doc", "tie", "at", "key", "covered")]
    firsts = settle(rows.groupBy("key", "covered").agg(F.min(F.struct("doc", "tie", "at", *more)).alias("first"), F.count("*").alias("times")), "passages")
    again = firsts.where("times > 1").select(F.col("key").alias("_key"), F.col("covered").alias("_covered"), F.struct("first.doc", "first.tie", "first.at").alias("_first"))
    gone = likely_in(rows, F.xxhash64("key", "covered"), again.select(F.xxhash64("_key", "_covered")))
    gone = gone.join(again, (F.col("key") == F.col("_key")) & (F.col("covered") == F.col("_covered"))).where(F.struct("doc", "tie", "at") != F.col("_first"))
    mixed = settle(firsts.groupBy(F.col("key").alias("_key")).count().where("count > 1").select("_key"), "grams")
    left = likely_in(firsts, F.col("key"), mixed).join(mixed, F.col("key") == F.col("_key")).select("key", "covered", "first.*")
    return gone.select("doc", "tie", F.col("at").alias("start"), (F.col("at") + F.col("n") + size - 1).alias("stop")), left


def _cut(batches: Iterator[pa.RecordBatch], text_col: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """The spans of each text in order and apart, and the bytes outside them."""
    for batch in batches:
        for first, last in slices(batch.column(text_col)):
            rows, repeats, kept = batch.slice(first, last - first), [], []
            data, offsets = text_bytes(rows.column(text_col))
            spans = rows.column("_spans")
            for row, (lo, hi) in enumerate(zip(offsets, offsets[1:])):
                if not spans[row].is_valid:
                    repeats.append([])
                    kept.append(data[lo:hi].tobytes())
                    continue
                own = spans.slice(row, 1).flatten()
                depth = np.zeros(hi - lo + 1, np.int32)
                np.add.at(depth, own.field(0).to_numpy(), 1)
                np.add.at(depth, own.field(1).to_numpy(), -1)
                gone = np.cumsum(depth[:-1]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
                repeats.append([{"start": a, "stop": b} for a, b in edges.tolist()])
                kept.append(data[lo:hi][~gone].tobytes())
            yield pa.RecordBatch.from_arrays([*rows.select(names).columns, pa.array(repeats, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
                                             names=[*names, "repeats", "kept_bytes"])


def remove_repeats(docs: DataFrame, size: int = 100, text_col: str = "text") -> DataFrame:
    """Add the spans of each text that repeat earlier text, and what is left without them.

    ``repeats`` has the spans, in UTF-8 bytes, that windows of ``size`` bytes cover which also begin earlier: in a
    document with a smaller ``doc_id``, or before in the same one.  Windows may overlap and never cross documents;
    spans are in order and apart.  ``kept_bytes`` has the other bytes; a cut may fall inside a character.  Null texts count
    as empty, and those shorter than ``size`` stay whole.  ``doc_id`` is an integer; documents without one come
    last, and those that share one are ordered by a hash of their text.  Rows that repeat a ``doc_id`` with its text
    are one document with one result.  Columns with the names of the new ones are replaced.
    """
    if size < GRAM + CELL:
        raise ValueError(f"size must be at least {GRAM + CELL}")
    ship_package(docs.sparkSession)
    docs = without(docs, ["repeats", "kept_bytes"])
    names = docs.columns
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.hash(text_col).alias("tie"), F.col(text_col).alias("text")).where(F.octet_length("text") >= size)

    rows = texts.mapInArrow(lambda b: _first_pass(b, size), f"{PLACES}, gram long, key long, covered long")
    shared = settle(rows.where("key is not null").groupBy("key").count().where("count > 1").select("key"), "grams")
    met = settle(mark_likely(rows, F.col("key"), shared, "met").where("met or key is null").drop("met"), "passages")
    spans = met.where("key is null").select("doc", "tie", F.col("at").alias("start"), (F.col("at") + F.col("n") + size - 1).alias("stop"))
    gone, left = _sorted_out(met.where("key is not null"), size)
    spans = spans.unionAll(gone)

    asked = left.groupBy(F.col("doc").alias("_doc"), F.col("tie").alias("_tie")).agg(F.collect_list(F.struct("at", "n", "gram")).alias("asked"))
    asked = settle(asked, "passages")
    asked = likely_in(texts, F.xxhash64("doc", "tie"), asked.select(F.xxhash64("_doc", "_tie"))).join(asked, (F.col("doc") == F.col("_doc")) & (F.col("tie") == F.col("_tie"))).select("doc", "tie", "text", "asked")
    cells = settle(asked.mapInArrow(lambda b: _second_pass(b, size), f"{PLACES}, key long, covered binary"), "passages")
    gone, left = _sorted_out(cells, size)
    spans = spans.unionAll(gone)

    before = F.conv(F.hex(F.substring("covered", 1, 1)), 16, 10).cast("int") - F.col("i")
    own = F.substring("covered", F.col("i") + 2, F.octet_length("covered") - F.col("n").cast("int"))
    single = left.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
    single = single.select("doc", "tie", (F.col("at") + F.col("i")).alias("at"), F.lit(1).cast("long").alias("n"), F.xxhash64("key", before, own).alias("key"), F.lit(0).alias("covered"))
    spans = spans.unionAll(_sorted_out(single, size)[0])

    spans = settle(spans.groupBy(F.col("doc").alias("_doc"), F.col("tie").alias("_tie")).agg(F.collect_list(F.struct("start", "stop")).alias("_spans")), "spans")
    docs = docs.withColumn("_d", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))).withColumn("_t", F.hash(text_col))
    docs = mark_likely(docs, F.xxhash64("_d", "_t"), spans.select(F.xxhash64("_doc", "_tie")), "_cut")
    # Only texts with repeats meet their spans; the others are whole and stay where they are.
    found = docs.where("_cut").join(spans, (F.col("_d") == F.col("_doc")) & (F.col("_t") == F.col("_tie")), "left").select(*names, "_spans")
    new = StructType.fromDDL("repeats array<struct<start: long, stop: long>>, kept_bytes binary").fields
    found = found.mapInArrow(lambda b: _cut(b, text_col, names), StructType(found.drop("_spans").schema.fields + new))
    whole = docs.where("not _cut").select(*names, F.array().cast(new[0].dataType).alias("repeats"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("kept_bytes"))
    return found.unionAll(whole)
