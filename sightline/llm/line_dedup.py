"""Take lines out of documents that repeat an earlier line, word for word or with a few letters changed.

Lines within ``most`` edits share at least one of ``most + 1`` equal segments, since each edit can spoil only
one.  Every line is indexed by its segments and probes the places where a segment of a slightly shorter or
equally long line can lie.  Lines that meet are compared by a banded edit distance.

Short lines may differ by one edit.  Their segments would be too common, so they are indexed by what is left
without one character, and where it stood: lines that share such a key are one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import mix, slices, text_bytes
from sightline.llm.edit_distance import within
from sightline.llm.frames import likely_in, settle, without
from sightline.llm.graph import components
from sightline.session import ship_package

#: Lines of a bucket that a task compares at a time.
BLOCK = 1024
#: Odd number whose powers weigh the characters of a line.
BASE = 0xD6E8FEB86659FD93
#: Lines of fewer characters are different lines if one character differs.
FEW_CHARS = 8


def _segment(length: np.ndarray, k: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (from 0) and size of segment k of indexed lines; later segments take what is left over."""
    small, large = np.divmod(length, parts)
    return small * k + np.maximum(0, k - (parts - large)), small + (k >= parts - large)


def _sums(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line begins, sums of weighted characters up to each place, and what takes a place's weight away."""
    data, offsets = text_bytes(lines)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    powers, inverse = (np.full(len(chars) + 1, x % (1 << 64), np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(chars.astype(np.uint64)) * powers[:-1], dtype=np.uint64)])
    return begins, sums, inverse


def line_keys(lines: pa.Array, most: int) -> np.ndarray:
    """Hashes of (indexed length, segment, content) under which each line is indexed or probes, one row a line.

    Sums of weighted characters from the batch's start give the hash of any segment by one subtraction.
    """
    begins, sums, inverse = _sums(lines)
    start, stop, parts, keys = begins[:-1], begins[1:], most + 1, []
    for shorter in range(most + 1):
        other = np.maximum(0, stop - start - shorter)
        for k in range(parts):
            begin, size = _segment(other, k, parts)
            # A shift beyond these leaves more edits on one side of the segment than are left for it.
            for shift in range(max(-k, shorter - (most - k)), min(k, shorter + (most - k)) + 1):
                lo = np.clip(start + begin + shift, start, stop)
                hi = np.minimum(lo + size, stop)
                keys.append(mix((sums[hi] - sums[lo]) * inverse[lo] + mix((other * parts + k).astype(np.uint64))))
    return np.column_stack(keys).view(np.int64)


def gap_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of (line without one character, its place) and of (line, place where one may be missing).

    Also gives the offsets of each line's keys.  Two lines share a key only if one edit or none lies between them.
    """
    begins, sums, inverse = _sums(lines)
    size = np.diff(begins)
    offsets = np.concatenate([[0], np.cumsum(2 * size + 1)])
    line = np.repeat(np.arange(len(size)), 2 * size + 1)
    at = np.arange(offsets[-1]) - offsets[line]
    whole = at >= size[line]                       # the first keys leave a character out, the others none
    place = at - size[line] * whole
    start, stop, gap = begins[line], begins[line + 1], begins[line] + place
    after = gap + ~whole
    rest = (sums[gap] - sums[start]) * inverse[start] + (sums[stop] - sums[after]) * inverse[start + ~whole]
    return mix(rest + mix(((size[line] - ~whole) * (1 << 20) + place).astype(np.uint64))).view(np.int64), offsets


def _keyed(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """``node`` and its ``keys``; lines that repeat within a batch are taken once."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column("node").to_numpy(), return_index=True)[1]))
        for lo, hi in slices(batch.column("line")):
            part = batch.slice(lo, hi - lo)
            keys = line_keys(part.column("line"), most)
            offsets = pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], names=["node", "keys"])


def _same_bucket(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links inside each run of rows with equal keys: enough to connect all lines that edits connect."""
    now, groups, links = None, [], []
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "i", "j", "own", "node", "line")]
        for key, i, j, own, node, line in zip(*columns):
            if (key, i, j) != now:
                now, groups = (key, i, j), []
            met = []
            for g in groups:
                for other_own, other, text in g:
                    # Two lines of one block meet in the block's own task.
                    if (i == j or own != other_own) and within(line, text, most):
                        links.append((node, other))
                        met.append(g)
                        break
            groups = [g for g in groups if not any(g is m for m in met)] + [[x for m in met for x in m] + [(own, node, line)]]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])
        links = []


def similar_lines(lines: DataFrame, most: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all lines within ``most`` edits of each other, through others or directly.

    ``lines`` has ``node`` (a key of the line's text) and ``line``; repeated rows are one line.
    """
    ship_package(lines.sparkSession)
    keys = settle(lines.select("node", "line").mapInArrow(lambda b: _keyed(b, most), "node long, keys array<long>"), "keys")
    keyed = keys.select("node", F.explode("keys").alias("key"))
    shared = settle(keyed.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi"), F.count("*").alias("n"))
                    .where("lo <> hi").select(F.col("key").alias("_key"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "buckets")
    met = likely_in(keyed, F.col("key"), shared.select("_key")).distinct().join(shared, F.col("key") == F.col("_key"))
    met = settle(met.select("key", F.col("node").alias("_node"), "blocks"), "buckets")
    texts = likely_in(lines, F.col("node"), met.select("_node")).groupBy("node").agg(F.first("line").alias("line"))
    rows = met.join(texts, F.col("node") == F.col("_node")).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "line")
    dealt = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "node")
    return dealt.mapInArrow(lambda b: _same_bucket(b, most), "a long, b long").distinct()


def _gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node`` and its ``keys`` for short lines; lines that repeat within a batch are taken once."""
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch.column("node").to_numpy(), return_index=True)[1]))
        keys, offsets = gap_keys(batch.column("line"))
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys))], names=["node", "keys"])


def similar_short_lines(lines: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all lines within one edit of each other; for lines of a few dozen characters."""
    ship_package(lines.sparkSession)
    keys = settle(lines.select("node", "line").mapInArrow(_gaps, "node long, keys array<long>"), "keys")
    keyed = keys.select("node", F.explode("keys").alias("key"))
    shared = settle(keyed.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi").select(F.col("key").alias("_key"), "lo"), "buckets")
    met = likely_in(keyed, F.col("key"), shared.select("_key")).join(shared, F.col("key") == F.col("_key"))
    return met.where("node <> lo").select(F.col("node").alias("a"), F.col("lo").alias("b")).distinct()


def _cut(text: Column, gone: Column) -> Column:
    """``text`` without the lines at the places in ``gone``; empty if only blank lines are left."""
    def rest(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n")

    # The split text is handed on as the one element of an array, so that it is split once and not per line.
    cut = F.transform(F.array(F.split(text, "\n")), rest)[0]
    return F.when(gone.isNull(), text).otherwise(F.transform(F.array(cut), lambda c: F.when(F.trim(c, F.lit(" \t\r\x0b\x0c\n")) == "", "").otherwise(c))[0])


def remove_repeated_lines(docs: DataFrame, most: int = 2, least_chars: int = 32, text_col: str = "text") -> DataFrame:
    """Every document with only those lines that no earlier line is like; adds ``n_removed_lines``.

    Lines are compared without white space around them.  Equal lines always count as repeats; lines of at
    least ``least_chars`` characters also do within ``most`` edits, shorter ones from :data:`FEW_CHARS` on within
    one, or if other lines connect them so.  The shorter of two lines decides.  Of each such group the first line stays, by ``doc_id`` and place in the text.  Blank lines stay, but a text
    left with nothing else becomes empty.  Null texts stay null.  Rows that repeat a ``doc_id`` with its text
    are the same document; those that share only the ``doc_id`` are documents of their own, in order of a hash of
    their text.  Documents without ``doc_id`` come last.  ``n_removed_lines`` replaces a column of that name.

    Lines are known by 64-bit hashes in links and by 128 bits where equal ones are counted.
    """
    edge = F.lit(" \t\r\x0b\x0c")
    # Trimmed before they are exploded: a column made afterwards would be trimmed again at each use.
    trimmed = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.trim(line, edge))
    every = docs.select("doc_id", F.hash(text_col).alias("tie"), F.posexplode(trimmed).alias("at", "line")).where("line <> ''")
    spots = settle(every.select("doc_id", "tie", "at", F.xxhash64("line").alias("node"), F.xxhash64(F.lit(1), "line").alias("check")), "lines")
    long = every.where(F.length("line") >= least_chars).select(F.xxhash64("line").alias("node"), "line")
    links = similar_lines(long, most)
    if most:
        # Lines of just ``least_chars`` characters may be one longer than a short line.
        short = every.where(F.length("line").between(FEW_CHARS, least_chars)).select(F.xxhash64("line").alias("node"), "line")
        links = links.unionAll(similar_short_lines(short))
    groups = components(links).select(F.col("id").alias("_id"), "component")

    place = F.struct(F.col("doc_id").isNull(), "doc_id", "tie", "at")
    lines = spots.groupBy("node", "check").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    named = lines.join(groups, F.col("node") == F.col("_id"), "left").where("n > 1 or component is not null")
    repeated = settle(named.select("node", "check", "first", F.coalesce("component", "node").alias("group"), F.when(F.col("component").isNull(), F.col("check")).alias("alone")), "repeats")
    best = repeated.groupBy("group", "alone").agg(F.min("first").alias("kept")).select(F.col("group").alias("_group"), F.col("alone").alias("_alone"), "kept")
    winners = repeated.join(best, (F.col("group") == F.col("_group")) & F.col("alone").eqNullSafe(F.col("_alone"))).select(F.col("node").alias("_node"), F.col("check").alias("_check"), "kept")
    met = likely_in(spots, F.col("node"), repeated.select("node")).join(winners, (F.col("node") == F.col("_node")) & (F.col("check") == F.col("_check")))
    gone = met.where(place != F.col("kept")).groupBy(F.col("doc_id").alias("_doc"), F.col("tie").alias("_tie")).agg(F.collect_set("at").alias("_gone"))

    rows = without(docs, ["n_removed_lines"])
    rows = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash(text_col) == F.col("_tie")), "left")
    cut = _cut(F.col(f"`{text_col}`"), F.col("_gone"))
    return rows.select(*[cut.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_removed_lines"],
                       F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed_lines"))
