"""Find benchmark passages in training documents, and take out the passages or the documents.

The benchmark's word windows are hashed into a set that every task gets by broadcast.  A document is
read once, whole: its own windows are looked up in the set and each hit is compared word by word, so
a chance collision of hashes never counts.  Nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import ALPHANUMERIC, LOWER, Words, find_words, windows
from sightline.llm.frames import settle, with_results

#: Words of benchmark text broadcast at a time (about 100 bytes each in a task's memory).
BLOCK_WORDS = 2_000_000

RESULTS = "n_words long, hit_spans array<struct<start:int,end:int>>, n_hit long, item_ids array<string>"


def _spoken(words: Words, at: int, size: int) -> bytes:
    """The words of a window in lower case with one blank between them."""
    return b" ".join(LOWER[words.data[s:e]].tobytes() for s, e in zip(words.starts[at:at + size], words.ends[at:at + size]))


class PassageSet:
    """Windows of benchmark items by hash, for each window size in use."""

    def __init__(self, item_ids: list, texts: list, window: int):
        words = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        counts = np.diff(words.first)
        self.by_size: dict[int, tuple] = {}
        found: dict[int, dict[int, dict[bytes, set]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for size in sorted({min(int(n), window) for n in counts if n}):
            hashes, starts = windows(words, size)
            item = np.searchsorted(words.first, starts, "right") - 1
            for h, at, i in zip(hashes.tolist(), starts, item):
                if min(counts[i], window) == size:  # an item is cut into windows of one size only
                    found[size][h][_spoken(words, at, size)].add(str(item_ids[i]))
        for size, passages in found.items():
            keys = np.sort(np.fromiter(passages, np.uint64, len(passages)))
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> np.uint64(44)] = True
            self.by_size[size] = keys, maybe, {h: dict(p) for h, p in passages.items()}

    def search(self, words: Words) -> list[tuple[int, int, set]]:
        """Confirmed hits: first word, number of words and the items that hold the passage."""
        hits = []
        for size, (keys, maybe, passages) in self.by_size.items():
            hashes, starts = windows(words, size)
            near = np.flatnonzero(maybe[hashes >> np.uint64(44)])
            near = near[keys[np.minimum(np.searchsorted(keys, hashes[near]), len(keys) - 1)] == hashes[near]]
            for h, at in zip(hashes[near].tolist(), starts[near].tolist()):
                items = passages[h].get(_spoken(words, at, size))
                if items:
                    hits.append((at, size, items))
        return hits


def _search_batch(batch: pa.RecordBatch, text_col: str, passages: PassageSet, earlier: bool) -> list:
    words = find_words(batch.column(text_col), ALPHANUMERIC)
    n = len(batch)
    hit = np.zeros(len(words.starts) + 1, np.int64)
    items: dict[int, set] = defaultdict(set)
    for at, size, found in passages.search(words):
        hit[at] += 1
        hit[at + size] -= 1
        items[int(np.searchsorted(words.first, at, "right")) - 1] |= found
    hit = np.cumsum(hit[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(hit)])
    if earlier:  # hits of the blocks of benchmark items that were searched before
        for i, found in enumerate(batch.column("_items").to_pylist()):
            items[i] |= set(found or ())
        for i, spans in enumerate(batch.column("_hits").to_pylist()):
            for s in spans or ():
                hit[words.first[i] + s["start"]:words.first[i] + s["end"]] = True
        offsets = np.concatenate([[0], np.cumsum(hit)])
    spans = []
    for i in range(n):
        lo, hi = words.first[i], words.first[i + 1]
        own = np.flatnonzero(np.diff(np.concatenate([[0], hit[lo:hi].astype(np.int8), [0]]))) if offsets[hi] > offsets[lo] else ()
        spans.append([{"start": int(a), "end": int(b)} for a, b in zip(own[::2], own[1::2])])
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(np.diff(words.first), pa.int64()), pa.array(spans, span),
            pa.array(offsets[words.first[1:]] - offsets[words.first[:-1]], pa.int64()),
            pa.array([sorted(items.get(i, ())) for i in range(n)], pa.list_(pa.string()))]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each document with the words that also stand in a benchmark item, in the same order, ``window`` at a time.

    Words are runs of letters and digits, A-Z read as a-z.  An item shorter than the window counts as one
    window.  Adds ``n_words``, ``hit_spans`` (word positions, end exclusive, joined where windows overlap),
    ``n_hit`` (words in them) and ``item_ids`` (sorted as text); columns of these names are replaced.
    Null or empty texts and items have no words and never match; repeated documents are each reported.

    Items are broadcast ``block_words`` words at a time.  A benchmark within that bound, the usual case,
    takes one pass over the documents; a larger one takes a pass for each block, with equal results.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(total // (4 * block_words)) + 1
    out = docs
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        passages = spark.sparkContext.broadcast(PassageSet([r.item for r in rows], [r.text for r in rows], window))
        if k:
            out = settle(out.withColumnsRenamed({"hit_spans": "_hits", "item_ids": "_items"}), "passages")
        out = with_results(out, text_col, RESULTS, lambda b, p=passages, e=k > 0: _search_batch(b, text_col, p.value, e)).drop("_hits", "_items")
    return out


def _cut_batch(batch: pa.RecordBatch, text_col: str) -> list:
    words = find_words(batch.column(text_col), ALPHANUMERIC)
    out = []
    for i, (text, spans) in enumerate(zip(batch.column(text_col).to_pylist(), batch.column("hit_spans").to_pylist())):
        if spans:
            raw = text.encode()
            base = int(words.starts[words.first[i]]) - _lead(raw)  # where the text begins in the batch
            kept, at = [], 0
            for s in spans:
                kept.append(raw[at:words.starts[words.first[i] + s["start"]] - base])
                at = int(words.ends[words.first[i] + s["end"] - 1]) - base
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return [pa.array(out, pa.string())]


def _lead(raw: bytes) -> int:
    """Bytes before the first word."""
    return int(np.argmax(ALPHANUMERIC[np.frombuffer(raw, np.uint8)]))


def remove_passages(found: DataFrame, text_col: str = "text", most_hit: float = 0.5) -> DataFrame:
    """Take benchmark passages out of the output of :func:`find_passages`.

    A document with more than ``most_hit`` of its words in such passages goes as a whole; from others only
    the hit words go, with what stands between them.  Documents without hits stay as they are.
    """
    kept = found.where((F.col("n_hit") == 0) | (F.col("n_hit") <= most_hit * F.col("n_words")))
    cut = with_results(kept, text_col, "_cut string", lambda b: _cut_batch(b, text_col))
    return cut.withColumn(text_col, F.col("_cut")).select(found.columns)
