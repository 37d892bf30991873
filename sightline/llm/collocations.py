"""Mine phrases whose words belong together, from subtrees of a suffix tree that fit in memory.

Every word begins a suffix: the word and the next ones of its piece, up to ``most_words``.  The tree of all suffixes
holds the count of every phrase, but no machine could hold the tree.  So it is cut into groups of subtrees:

1. Word prefixes are counted, and put together into groups of about :data:`BUDGET` suffixes.  A prefix that is
   too frequent for one group is made longer by a word, and its longer prefixes are grouped in turn.
2. The texts are read once more.  Each suffix goes to the group of its prefix; equal ones travel as one, with a count.
3. Every group builds its subtrees on its own, cut off at ``most_words``, and reads the count of each phrase
   as the total of the leaves below it.

Words are known by 64-bit hashes of language and word until the phrases are named.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sightline.llm.arrays import byte_class, find_words, mix, slices
from sightline.llm.frames import settle
from sightline.session import ship_package

#: Suffixes in a group of subtrees, at 32 bytes each while the group is worked on.
BUDGET = 1_000_000
#: Bytes that end a piece: punctuation marks and line ends.
ENDS = byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
WORD = ~ENDS & ~byte_class((0x20, 0x20), (0x09, 0x09))
#: Words of a phrase at most; packed suffixes have as many keys.
DEPTH = 3


class Groups(NamedTuple):
    """Which group each prefix belongs to, by length of the prefix.

    ``slots[k]`` has a group for every slot of hashed prefixes of k + 1 words, and ``heavy[k]`` the sorted prefixes
    of k + 1 words that are too frequent for one group.  Suffixes that are heavy at full depth are spread by their hash.
    """

    slots: list[np.ndarray]
    heavy: list[np.ndarray]
    count: int


def _suffixes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each word and the ones after it in its piece (0 where the piece has ended), and the row of each word."""
    words = find_words(batch.column("text"), WORD)
    row = np.repeat(np.arange(len(batch)), np.diff(words.first))
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([int(pd.util.hash_array(np.array([x], object))[0]) for x in langs.dictionary.to_pylist()] or [0], np.uint64)
    key = mix(words.hashes ^ salt[langs.indices.to_numpy()[row]]) | np.uint64(1)
    piece = np.cumsum(ENDS[words.data], dtype=np.int64)[words.starts] if len(row) else row
    keys = np.zeros((len(key), DEPTH), np.uint64)
    keys[:, 0] = key
    for k in range(1, DEPTH):
        same = (piece[k:] == piece[:-k]) & (row[k:] == row[:-k])
        keys[:-k, k][same] = key[k:][same]
    return keys, row


def _prefix(keys: np.ndarray, n: int) -> np.ndarray:
    """One key for the first ``n`` words of each suffix."""
    found = keys[:, 0]
    for k in range(1, n):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + keys[:, k])
    return found


def _isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's words with their keys and counts, one row for a word and a slice of the texts."""
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            part = batch.slice(lo, hi - lo)
            keys, row = _suffixes(part)
            key, at, n = np.unique(keys[:, 0], return_index=True, return_counts=True)
            words = find_words(part.column("text"), WORD)
            text = [words.text(i).lower().decode() for i in at]
            yield pa.RecordBatch.from_arrays([part.column("lang").take(pa.array(row[at])), pa.array(key.view(np.int64)), pa.array(text, pa.string()), pa.array(n)], names=["lang", "key", "word", "n"])


def _count_prefixes(batches: Iterator[pa.RecordBatch], size: int, heavy: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the prefixes of ``size`` words that make a heavy prefix longer."""
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            keys, _ = _suffixes(batch.slice(lo, hi - lo))
            key, n = np.unique(_prefix(keys[_isin(_prefix(keys, size - 1), heavy)], size), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])


def _packed(counts: DataFrame, budget: int, first: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Groups for prefixes with their counts (``key``, ``n``): a group for each slot, the heavy prefixes, and the next free group.

    Neighbouring slots share a group until it is full.  There are about eight slots to a group, so the numbers that
    reach the driver are few: slots and heavy prefixes both depend on the number of groups alone.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    size = 1 << max(6, int(8 * total / budget).bit_length())
    heavy = np.sort(np.array([r.key for r in counts.where(F.col("n") > budget).select("key").collect()], np.int64).view(np.uint64))
    rows = counts.where(F.col("n") <= budget).groupBy(F.col("key").bitwiseAND(F.lit(2 * size - 2).cast("long")).alias("slot")).agg(F.sum("n").alias("n")).collect()
    weight = np.zeros(size, np.int64)
    for r in rows:
        weight[r.slot // 2] = r.n
    groups, load = np.zeros(size, np.int32), 0
    for i, n in enumerate(weight.tolist()):
        if load and load + n > budget:
            first, load = first + 1, 0
        load, groups[i] = load + n, first
    return groups, heavy, first + 1


def _divide(texts: DataFrame, words: DataFrame, budget: int) -> Groups:
    """Group word prefixes by memory budget, longer ones where shorter ones are too frequent."""
    slots, heavy, count = [], [], 0
    counts = words.select("key", "n")
    for size in range(1, DEPTH):
        groups, large, count = _packed(counts, budget, count)
        slots.append(groups)
        heavy.append(large)
        if not len(large):
            break
        if size + 1 < DEPTH:
            longer = texts.mapInArrow(lambda b, n=size + 1, h=large: _count_prefixes(b, n, h), "key long, n long")
            counts = settle(longer.groupBy("key").agg(F.sum("n").alias("n")), "prefixes")
    return Groups(slots, heavy, count)


def _group_of(keys: np.ndarray, groups: Groups) -> np.ndarray:
    """The group of each suffix."""
    found, open_ = np.zeros(len(keys), np.int32), np.arange(len(keys))
    for k, (slots, heavy) in enumerate(zip(groups.slots, groups.heavy)):
        prefix = _prefix(keys[open_], k + 1)
        found[open_] = slots[((prefix >> np.uint64(1)) & np.uint64(len(slots) - 1)).astype(np.int64)]
        open_ = open_[_isin(prefix, heavy)]
    found[open_] = (_prefix(keys[open_], DEPTH) % np.uint64(groups.count)).astype(np.int32)
    return found


def _leaves(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes in order, and their totals."""
    order = np.lexsort(keys.T[::-1])
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def _send(batches: Iterator[pa.RecordBatch], groups: Groups, held: int) -> Iterator[pa.RecordBatch]:
    """Packed suffixes for each group: distinct ones of up to about ``held`` words, column by column and compressed."""
    def packs(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(parts)
        keys, n = _leaves(keys, np.ones(len(keys), np.int64))
        group = _group_of(keys, groups)
        order = np.argsort(group, kind="stable")
        names, first = np.unique(group[order], return_index=True)
        data = []
        for at in np.split(order, first[1:]):
            columns = np.concatenate([*keys[at].T, n[at].view(np.uint64)])
            data.append(pa.compress(columns.tobytes(), "zstd", asbytes=True))
        return pa.RecordBatch.from_arrays([pa.array(names), pa.array(np.diff(np.concatenate([first, [len(order)]]))), pa.array(data, pa.binary())], names=["group", "size", "data"])

    parts, many = [], 0
    for batch in batches:
        for lo, hi in slices(batch.column("text")):
            keys, _ = _suffixes(batch.slice(lo, hi - lo))
            parts, many = [*parts, keys], many + len(keys)
            if many >= held:
                yield packs(parts)
                parts, many = [], 0
    if many:
        yield packs(parts)


def _count_phrases(packed: pd.DataFrame, heavy: np.ndarray, least: int) -> pd.DataFrame:
    """Build a group's subtrees and read the phrases of two and more words that are frequent enough.

    The leaves in order are the tree: a node's phrase is what neighbouring leaves share.  Phrases with a heavy
    prefix have leaves in several groups, so their counts are parts and none is left out here.
    """
    parts = [np.frombuffer(pa.decompress(d, decompressed_size=int(n) * 8 * (DEPTH + 1), codec="zstd", asbytes=True), np.uint64).reshape(DEPTH + 1, -1) for n, d in zip(packed["size"], packed["data"])]
    rows = np.concatenate(parts, axis=1)
    keys, n = _leaves(rows[:DEPTH].T, rows[DEPTH].view(np.int64))
    found = []
    for size in range(2, DEPTH + 1):
        inside = keys[:, size - 1] != 0
        own, totals = keys[inside, :size], n[inside]
        if not len(own):
            continue
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]).any(axis=1)]))
        own, totals = own[first], np.add.reduceat(totals, first)
        frequent = (totals >= least) | (_isin(_prefix(own, size), heavy) if size < DEPTH else False)
        columns = np.zeros((frequent.sum(), DEPTH), np.uint64)
        columns[:, :size] = own[frequent]
        found.append(np.column_stack([columns.view(np.int64), totals[frequent]]))
    return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, DEPTH + 1), np.int64), columns=["w1", "w2", "w3", "a"])


def phrase_counts(texts: DataFrame, words: DataFrame, least: int, budget: int = BUDGET) -> DataFrame:
    """Counts ``a`` of all phrases of two and three words (keys ``w1``, ``w2``, ``w3``, the last 0 if there is none) that occur ``least`` times."""
    groups = _divide(texts, words, budget)
    heavy = groups.heavy[1] if len(groups.heavy) > 1 else np.zeros(0, np.uint64)
    sent = texts.mapInArrow(lambda b: _send(b, groups, budget), "group int, size long, data binary")
    found = sent.groupBy("group").applyInPandas(lambda p: _count_phrases(p, heavy, least), "w1 long, w2 long, w3 long, a long")
    return found.groupBy("w1", "w2", "w3").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _score(a: Column, l: Column, r: Column) -> Column:
    """1,000,000 a² / (l r) rounded down, exact also where the products pass 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", (wide(a) * wide(a)).cast("decimal(38,0)") * F.lit(1000000).cast("decimal(7,0)"), (wide(l) * wide(r)).cast("decimal(38,0)"))


def find_collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000, text_col: str = "text", budget: int = BUDGET) -> DataFrame:
    """The phrases of each language whose words occur together most, for how often they occur at all.

    A-Z count as a-z.  Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and those into words at blanks
    and tabs.  Phrases have two or three words of one piece and occur ``a`` >= ``least`` times.  Cut in two, a
    phrase has a first part that occurs ``l`` times and a rest that occurs ``r`` times; ``score`` is
    1,000,000 a² / (l r), rounded down, at the cut where it is lowest (the first such cut).  A phrase is left out if a
    longer one that holds it occurs at least ``inside_percent`` percent as often.  The ``top`` best phrases of each
    language are returned by ``rank``, ties by higher ``a`` and then by phrase; ``n`` counts the language's words.
    Documents without a language are one language, ``und``; null and empty texts have no words.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text")).where("text <> ''")
    words = settle(texts.mapInArrow(_count_words, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "words")
    phrases = settle(phrase_counts(texts, words, least, budget), "phrases")

    known = words.where(F.col("n") >= least)
    word = lambda i: known.select(F.col("key").alias(f"_w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"f{i}"), *([F.col("lang")] if i == 1 else []))
    pair = lambda a, b, name: phrases.where("w3 = 0").select(F.col("w1").alias(f"_{a}"), F.col("w2").alias(f"_{b}"), F.col("a").alias(name))
    named = phrases.join(word(1), F.col("w1") == F.col("_w1")).join(word(2), F.col("w2") == F.col("_w2")).drop("_w1", "_w2")

    three = named.where("w3 <> 0").join(word(3), F.col("w3") == F.col("_w3")).drop("_w3")
    three = three.join(pair("x", "y", "f12"), (F.col("w1") == F.col("_x")) & (F.col("w2") == F.col("_y"))).drop("_x", "_y")
    three = settle(three.join(pair("x", "y", "f23"), (F.col("w2") == F.col("_x")) & (F.col("w3") == F.col("_y"))).drop("_x", "_y"), "phrases")
    cuts = F.least(F.struct(_score(F.col("a"), F.col("f1"), F.col("f23")).alias("score"), F.lit(1).alias("k"), F.col("f1").alias("l"), F.col("f23").alias("r")),
                   F.struct(_score(F.col("a"), F.col("f12"), F.col("f3")).alias("score"), F.lit(2).alias("k"), F.col("f12").alias("l"), F.col("f3").alias("r")))
    longer = three.select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    around = three.select("w1", "w2", "a").unionAll(three.select("w2", "w3", "a")).groupBy(F.col("w1").alias("_x"), F.col("w2").alias("_y")).agg(F.max("a").alias("most"))
    two = named.where("w3 = 0").join(around, (F.col("w1") == F.col("_x")) & (F.col("w2") == F.col("_y")), "left")
    two = two.where(F.col("most").isNull() | (100 * F.col("most") < inside_percent * F.col("a")))
    two = two.select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), _score(F.col("a"), F.col("f1"), F.col("f2")).alias("score"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionAll(longer).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = words.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("n"))
    return ranked.join(sizes, F.col("lang") == F.col("_lang")).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
