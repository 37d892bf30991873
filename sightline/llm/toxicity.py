"""Toxicity of documents, from a small recurrent network read over overlapping windows of words.

Each word enters as a learned word vector beside the average of its learned character-run vectors.
Gated recurrent units read a window in both directions, attention pools what they saw, and one output
gives the window's log odds.  A document is as toxic as its worst window, so a slur in a long text counts
as much as in a short one.  Everything is NumPy; executors score many windows at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import ALPHANUMERIC, BLOCK, LOWER, Words, find_words, slices
from sightline.llm.frames import settle, with_results
from sightline.llm.samples import labelled_sample
from sightline.session import ship_package

WINDOW, STRIDE = 32, 24  # words
WORD_BITS, RUN_BITS = 15, 15
RUNS = (4, 6, 8)  # bytes, with a mark before and after the word
WORD_SIZE, RUN_SIZE, HIDDEN = 8, 8, 8


class Vocabulary(NamedTuple):
    """The distinct words of a batch and, for each, its word bucket and the buckets of its character runs."""

    place: np.ndarray    # for each word of the batch: its distinct word
    buckets: np.ndarray  # of distinct words
    runs: np.ndarray     # buckets of all runs, word after word
    begins: np.ndarray   # first run of each distinct word


def vocabulary(words: Words) -> Vocabulary:
    """Character runs are cut once for each distinct word, not for each time it stands in a text."""
    distinct, at, place = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, sizes = words.starts[at], words.ends[at] - words.starts[at]
    mark = sizes + 2
    first = np.concatenate([[0], np.cumsum(mark)])
    inner = np.arange(first[-1]) - np.repeat(first[:-1], mark) - 1
    source = np.repeat(starts, mark) + inner
    chars = np.where((inner < 0) | (inner >= np.repeat(sizes, mark)), np.uint8(32), LOWER[words.data[np.clip(source, 0, max(0, len(words.data) - 1))]]) if len(at) else np.zeros(0, np.uint8)
    left = np.repeat(first[1:], mark) - np.arange(first[-1])  # bytes to the end of the marked word
    runs, owner = [], []
    word_of = np.repeat(np.arange(len(at)), mark)
    for size in RUNS:
        # A word shorter than the run gives one run: the whole marked word.
        begin = np.flatnonzero((left >= size) | ((inner < 0) & (left < size)))
        h = np.full(len(begin), size, np.uint32)
        for j in range(size):
            inside = j < left[begin]
            h = h * np.uint32(0x01000193) + np.where(inside, chars[np.minimum(begin + j, max(0, len(chars) - 1))], 0).astype(np.uint32)
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        runs.append((h >> np.uint32(32 - RUN_BITS)).astype(np.int64))
        owner.append(word_of[begin])
    owner, runs = np.concatenate(owner), np.concatenate(runs)
    order = np.argsort(owner, kind="stable")
    return Vocabulary(place.ravel(), (distinct >> np.uint64(64 - WORD_BITS)).astype(np.int64), runs[order],
                      np.searchsorted(owner[order], np.arange(len(at) + 1)))


def window_starts(n_words: int) -> np.ndarray:
    """Starts of overlapping windows that together hold every word; none for a text without words."""
    if n_words <= WINDOW:
        return np.zeros(min(n_words, 1), np.int64)
    return np.append(np.arange(0, n_words - WINDOW, STRIDE), n_words - WINDOW)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


class RecurrentModel:
    """Bidirectional gated recurrent units with attention pooling; float32 throughout."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        new = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.words, self.runs = new(1 << WORD_BITS, WORD_SIZE, scale=0.1), new(1 << RUN_BITS, RUN_SIZE, scale=0.1)
        self.dense = {
            "input": new(2, WORD_SIZE + RUN_SIZE, 3 * HIDDEN, scale=0.3),  # update, reset, candidate; one set a direction
            "state": new(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "look": new(2 * HIDDEN, scale=0.3),
            "out": new(2 * HIDDEN, scale=0.3),
            "shift": np.zeros(1, np.float32),
        }
        self.slope, self.offset = 1.0, 0.0  # from a document's worst window to its log odds

    def word_vectors(self, v: Vocabulary) -> np.ndarray:
        """Word vector beside the mean of the run vectors, for each distinct word."""
        total = np.add.reduceat(self.runs[v.runs], v.begins[:-1], axis=0) if len(v.buckets) else self.runs[:0]
        return np.hstack([self.words[v.buckets], total / np.maximum(np.diff(v.begins), 1)[:, None].astype(np.float32)])

    def forward(self, projected: np.ndarray, place: np.ndarray, keep: bool = False):
        """Log odds of each window.

        ``projected`` holds each distinct word's input to the gates, one table a direction, and ``place`` the
        words of each window in columns (-1 after the end).
        """
        d, (length, n) = self.dense, place.shape
        state = np.zeros((2, n, HIDDEN), np.float32)
        states, gates = np.empty((length + 1, 2, n, HIDDEN), np.float32), []
        states[0] = 0
        for t in range(length):
            now = np.stack([place[t], place[length - 1 - t]])
            x = np.stack([projected[0].take(now[0], 0, mode="wrap"), projected[1].take(now[1], 0, mode="wrap")])
            h = state @ d["state"]
            zr = _sigmoid(x[..., :2 * HIDDEN] + h[..., :2 * HIDDEN])
            z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
            c = np.tanh(x[..., 2 * HIDDEN:] + r * h[..., 2 * HIDDEN:])
            live = (now >= 0)[..., None]
            state = np.where(live, c + z * (state - c), state)
            states[t + 1] = state
            if keep:
                gates.append((z, r, c, h[..., 2 * HIDDEN:], live))
        seen = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2)  # at each word: from the left, from the right
        look = np.where(place >= 0, seen @ d["look"], np.float32(-1e9))
        weight = np.exp(look - look.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tn,tnk->nk", weight, seen)
        odds = pooled @ d["out"] + d["shift"]
        return (odds, states, gates, seen, weight, pooled) if keep else odds

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.dense["input"] + self.dense["bias"]

    def gradients(self, vectors: np.ndarray, place: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean logistic loss: of the dense weights and of each word's vector."""
        d, (length, n) = self.dense, place.shape
        odds, states, gates, seen, weight, pooled = self.forward(self.project(vectors), place, keep=True)
        g_odds = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label) / n).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in d.items()}
        g["out"], g["shift"][0] = pooled.T @ g_odds, g_odds.sum()
        g_pooled = g_odds[:, None] * d["out"]
        g_weight = np.einsum("nk,tnk->tn", g_pooled, seen)
        g_look = weight * (g_weight - (weight * g_weight).sum(0))
        g["look"] = np.einsum("tn,tnk->k", g_look, seen)
        g_seen = weight[..., None] * g_pooled + g_look[..., None] * d["look"]
        g_state, g_vectors = np.zeros((2, n, HIDDEN), np.float32), np.zeros_like(vectors)
        for t in range(length - 1, -1, -1):
            z, r, c, h_c, live = gates[t]
            now, before = np.stack([place[t], place[length - 1 - t]]), states[t]
            g_state = g_state + np.stack([g_seen[t, :, :HIDDEN], g_seen[length - 1 - t, :, HIDDEN:]])
            into = g_state * live
            g_c = into * (1 - z) * (1 - c * c)
            g_z = into * (before - c) * z * (1 - z)
            g_r = g_c * h_c * r * (1 - r)
            g_x, g_h = np.concatenate([g_z, g_r, g_c], 2), np.concatenate([g_z, g_r, g_c * r], 2)
            g["state"] += before.transpose(0, 2, 1) @ g_h
            g["bias"] += g_x.sum(1, keepdims=True)
            x = vectors[now]
            g["input"] += x.transpose(0, 2, 1) @ g_x
            np.add.at(g_vectors, now, (g_x @ d["input"].transpose(0, 2, 1)) * live)
            g_state = np.where(live, into * z + g_h @ d["state"].transpose(0, 2, 1), g_state)
        return g, g_vectors

    def window_odds(self, words: Words, batch: int = 2048) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of every window of every text, and the first window of each text."""
        starts = [window_starts(n) + at for n, at in zip(np.diff(words.first), words.first)]
        first = np.concatenate([[0], np.cumsum([len(s) for s in starts])]).astype(np.int64)
        if not first[-1]:
            return np.zeros(0, np.float32), first
        begins = np.concatenate(starts)
        stops = np.repeat(words.first[1:], np.diff(first))
        v = vocabulary(words)
        projected = self.project(self.word_vectors(v))
        return np.concatenate([self.forward(projected, spread(v.place, begins[i:i + batch], stops[i:i + batch])) for i in range(0, len(begins), batch)]), first

    def worst_odds(self, column: pa.Array) -> np.ndarray:
        """Log odds of the worst window of each whole text; not a number for a text without words."""
        odds, first = self.window_odds(find_words(column, ALPHANUMERIC))
        worst = np.full(len(column), np.nan)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            worst[some] = np.maximum.reduceat(odds, first[some])
        return worst

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each whole text is toxic; 0 for a text without words."""
        worst = self.worst_odds(column)
        return np.where(np.isnan(worst), 0.0, 1 / (1 + np.exp(-np.clip(self.slope * np.nan_to_num(worst) + self.offset, -40, 40))))


def spread(place: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Words of windows in columns, -1 after a text's end."""
    at = begins + np.arange(WINDOW)[:, None]
    return np.where(at < stops, place[np.minimum(at, len(place) - 1)], -1)


def _rarity_odds(buckets: np.ndarray, docs: np.ndarray, label: np.ndarray, size: int) -> np.ndarray:
    """How much likelier each bucket is in toxic documents (log odds, 0 for those seen in under ten)."""
    seen = np.unique(np.stack([docs, buckets]), axis=1)
    ones = np.bincount(seen[1][label[seen[0]] == 1], minlength=size)
    zeros = np.bincount(seen[1][label[seen[0]] == 0], minlength=size)
    odds = np.log((ones + 1) / (label.sum() + 2)) - np.log((zeros + 1) / ((1 - label).sum() + 2))
    return np.where(ones + zeros >= 10, odds, 0).astype(np.float32)


def fit(texts: list[list[str]], label: np.ndarray, share_of_ones: float, rounds: int = 10, seed: int = 0) -> RecurrentModel:
    """Learn from passages of labelled documents, of which only the document's label is known.

    The first vector component starts as the word's (or run's) log odds.  In each round a toxic document
    teaches with the window that looks worst by then, and a clean one with its worst and one other.
    Slope and offset are left to :func:`_calibrate`, except where there is nothing to learn from.
    """
    model, rng = RecurrentModel(seed), np.random.default_rng(seed)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words = find_words(pa.array([p for t in texts for p in t], pa.string()), ALPHANUMERIC)
    if not len(words.hashes) or label.min() == label.max():
        model.offset, model.slope = float(np.log(np.clip(share_of_ones, 1e-3, 0.999) / (1 - np.clip(share_of_ones, 1e-3, 0.999)))), 0.0
        return model
    v = vocabulary(words)
    doc_of = owner[np.repeat(np.arange(len(owner)), np.diff(words.first))]
    model.words[:, 0] = _rarity_odds(v.buckets[v.place], doc_of, label, 1 << WORD_BITS)
    pairs = np.unique(v.place + doc_of * len(v.buckets))
    sizes = np.diff(v.begins)[pairs % len(v.buckets)]
    runs = v.runs[np.repeat(v.begins[pairs % len(v.buckets)], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    model.runs[:, 0] = _rarity_odds(runs, np.repeat(pairs // len(v.buckets), sizes), label, 1 << RUN_BITS)

    have = np.diff(words.first) > 0
    begins, stops, owner = words.first[:-1][have], words.first[1:][have], owner[have]
    look = np.maximum.reduceat(model.word_vectors(v)[:, [0, WORD_SIZE]].sum(1)[v.place], begins)
    moment = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in model.dense.items()}
    step = 0
    for _ in range(rounds):
        order = np.lexsort((-look, owner))
        worst = order[np.unique(owner[order], return_index=True)[1]]
        clean = np.flatnonzero(label[owner] == 0)
        chosen = rng.permutation(np.concatenate([worst, worst[label[owner[worst]] == 1], rng.choice(clean, min(len(clean), len(worst)), replace=False)]))
        for lo in range(0, len(chosen), 64):
            rows = chosen[lo:lo + 64]
            place = spread(v.place, begins[rows], stops[rows])
            used, near = np.unique(place, return_inverse=True)
            near = near.reshape(place.shape) - (used[0] == -1)
            used = used[used >= 0]
            sizes = np.diff(v.begins)[used]
            at = np.repeat(v.begins[used], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            small = Vocabulary(near, v.buckets[used], v.runs[at], np.concatenate([[0], np.cumsum(sizes)]))
            g, g_vectors = model.gradients(model.word_vectors(small), near, label[owner[rows]])
            step += 1
            for k, w in model.dense.items():
                m, s = moment[k]
                m += 0.1 * (g[k] - m)
                s += 0.01 * (g[k] ** 2 - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
            np.add.at(model.words, small.buckets, -2 * g_vectors[:, :WORD_SIZE])
            np.add.at(model.runs, small.runs, np.repeat(-2 * g_vectors[:, WORD_SIZE:] / np.maximum(sizes, 1)[:, None], sizes, axis=0))
        projected = model.project(model.word_vectors(v))
        look = np.concatenate([model.forward(projected, spread(v.place, begins[i:i + 2048], stops[i:i + 2048])) for i in range(0, len(begins), 2048)])
    return model


def _calibrate(model: RecurrentModel, worst: np.ndarray, label: np.ndarray, share_of_ones: float) -> None:
    """Fit slope and offset from worst window to document, weighed to the share of toxic documents."""
    weight = np.where(label == 1, share_of_ones / max(label.mean(), 1e-6), (1 - share_of_ones) / max(1 - label.mean(), 1e-6))
    x = np.stack([worst, np.ones_like(worst)])
    loss = lambda at: (weight * np.logaddexp(0, np.where(label == 1, -1, 1) * (at @ x))).mean() + 0.005 * (at[0] - 1) ** 2
    at = np.array([1.0, 0.0])
    for _ in range(50):  # Newton's method; a step that makes it worse is halved
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slant = x @ (weight * (p - label)) / len(worst) + [0.01 * (at[0] - 1), 0]
        bend = (x * (weight * p * (1 - p))) @ x.T / len(worst) + np.diag([0.01, 1e-6])
        step = np.linalg.solve(bend, slant)
        while loss(at - step) > loss(at) and np.abs(step).max() > 1e-6:
            step /= 2
        at = at - step
        if np.abs(step).max() <= 1e-6:
            break
    model.slope, model.offset = float(max(at[0], 0.05)), float(at[1])


def _passages(most: int):
    """Up to ``most`` windows of each sampled document, evenly spread, as text."""
    def run(batches):
        for batch in batches:
            words = find_words(batch.column("text"), ALPHANUMERIC)
            out = []
            for at, stop in zip(words.first[:-1], words.first[1:]):
                starts = window_starts(stop - at)
                starts = starts[np.unique(np.linspace(0, len(starts) - 1, min(most, len(starts))).astype(int))] if len(starts) else starts
                out.append([b" ".join(words.text(i)[:BLOCK] for i in range(at + s, min(at + s + WINDOW, stop))).decode("utf-8", "ignore") for s in starts])
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.string())), batch.column("label")], names=["passages", "label"])
    return run


def _worst_windows(shared):
    """The worst window's log odds of each whole sampled document, a few megabytes of text at a time."""
    def run(batches):
        for batch in batches:
            for lo, hi in slices(batch.column("text"), 4 << 20):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([pa.array(shared.value.worst_odds(part.column("text")), pa.float64()), part.column("label")], names=["odds", "label"])
    return run


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", per_class: int = 1500, passages: int = 16) -> RecurrentModel:
    """Train on at most ``per_class`` documents of each label and ``passages`` windows of each.

    The way from a document's worst window to its probability is then fitted to the same documents read whole,
    as they are when scored: the worst of many windows looks worse than the worst of a few.  Executors read
    them and return one number for each.
    """
    ship_package(docs.sparkSession)
    sample, share = labelled_sample(docs, labels, label_col, per_class)
    sample = settle(sample, "toxicity")
    rows = sorted(((r.label, r.passages) for r in sample.mapInArrow(_passages(passages), "passages array<string>, label int").collect() if r.passages))
    model = fit([p for _, p in rows], np.array([y for y, _ in rows] or [0]), share)
    if len({y for y, _ in rows}) == 2:
        shared = docs.sparkSession.sparkContext.broadcast(model)
        found = np.array(sorted((r.label, r.odds) for r in sample.mapInArrow(_worst_windows(shared), "odds double, label int").where("not isnan(odds)").collect()))
        _calibrate(model, found[:, 1], found[:, 0], share)
    return model


def score_toxicity(docs: DataFrame, model: RecurrentModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``score`` (probability of toxicity) and ``predicted`` (1 from ``threshold`` on) to every row.

    All overlapping windows of the whole text are read, in one narrow pass.  Null, empty and wordless texts
    score 0.  Columns of these names are replaced; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    out = with_results(docs, text_col, "score double", lambda b: [pa.array(shared.value.score(b.column(text_col)), pa.float64())])
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
