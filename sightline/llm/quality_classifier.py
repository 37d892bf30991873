"""Document quality from learned subword vectors.

Every word and every run of three or four characters has a vector, found by hash.  A document is the
average of the vectors of all its words and runs; a softmax layer turns it into two probabilities.
Vectors and layer are learned together by stochastic gradient descent, one document at a time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.arrays import NOT_SPACE, find_words, text_bytes
from sightline.llm.frames import with_results
from sightline.llm.samples import labelled_sample
from sightline.session import ship_package

BUCKET_BITS = 16
RUNS = (3, 4)  # characters


class Features(NamedTuple):
    """Buckets of all features of a batch, text after text (-1 between texts)."""

    buckets: np.ndarray
    offsets: np.ndarray  # between texts
    counts: np.ndarray   # features of each text


def features(column: pa.Array) -> list[Features]:
    """Words, then character runs of each length, of every whole text."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = find_words(column, NOT_SPACE)
    # A word that follows itself is one feature of its own: seen words say nothing about new repeats.
    own = words.hashes >> shift
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    own[np.setdiff1d(again, words.first)] = 0
    out = [Features(own.astype(np.int32), words.first, np.diff(words.first))]
    data, offsets = text_bytes(column)
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for size in RUNS:
        n = max(0, len(chars) - size + 1)
        h = np.zeros(n, np.uint32) + np.uint32(size)
        for j in range(size):
            h = h * np.uint32(0x01000193) + chars[j:n + j]
        h = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        # Runs across the border of two texts belong to neither; their bucket counts for nothing.
        h >>= np.uint32(32 - BUCKET_BITS)
        h = h.astype(np.int32)
        for back in range(1, size):
            at = begins[1:-1] - back
            h[at[(at >= 0) & (at < n)]] = -1
        out.append(Features(h, np.minimum(begins, n), np.maximum(np.diff(begins) - size + 1, 0)))
    return out


class SubwordModel:
    """Averaged subword vectors and a softmax layer for two classes."""

    def __init__(self, size: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / size, 1 / size, ((1 + len(RUNS)) << BUCKET_BITS, size)).astype(np.float32)
        self.layer = np.zeros((size, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 5, rate: float = 1.0, seed: int = 0) -> None:
        """Learn from (feature ids without repeats, their shares, label) per document."""
        rng, step, steps = np.random.default_rng(seed), 0, max(1, epochs * len(rows))
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                ids, share, label = rows[i]
                mean = share @ self.vectors[ids]
                z = mean @ self.layer + self.bias
                p = np.exp(z - z.max())
                p /= p.sum()
                p[label] -= 1
                now = rate * (1 - step / steps)
                to_vectors = self.layer @ p
                self.layer -= now * np.outer(mean, p)
                self.bias -= 0.1 * now * p
                # Shares are about 1/1000 each; scaled so that vectors move as fast as the layer.
                self.vectors[ids] -= (now * 100) * share[:, None] * to_vectors
                step += 1

    def calibrate(self, share_of_ones: float, sampled_share: float) -> None:
        """Move from the sample's share of label 1 to that of all labelled documents."""
        odds = lambda x: np.log(np.clip(x, 1e-3, 1 - 1e-3) / (1 - np.clip(x, 1e-3, 1 - 1e-3)))
        self.bias[1] += odds(share_of_ones) - odds(sampled_share)

    def weights(self) -> tuple[np.ndarray, float]:
        """What each feature adds to the log odds of label 1: softmax of an average is linear in the features."""
        return self.vectors @ (self.layer[:, 1] - self.layer[:, 0]), float(self.bias[1] - self.bias[0])


def score_texts(column: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of label 1 for every text; 0 for a text without words."""
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for k, (buckets, offsets, counts) in enumerate(features(column)):
        own = np.append(weights[k << BUCKET_BITS:(k + 1) << BUCKET_BITS], np.float32(0))  # -1 finds the 0
        sums = np.concatenate([[0], np.cumsum(own[buckets], dtype=np.float64)])
        total += sums[offsets[1:]] - sums[offsets[:-1]]
        count += counts
        words = counts if k == 0 else words
    return np.where(words > 0, 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -40, 40))), 0.0)


def _training_rows(most: int):
    """The ``most`` most frequent features of each whole text, with their shares of all its features."""
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                parts = features(batch.column("text").slice(i, 1))
                ids = np.concatenate([b[b >= 0].astype(np.int64) + (k << BUCKET_BITS) for k, (b, _, _) in enumerate(parts)])
                ids, counts = np.unique(ids, return_counts=True)
                top = np.sort(np.argsort(-counts, kind="stable")[:most])
                share = (counts[top] / max(1, sum(p.counts[0] for p in parts))).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([ids[top].astype(np.int32).tobytes()]), pa.array([share.tobytes()]), batch.column("label").slice(i, 1)], names=["ids", "share", "label"])
    return run


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = 1500, most_features: int = 1 << 14) -> SubwordModel:
    """Fit on at most ``per_class`` documents of each label; whole texts are reduced to features by the executors.

    A document teaches with its ``most_features`` most frequent features, which only very long texts exceed, so
    that the sample stays under 400 MB however long its texts are.
    """
    ship_package(docs.sparkSession)
    sample, share = labelled_sample(docs, labels, label_col, per_class)
    rows = [(np.frombuffer(r.ids, np.int32), np.frombuffer(r.share, np.float32), r.label)
            for r in sample.mapInArrow(_training_rows(most_features), "ids binary, share binary, label int").collect()]
    rows = sorted((r for r in rows if len(r[0])), key=lambda r: (r[2], len(r[0]), r[0].tobytes()))
    model = SubwordModel()
    if rows:
        model.fit(rows)
        model.calibrate(share, sum(r[2] for r in rows) / len(rows))
    return model


def score_quality(docs: DataFrame, model: SubwordModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are scored in one narrow pass.  Null, empty and blank texts score 0.  Columns of these
    names are replaced; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.weights())
    out = with_results(docs, text_col, "score double", lambda b: [pa.array(score_texts(b.column(text_col), *shared.value), pa.float64())])
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
