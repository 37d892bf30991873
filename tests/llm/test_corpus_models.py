"""Trained models by held-out accuracy, and their gradients by finite differences."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sightline.llm import quality_classifier, toxicity
from sightline.llm.frames import held_out


def _ranked(scored, labels, column):
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("score", column).toPandas()
    ones, zeros = rows[rows[column] == 1].score.to_numpy(), rows[rows[column] == 0].score.to_numpy()
    return (ones[:, None] > zeros[None]).mean()


def _tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_quality_scores_rank_held_out_documents(spark):
    docs, labels = _tables(spark)
    model = quality_classifier.train(docs, labels, per_class=400)
    assert _ranked(quality_classifier.score_quality(docs, model), labels, "quality") > 0.98


def test_toxicity_scores_rank_held_out_documents(spark):
    docs, labels = _tables(spark)
    model = toxicity.train(docs, labels, per_class=400)
    assert _ranked(toxicity.score_toxicity(docs, model), labels, "toxic") > 0.9


def test_texts_without_words_score_zero():
    column = pa.array([None, "", " \n", "word"], pa.string())
    assert list(quality_classifier.score_texts(column, *quality_classifier.SubwordModel().weights()) > 0) == [False, False, False, True]
    assert list(toxicity.RecurrentModel().score(column) > 0) == [False, False, False, True]


def test_windows_hold_every_word():
    for n in range(0, 200):
        seen = {w for s in toxicity.window_starts(n) for w in range(s, min(n, s + toxicity.WINDOW))}
        assert seen == set(range(n))


def test_gradients_match_finite_differences():
    model, rng = toxicity.RecurrentModel(), np.random.default_rng(0)
    model.dense = {k: w.astype(np.float64) for k, w in model.dense.items()}
    vectors, place, label = rng.normal(0, 1, (9, 16)), rng.integers(0, 9, (5, 3)), np.array([1, 0, 1.0])
    place[3:, 1] = -1

    def loss():
        p = 1 / (1 + np.exp(-model.forward(model.project(vectors), place).astype(float)))
        return -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()

    found, _ = model.gradients(vectors, place, label)
    for name, weights in model.dense.items():
        at = tuple(n // 2 for n in weights.shape)
        weights[at] += 0.01
        high = loss()
        weights[at] -= 0.02
        low = loss()
        weights[at] += 0.01
        assert abs((high - low) / 0.02 - found[name][at]) < 1e-4, name
