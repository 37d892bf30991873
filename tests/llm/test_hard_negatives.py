"""Hard negatives against all products in plain Python, on small made-up vectors."""

import random

import pytest
from pyspark.sql import functions as F

from sightline.llm import hard_negatives
from sightline.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label long, vector array<long>"


def all_products(rows, step=7, positives=5, negatives=10, low=30, high=90):
    out, rows = [], [r for r in rows if None not in r and None not in r[2]]
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, own) for i, own, other in rows)
        for score, positive in [(-s, i) for s, i, own in scored if own == label and i != anchor][:positives]:
            near = [(i, -s) for s, i, own in scored if own != label and low * score <= -100 * s <= high * score][:negatives]
            out += [(anchor, positive, rank + 1, i, score, s) for rank, (i, s) in enumerate(near)]
    return sorted(out)


def made_up(n, size, most=200):
    """Vectors around a few centres, with ties, a vector that a third of all rows share, and odd rows."""
    r = random.Random(n)
    centres = [[r.randint(-most, most) for _ in range(size)] for _ in range(5)]
    rows = [(i, r.randint(0, 4), centres[0] if i % 3 == 0 else [x + r.randint(-most, most) for x in r.choice(centres)]) for i in range(n)]
    return rows + [(n, None, centres[0]), (n + 1, 1, None), (n + 2, 1, [None] * size), (n + 3, 9, centres[1]), (n + 4, 2, []), (n + 5, 2, centres[1][:2])]


@pytest.mark.parametrize("size, most", [(3, 200), (12, 200), (4, 1 << 29)])
def test_negatives_are_the_best_of_all_rows(spark, monkeypatch, size, most):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 2000)
    rows = made_up(400, size, most)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 7 == 0)
    assert sorted(tuple(r) for r in got.collect()) == all_products(rows)


def test_trees_of_several_levels_find_the_same(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    monkeypatch.setattr(hard_negatives, "FANOUT", 3)
    monkeypatch.setattr(hard_negatives, "TREE", 150)
    rows = [r for r in made_up(500, 3) if None not in r and None not in r[2]]
    batch = pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.list_(pa.int64())))], names=["id", "label", "vector"])
    searches = [hard_negatives.Search(i, own, np.array(v), False, 6, [0, 1], np.array([-np.inf, -1000]), np.array([5000, 3000]), []) for i, own, v in rows[:40]]
    found = {}
    for part in hard_negatives._search(iter([batch.slice(0, 130), batch.slice(130)]), searches):
        for r in part.to_pylist():
            found.setdefault((r["anchor_id"], r["window_id"]), []).append((-r["score"], r["id"]))
    for i, own, v in rows[:40]:
        scored = sorted((-sum(x * y for x, y in zip(v, other)), j) for j, label, other in rows if label != own)
        for window, low, high in ((0, -np.inf, 5000), (1, -1000, 3000)):
            assert found.get((i, window), []) == [x for x in scored if low <= -x[0] <= high][:6]


def test_rows_that_share_an_id_and_empty_tables(spark):
    rows = [(0, 1, [2, 1]), (0, 1, [2, 1]), (0, 3, [9, 9]), (1, 1, [10, 0]), (2, 2, [5, 0]), (2, 2, [5, 0]), (3, 1, [-1, 0])]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 20, 10)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") == 0).count() == 0
