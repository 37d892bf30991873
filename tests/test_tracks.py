"""Object tracks compared with links between all pairs of rows, on made-up boxes and on the staged tables."""

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from sightline.operators import cleaning, tracks
from sightline.plans.detection_jobs import run_object_tracks
from sightline.session import read_table

COLUMNS = ["source_id", "class_id", "frame_number", "x_min", "y_min", "x_max", "y_max", "confidence"]


def share(a, b):
    w, h = min(a[5], b[5]) - max(a[3], b[3]), min(a[6], b[6]) - max(a[4], b[4])
    both = max(w, 0) * max(h, 0)
    return 100 * both >= 30 * ((a[5] - a[3]) * (a[6] - a[4]) + (b[5] - b[3]) * (b[6] - b[4]) - both)


def plain_tracks(rows):
    groups, places = {}, {}
    for i, r in enumerate(rows):
        places.setdefault((r[0], r[1], r[2]), []).append(i)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, r in enumerate(rows):
        for j in places.get((r[0], r[1], r[2] + 1), []) if r[2] is not None else []:
            if share(r, rows[j]):
                root[find(i)] = find(j)
    for i, r in enumerate(rows):
        groups.setdefault(find(i), []).append(r)
    out = []
    for g in groups.values():
        frames = [r[2] for r in g if r[2] is not None]
        first = min(frames, default=None)
        box = min(tuple(r[3:7]) for r in g if r[2] == first)
        out.append((g[0][0], g[0][1], first, max(frames, default=None), len(g), max(r[7] for r in g), *box))
    return sorted(out, key=repr)


@pytest.mark.parametrize("stretch", [4, 256])
def test_tracks_split_merge_and_cross_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(tracks, "STRETCH", stretch)
    r, rows = random.Random(5), []
    for source in ("a.mp4", "b.mp4", None):
        for k in range(12):                      # objects that drift, meet, part and vanish for a frame
            x, y, kind = r.randint(0, 60), r.randint(0, 60), r.choice([1, 2, None])
            for frame in range(r.randint(0, 5), r.randint(6, 40)):
                x, y = x + r.randint(-4, 4), y + r.randint(-4, 4)
                if r.random() < 0.93:
                    rows.append((source, kind, frame, x, y, x + r.randint(8, 14), y + r.randint(8, 14), r.randint(1, 99) / 100))
    rows.append(("a.mp4", 1, None, 1, 1, 5, 5, 0.5))
    table = spark.createDataFrame(rows, "source_id string, class_id int, frame_number int, x_min int, y_min int, x_max int, y_max int, confidence double").repartition(3)
    got = sorted((tuple(x) for x in tracks.object_tracks(table).collect()), key=repr)
    assert got == plain_tracks(rows)
    assert sum(x[4] for x in got) == len(rows) > 2 * len(got)
    assert tracks.object_tracks(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tracks_of_staged_videos(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = cleaning.transform_detections(read_table(spark, path, "staged_detections")).where("source_type = 'video'")
    want = plain_tracks([tuple(r) for r in rows.select(*COLUMNS).collect()])
    assert sorted((tuple(x) for x in run_object_tracks(spark, path).collect()), key=repr) == want
    assert rows.agg(F.count("*")).first()[0] == sum(w[4] for w in want)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_stretches_may_span_batches(size):
    # A box stands still in frames 0 to 4 of each source and class; missing ones are groups too.
    keys = [(None, None), (None, 1), ("a", None), ("a", 1), ("b", 1)]
    rows = pd.DataFrame([(s, c, 0, f, 1, 1, 9, 9, 5 * i + f) for i, (s, c) in enumerate(keys) for f in range(5)],
                        columns=["source_id", "class_id", "stretch", "frame_number", *tracks.BOX, "row"])
    batches = [rows.iloc[:0], *(rows.iloc[i:i + size] for i in range(0, len(rows), size))]
    found = pd.concat(tracks._link_stretches(30)(batches)).sort_values("row")
    assert found["part"].tolist() == [5 * (i // 5) for i in range(25)]
