"""Models over frames compared with plain loops, on small made-up frames and weights."""

import math
import random

import numpy as np
import pytest

from sightline.operators import models
from sightline.operators.faces import detect_nested
from sightline.operators.poses import pose_keypoints

FRAMES = "frame_id long, frame_width int, frame_height int, pixels binary"


@pytest.fixture(scope="module")
def frames(spark):
    """Random pixels with bright squares, and frames that can't be read."""
    rng, rows = np.random.default_rng(4), []
    for i, (w, h) in enumerate([(20, 14), (9, 17), (3, 2), (24, 24)]):
        img = rng.integers(0, 120, (h, w, 3))
        img[2:8, 2:8] += 100
        rows.append((i, w, h, img.astype(np.uint8).tobytes()))
    return spark.createDataFrame(rows + [(8, 5, 5, None), (9, 5, 5, b"short"), (10, 0, 0, b"")], FRAMES)


def share(a, b):
    w, h = min(a[2], b[2]) - max(a[0], b[0]), min(a[3], b[3]) - max(a[1], b[1])
    both = max(w, 0) * max(h, 0)
    return both / ((a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1]) - both)


def best_apart(found):
    kept = []
    for score, box in sorted(found, key=lambda f: -f[0]):
        if all(share(box, other) < 0.45 for _, other in kept):
            kept.append((score, box))
    return kept


def readable(frames):
    for r in frames.where("frame_id < 8").collect():
        yield r.frame_id, np.frombuffer(r.pixels, np.uint8).reshape(r.frame_height, r.frame_width, 3).tolist(), r.frame_width, r.frame_height


def test_filters_match_a_plain_loop(spark, frames, monkeypatch):
    monkeypatch.setattr(models, "STRIPE_BYTES", 50_000)
    r = random.Random(1)
    filters = [(c, w, h, t, [r.randint(-3, 5) for _ in range(w * h * 3)]) for c, w, h, t in [(7, 4, 3, 2500), (2, 6, 6, 9000), (5, 3, 5, 10**9)]]
    got = models.detect_by_filters(frames, spark.createDataFrame(filters, "class_id long, width int, height int, threshold long, weights array<int>"))
    want = []
    for frame, img, width, height in readable(frames):
        pos = 0
        for c, w, h, threshold, weights in sorted(filters):
            found = []
            for y in range(height - h + 1):
                for x in range(width - w + 1):
                    score = sum(weights[(j * w + i) * 3 + k] * img[y + j][x + i][k] for j in range(h) for i in range(w) for k in range(3))
                    if score >= threshold:
                        found.append((score, (x, y, x + w, y + h)))
            for score, box in best_apart(found):
                want.append((frame, pos, c, round(score / (score + threshold), 5), *map(float, box)))
                pos += 1
    rows = sorted((x.frame_id, x.pos, x.class_id, x.confidence, x.x1, x.y1, x.x2, x.y2) for x in got.collect())
    assert len(rows) > 5 and [r[:3] + r[4:] for r in rows] == [w[:3] + w[4:] for w in sorted(want)]
    assert all(abs(a[3] - b[3]) < 1e-4 for a, b in zip(rows, sorted(want)))


def test_cascades_search_parts_inside_faces(spark, frames):
    stages = [(1, "face", 8, 0, 2000, [(1, 1, 6, 6, 4), (0, 0, 8, 8, -2)]), (2, "face", 8, 1, 50, [(0, 0, 8, 4, 1), (0, 4, 8, 4, -1)]),
              (3, "eye", 3, 0, 40, [(0, 0, 3, 3, 1), (1, 1, 1, 1, -8)]), (4, "smile", 4, 0, 10**9, [(0, 0, 4, 4, 1)])]
    table = spark.createDataFrame([(*s[:5], [tuple(q) for q in s[5]]) for s in stages],
                                  "stage_id long, label string, side int, stage int, threshold long, rects array<struct<x: int, y: int, w: int, h: int, weight: int>>")
    got = models.detect_face_parts(frames, table)

    def plain(grey, label):
        found = []
        for side in {s[2] for s in stages if s[1] == label}:
            for y in range(len(grey) - side + 1):
                for x in range(len(grey[0]) - side + 1):
                    values = [(sum(q[4] * sum(grey[y + j][x + i] for j in range(q[1], q[1] + q[3]) for i in range(q[0], q[0] + q[2])) for q in s[5]), s[4]) for s in stages if s[1] == label]
                    if all(v >= t for v, t in values):
                        found.append((sum(v / t for v, t in values), (x, y, x + side, y + side)))
        return best_apart(found)

    want = []
    for frame, img, _, _ in readable(frames):
        grey, pos = models.to_grey(np.array(img, np.uint8)).tolist(), 0
        for score, (x, y, right, low) in plain(grey, "face"):
            face, pos = pos, pos + 1
            want.append((frame, face, None, "face", x, y, 8, 8, round(score, 6)))
            for score_, (cx, cy, _, _) in plain([line[x:right] for line in grey[y:low]], "eye"):
                want.append((frame, pos, face, "eye", cx, cy, 3, 3, round(score_, 6)))
                pos += 1
    rows = [(*r[:8], round(r.score, 6)) for r in got.orderBy("frame_id", "pos").collect()]
    assert rows == want and {r[3] for r in rows} == {"face", "eye"}
    assert detect_nested(got).count() == len(rows)


def test_poses_match_a_plain_sum(spark, frames):
    r = random.Random(3)
    rows = [(p * 51 + k * 3 + i, p, k, part, r.uniform(-1, 1), [r.uniform(-1, 1) for _ in range(192)]) for p in range(6) for k in range(17) for i, part in enumerate(("y", "x", "score"))]
    r.shuffle(rows)
    got = models.estimate_poses(frames, spark.createDataFrame(rows, "weight_id long, person int, keypoint int, part string, bias double, weights array<double>"))
    found = {(x.frame_id, x.person): x.keypoints for x in got.collect()}
    assert len(found) == 4 * 6 and {len(v) for v in found.values()} == {56}
    frame, img, width, height = [f for f in readable(frames) if f[0] == 3][0]
    cells = [sum(img[y][x][c] for y in range(i * 3, i * 3 + 3) for x in range(j * 3, j * 3 + 3)) / 9 / 255 for i in range(8) for j in range(8) for c in range(3)]
    for _, p, k, part, bias, weights in rows:
        want = 1 / (1 + math.exp(-bias - sum(a * b for a, b in zip(weights, cells))))
        assert abs(found[frame, p][k * 3 + ("y", "x", "score").index(part)] - want) < 1e-5
    assert pose_keypoints(got).count() > 0
