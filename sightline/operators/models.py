"""Small vision models whose weights are tables: an object detector, a face cascade and a pose model.

Weights are a few hundred rows whatever the number of frames, and go to the tasks with the function that
uses them.  Frames stay where they are: every model is one pass over the frames table, and only boxes leave it.
Unreadable frames are skipped.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sightline.functions.images import letterbox, to_grey
from sightline.operators.frames import frame_array, run_detector, run_model
from sightline.operators.tracks import overlapping
from sightline.session import ship_package

#: Boxes of one class that share this part of their area, in percent, are one object.
SAME_OBJECT = 45
#: Bytes of frame windows that are multiplied with the filters at a time.
STRIPE_BYTES = 32 << 20
FACE_PARTS = "frame_id long, pos int, parent_pos int, label string, x int, y int, w int, h int, score double"
#: The pose model sees a frame as a square of this many cells a side.
POSE_CELLS = 8
POSES = "frame_id long, person int, keypoints array<float>"


def apart(boxes: np.ndarray, scores: np.ndarray, percent: int = SAME_OBJECT) -> list[int]:
    """Rows of the best boxes such that no two are the same object; of equal scores the first is better."""
    left, kept = np.argsort(-scores, kind="stable"), []
    while len(left):
        kept.append(int(left[0]))
        left = left[~overlapping(boxes[left], np.broadcast_to(boxes[left[0]], (len(left), 4)), percent)]
        left = left[left != kept[-1]]
    return kept


def filter_scores(img: np.ndarray, kernels: np.ndarray) -> np.ndarray:
    """How well each filter fits at each place of a frame: sums of products, as rows, columns, filters.

    All filters have one size here; smaller ones are padded with zeros, like the frame on its right and lower side.
    """
    n, kh, kw, _ = kernels.shape
    h, w = img.shape[:2]
    padded = np.zeros((h + kh - 1, w + kw - 1, 3), np.float64)
    padded[:h, :w] = img
    flat, step = kernels.reshape(n, -1).T.astype(np.float64), max(1, STRIPE_BYTES // (8 * w * kernels[0].size))
    out = np.empty((h, w, n))
    for y in range(0, h, step):
        rows = min(step, h - y)
        windows = np.lib.stride_tricks.sliding_window_view(padded[y:y + rows + kh - 1], (kh, kw, 3))
        out[y:y + rows] = (windows.reshape(rows * w, -1) @ flat).reshape(rows, w, n)
    return out


def detect_by_filters(frames: DataFrame, filters: DataFrame) -> DataFrame:
    """Raw detector output (frame_id, pos, class_id, confidence, x1, y1, x2, y2) of a detector with one filter a class.

    A filter's score at a place is the sum of its weights times the pixels below (blue, green, red).  Where it
    reaches the filter's threshold there is an object of the filter's size; of boxes of one class that share
    :data:`SAME_OBJECT` percent of their area only the best stays.  ``confidence`` is score / (score + threshold), so
    it is a half at the threshold.  ``pos`` follows class and then score.
    """
    models = [(r.class_id, r.threshold, np.array(r.weights, np.int64).reshape(r.height, r.width, 3)) for r in filters.orderBy("class_id").collect()]

    def make():
        size = np.max([k.shape for _, _, k in models], axis=0) if models else (1, 1, 3)
        kernels = np.zeros((len(models), *size), np.int64)
        for i, (_, _, k) in enumerate(models):
            kernels[i, :k.shape[0], :k.shape[1]] = k

        def detect(row):
            img = frame_array(row.pixels, int(row.frame_width), int(row.frame_height))
            scores = filter_scores(img, kernels)
            for i, (class_id, threshold, k) in enumerate(models):
                inside = scores[:max(0, img.shape[0] - k.shape[0] + 1), :max(0, img.shape[1] - k.shape[1] + 1), i]
                y, x = np.nonzero(inside >= threshold)
                boxes, found = np.column_stack([x, y, x + k.shape[1], y + k.shape[0]]), inside[y, x]
                for j in apart(boxes, found):
                    x1, y1, x2, y2 = boxes[j].tolist()
                    yield {"class_id": class_id, "confidence": found[j] / (found[j] + threshold), "x1": x1, "y1": y1, "x2": x2, "y2": y2}
        return detect

    return run_detector(frames, make)


def search_cascade(grey: np.ndarray, stages: dict[int, list]) -> tuple[np.ndarray, np.ndarray]:
    """Boxes (x, y, right, lower) and scores of the windows that pass all stages, best first and apart.

    ``stages`` has, for each window side, the stages as (threshold, rectangles).  A stage's value is the weighted sum
    of its rectangles' pixels; windows that stay below the threshold are dropped before the next stage.  A window's
    score is the sum of value / threshold over its stages.
    """
    sums = np.zeros((grey.shape[0] + 1, grey.shape[1] + 1), np.int64)
    sums[1:, 1:] = grey.astype(np.int64).cumsum(axis=0).cumsum(axis=1)
    boxes, scores = [np.zeros((0, 4), np.int64)], [np.zeros(0)]
    for side, steps in sorted(stages.items()):
        y, x = (a.ravel() for a in np.mgrid[0:max(0, grey.shape[0] - side + 1), 0:max(0, grey.shape[1] - side + 1)])
        score = np.zeros(len(y))
        for threshold, rects in steps:
            value = sum(weight * (sums[y + ry + rh, x + rx + rw] - sums[y + ry, x + rx + rw] - sums[y + ry + rh, x + rx] + sums[y + ry, x + rx]) for rx, ry, rw, rh, weight in rects)
            passed = value >= threshold
            y, x, score = y[passed], x[passed], score[passed] + value[passed] / threshold
        boxes.append(np.column_stack([x, y, x + side, y + side]))
        scores.append(score)
    boxes, scores = np.concatenate(boxes), np.concatenate(scores)
    kept = apart(boxes, scores)
    return boxes[kept], scores[kept]


def detect_face_parts(frames: DataFrame, cascades: DataFrame) -> DataFrame:
    """Faces of each frame, and the eyes and smiles inside them, found by cascades over the frame in grey.

    The columns are what :func:`sightline.operators.faces.detect_nested` reads: eyes and smiles are searched only in
    the pixels of a face, have its ``pos`` as ``parent_pos`` and lie relative to its corner.  See
    :func:`search_cascade` for scores.
    """
    stages: dict[str, dict[int, list]] = {}
    for r in cascades.orderBy("label", "side", "stage").collect():
        stages.setdefault(r.label, {}).setdefault(r.side, []).append((r.threshold, [(q.x, q.y, q.w, q.h, q.weight) for q in r.rects]))

    def detect(row):
        grey, pos = to_grey(frame_array(row.pixels, int(row.frame_width), int(row.frame_height))), 0
        for (x, y, right, low), score in zip(*(a.tolist() for a in search_cascade(grey, stages.get("face", {})))):
            face, pos = pos, pos + 1
            yield {"pos": face, "parent_pos": None, "label": "face", "x": x, "y": y, "w": right - x, "h": low - y, "score": score}
            for label in sorted(set(stages) - {"face"}):
                for (cx, cy, cr, cl), part in zip(*(a.tolist() for a in search_cascade(grey[y:low, x:right], stages[label]))):
                    yield {"pos": pos, "parent_pos": face, "label": label, "x": cx, "y": cy, "w": cr - cx, "h": cl - cy, "score": part}
                    pos += 1

    return run_model(frames, lambda: detect, StructType.fromDDL(FACE_PARTS))


def pose_features(img: np.ndarray) -> np.ndarray:
    """Mean blue, green and red (0 to 1) of each cell of the frame, padded to a square, row by row."""
    size = -(-max(img.shape[:2]) // POSE_CELLS) * POSE_CELLS
    square = letterbox(img, size).astype(np.float64)
    return square.reshape(POSE_CELLS, size // POSE_CELLS, POSE_CELLS, size // POSE_CELLS, 3).mean(axis=(1, 3)).ravel() / 255


def estimate_poses(frames: DataFrame, weights: DataFrame) -> DataFrame:
    """Six people a frame with 17 keypoints each, as :func:`sightline.operators.poses.pose_keypoints` reads them.

    Each value is the logistic function of a bias plus weights times :func:`pose_features`; all frames of a batch are
    one matrix product.  ``keypoints`` holds y, x and score of each keypoint, then the lowest and highest y and x
    of all (as y, x, y, x) and the mean score.
    """
    ship_package(frames.sparkSession)
    part = {"y": 0, "x": 1, "score": 2}
    rows = sorted((r.person, r.keypoint, part[r.part], r.bias, r.weights) for r in weights.collect())
    bias, matrix = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    people = sorted({r[0] for r in rows})

    def estimate(batches):
        for pdf in batches:
            good = [r for r in pdf.itertuples(index=False) if r.pixels is not None and r.frame_width > 0 and r.frame_height > 0 and len(r.pixels) == r.frame_width * r.frame_height * 3]
            if not good or not people:
                continue
            features = np.array([pose_features(frame_array(r.pixels, int(r.frame_width), int(r.frame_height))) for r in good])
            values = (1 / (1 + np.exp(-(features @ matrix.T + bias)))).reshape(len(good), len(people), -1, 3)
            box = np.concatenate([values[..., :2].min(axis=2), values[..., :2].max(axis=2), values[..., 2:].mean(axis=2)], axis=-1)
            whole = np.concatenate([values.reshape(len(good), len(people), -1), box], axis=-1).astype(np.float32)
            yield pd.DataFrame({"frame_id": np.repeat([r.frame_id for r in good], len(people)), "person": people * len(good), "keypoints": list(whole.reshape(len(good) * len(people), -1))})

    return frames.select("frame_id", "frame_width", "frame_height", "pixels").mapInPandas(estimate, POSES)
