"""Follow objects from frame to frame, so that individuals are counted instead of sightings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import settle, ship_package

BOX = ["x_min", "y_min", "x_max", "y_max"]
#: Frames that one task links at a time.
STRETCH = 256
STRETCH_KEY = ["source_id", "class_id", "stretch"]


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For rows 0 to ``n`` - 1 linked by pairs (``a``, ``b``): the smallest row that each can reach."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def overlapping(first: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
    """Whether boxes (columns as in :data:`BOX`) share at least ``percent`` of the area that both cover together."""
    size = lambda box: (box[:, 2] - box[:, 0]) * (box[:, 3] - box[:, 1])
    shared = np.clip(np.minimum(first[:, 2:], second[:, 2:]) - np.maximum(first[:, :2], second[:, :2]), 0, None).prod(axis=1)
    return (shared > 0) & (100 * shared >= percent * (size(first) + size(second) - shared))


def _stretch_of(rows: pd.DataFrame) -> np.ndarray:
    """The number of each row's stretch among those of sorted rows, from 0; missing sources and classes are equal."""
    new = np.zeros(len(rows), dtype=bool)
    for name in STRETCH_KEY:
        value, before = rows[name], rows[name].shift()
        new |= ((value != before) & ~(value.isna() & before.isna())).to_numpy(bool)
    new[:1] = False
    return np.cumsum(new)


def _link(rows: pd.DataFrame, stretch: np.ndarray, percent: int) -> pd.DataFrame:
    """Name each row of some stretches of frames by the smallest row that links lead to."""
    # Stretches follow each other with a frame between them, so that no link leads from one to the next.
    frame = rows["frame_number"].to_numpy(np.int64) - rows["stretch"].to_numpy(np.int64) * STRETCH + stretch * (STRETCH + 2)
    box, row = rows[BOX].to_numpy(np.int64), rows["row"].to_numpy()
    lo, hi = np.searchsorted(frame, frame + 1, "left"), np.searchsorted(frame, frame + 1, "right")
    a = np.repeat(np.arange(len(frame)), hi - lo)
    b = np.arange(len(a)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[a]
    near = overlapping(box[a], box[b], percent)
    part = smallest_reachable(a[near], b[near], len(frame))
    least = np.full(len(frame), np.iinfo(np.int64).max)
    np.minimum.at(least, part, row)
    return pd.DataFrame({"row": row, "part": least[part]})


def _link_stretches(percent: int):
    """Link sorted rows, many short stretches at a time; the last stretch of a batch waits for the rest of its rows."""
    def run(batches):
        waiting = []
        for batch in filter(len, batches):
            stretch = _stretch_of(pd.concat([waiting[-1].tail(1), batch]) if waiting else batch)
            first = int(np.searchsorted(stretch, stretch[-1]))
            if first == 0:
                waiting.append(batch)
                continue
            whole = pd.concat([*waiting, batch.iloc[:first - bool(waiting)]])
            yield _link(whole, _stretch_of(whole), percent)
            waiting = [batch.iloc[first - bool(waiting):]]
        if waiting:
            whole = pd.concat(waiting)
            yield _link(whole, _stretch_of(whole), percent)
    return run


def join_parts(links: DataFrame) -> DataFrame:
    """``part`` and ``track`` (the smallest part it reaches) for every part that a link (``a``, ``b``) names.

    Each round a part takes the smallest label among its neighbours and then that label's own, so chains halve.
    """
    edges = settle(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "track-links")
    labels = settle(edges.groupBy(F.col("a").alias("part")).agg(F.least(F.first("a"), F.min("b")).alias("track")), "tracks")
    while True:
        near = edges.join(labels, F.col("b") == F.col("part")).groupBy(F.col("a").alias("_a")).agg(F.min("track").alias("_near"))
        moved = labels.join(near, F.col("part") == F.col("_a")).select("part", F.col("track").alias("was"), F.least("track", "_near").alias("label"))
        own = labels.select(F.col("part").alias("_part"), F.col("track").alias("_next"))
        new = settle(moved.join(own, F.col("label") == F.col("_part")).select("part", F.least("label", "_next").alias("track"), "was"), "tracks")
        labels = new.select("part", "track")
        if new.where("track <> was").isEmpty():
            return labels


def object_tracks(detections: DataFrame, percent: int = 30) -> DataFrame:
    """One row per track of an object through its source's frames.

    ``detections`` has ``source_id``, ``class_id``, ``frame_number``, ``confidence`` and the box, in whole pixels.  Two rows
    are linked when source and class are equal (nulls too), their frames follow each other, and their boxes share
    at least ``percent`` of the area that both cover.  A track is all that links connect, so it may split and
    merge; a row without links, or without a frame number or corner, is a track by itself.  The track's box is that
    of its first frame, the smallest if there are several.

    Tasks link stretches of :data:`STRETCH` frames, many at a time, so a long video is shared out.  Neighbouring stretches share a
    frame, and what it joins is found by joins over the few parts that reach the edge of a stretch.
    """
    ship_package(detections.sparkSession)
    rows = detections.select("source_id", "class_id", "frame_number", *BOX, "confidence")
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()), "track-rows")
    stretch = F.floor(F.col("frame_number") / STRETCH)
    whole = rows.where(" and ".join(f"{c} is not null" for c in ["frame_number", *BOX]))
    # The first frame of a stretch also ends the one before.
    at = F.when(F.col("frame_number") % STRETCH == 0, F.array(stretch, stretch - 1)).otherwise(F.array(stretch))
    dealt = whole.select("source_id", "class_id", F.explode(at).alias("stretch"), "frame_number", *BOX, "row")
    dealt = dealt.repartition(*STRETCH_KEY).sortWithinPartitions(*STRETCH_KEY, "frame_number")
    parts = settle(dealt.mapInPandas(_link_stretches(percent), "row long, part long"), "track-parts")

    named = parts.groupBy("row").agg(F.min("part").alias("part"), F.max("part").alias("other"))
    tracks = join_parts(named.where("part <> other").select(F.col("part").alias("a"), F.col("other").alias("b")))
    named = named.join(tracks.withColumnRenamed("part", "_part"), F.col("part") == F.col("_part"), "left")
    named = named.select(F.col("row").alias("_row"), F.coalesce("track", "part").alias("track"))

    found = rows.join(named, F.col("row") == F.col("_row"), "left").withColumn("track", F.coalesce("track", "row"))
    found = found.groupBy("track").agg(
        F.first("source_id").alias("source_id"), F.first("class_id").alias("class_id"),
        F.min("frame_number").alias("first_frame"), F.max("frame_number").alias("last_frame"),
        F.count("*").alias("detections"), F.max("confidence").alias("max_confidence"),
        F.min(F.struct("frame_number", *BOX)).alias("box"))
    return found.select("source_id", "class_id", "first_frame", "last_frame", "detections", "max_confidence", *[f"box.{c}" for c in BOX])
