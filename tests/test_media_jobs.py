"""Frame jobs: SQL checks where SQL can state the result, brute force over pixels and polygons otherwise."""

import os

import numpy as np
import pandas as pd
import pytest

from conftest import assert_same, data_root, duck_with_tables
from sightline.plans import sql

TABLES = ["video_frames", "frame_detections", "object_classes", "face_parts", "person_poses",
          "watch_zones", "staged_detections"]
FOLDERS = ["sf0.01", "odd"]


def _color(r, g, b):
    r, g, b = (min(max(v, 0), 255) for v in (r, g, b))
    hi, lo = max(r, g, b), min(r, g, b)
    if hi - lo < 30:
        return "black" if hi < 50 else "white" if hi > 200 else "gray"
    if r > g and r > b and r > 150:
        return "red"
    if g > r and g > b and g > 150:
        return "green"
    if b > r and b > g and b > 150:
        return "blue"
    if r > 150 and g > 150 and b < 100:
        return "yellow"
    if r > 150 and b > 150 and g < 100:
        return "magenta"
    if g > 150 and b > 150 and r < 100:
        return "cyan"
    return "mixed"


def _inside(px, py, verts):
    n = len(verts)
    for i in range(n):
        (ax, ay), (bx, by) = verts[i], verts[(i + 1) % n]
        if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and min(ax, bx) <= px <= max(ax, bx) \
                and min(ay, by) <= py <= max(ay, by):
            return True
    inside = False
    for i in range(n):
        (ax, ay), (bx, by) = verts[i], verts[(i + 1) % n]
        if (ay > py) != (by > py):
            xcross = ax + (py - ay) * (bx - ax) / (by - ay)
            if px < xcross:
                inside = not inside
    return inside


WATCHED = {0: "persona", 41: "objetomano", 63: "laptop", 67: "celular"}


def brute_hits(spark, d):
    frames = {r.frame_id: r for r in spark.read.parquet(f"{d}/video_frames.parquet").collect()}
    zones = {r.dispositivo: r for r in spark.read.parquet(f"{d}/watch_zones.parquet").collect()}
    out = set()
    for x in spark.read.parquet(f"{d}/frame_detections.parquet").collect():
        f = frames.get(x.frame_id)
        if f is None or f.dispositivo not in zones or x.class_id not in WATCHED:
            continue
        if f.pixels is None or len(f.pixels) != f.frame_width * f.frame_height * 3:
            continue
        z = zones[f.dispositivo]
        kx, ky = z.frame_width / f.frame_width, z.frame_height / f.frame_height
        cx = (int(x.x1 * kx) + int(x.x2 * kx)) // 2
        cy = (int(x.y1 * ky) + int(x.y2 * ky)) // 2
        if _inside(cx, cy, [(v.x, v.y) for v in z.vertices]):
            out.add((x.frame_id, x.pos, f.dispositivo, WATCHED[x.class_id], cx, cy))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_staging_lag(spark, folder):
    from sightline.plans import detection_jobs as dj
    d = os.path.join(data_root(), folder)
    assert_same(dj.run_staging_lag(spark, d), duck_with_tables(d, TABLES), sql.statement("staging_lag"))
