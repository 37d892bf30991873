"""Media files read as frames, and the detection job over them."""

import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from sightline.operators.models import detect_by_filters
from sightline.sources import video


def chunk(kind: bytes, data: bytes) -> bytes:
    return kind + struct.pack("<I", len(data)) + data + b"\0" * (len(data) % 2)


def avi(frames, rate=25, scale=2, top_down=False, bits=24, between=b"") -> bytes:
    """A small AVI file made up for these tests: a sound stream, then a video stream with these frames."""
    height, width = frames[0].shape[:2]
    sound = chunk(b"LIST", b"strl" + chunk(b"strh", b"auds" + bytes(52)) + chunk(b"strf", bytes(16)))
    head = b"vidsDIB " + bytes(12) + struct.pack("<II", scale, rate) + bytes(28)
    form = struct.pack("<IiiHHI", 40, width, -height if top_down else height, 1, bits, 0) + bytes(20)
    images = []
    for f in frames:
        rows = np.zeros((height, video.row_bytes(width)), np.uint8)
        rows[:, :3 * width] = f.reshape(height, -1)
        images.append(chunk(b"01db", (rows if top_down else rows[::-1]).tobytes()))
    lists = chunk(b"LIST", b"hdrl" + chunk(b"avih", bytes(56)) + sound + chunk(b"LIST", b"strl" + chunk(b"strh", head) + chunk(b"strf", form)))
    return chunk(b"RIFF", b"AVI " + lists + chunk(b"JUNK", b"odd") + chunk(b"LIST", b"movi" + between.join(images)) + chunk(b"idx1", bytes(16)))


def pictures(n, width, height, seed):
    return list(np.random.default_rng(seed).integers(0, 256, (n, height, width, 3), dtype=np.uint8))


@pytest.fixture
def folder(tmp_path):
    def write(**files):
        for name, data in files.items():
            (tmp_path / name).write_bytes(data)
        return str(tmp_path)
    return write


def test_videos_give_every_frame(spark, folder):
    a, b = pictures(10, 7, 5, 1), pictures(3, 4, 6, 2)
    place = folder(**{"día 1.AVI": avi(a), "top.avi": avi(b, 10, 1, True, between=chunk(b"00wb", b"sound"))})
    rows = video.video_to_frames(spark, place, stretch_bytes=400)  # a few frames
    tasks = rows.groupBy("source_id", F.spark_partition_id().alias("task")).count().where("source_id = 'día 1.AVI'")
    assert tasks.count() > 1
    got = {(r.source_id, r.frame_number): r for r in rows.collect()}
    assert len(got) == 13 and all(r.reason is None for r in got.values())
    for name, frames, rate in (("día 1.AVI", a, 12.5), ("top.avi", b, 10)):
        for i, f in enumerate(frames):
            r = got[name, i]
            assert r.pixels == f.tobytes() and r.timestamp_sec == i / rate and (r.frame_height, r.frame_width) == f.shape[:2]


def test_damaged_videos_are_reported(spark, folder):
    frames = pictures(4, 8, 8, 3)
    whole = avi(frames)
    third = whole.index(frames[2][::-1].tobytes())
    place = folder(
        in_frame=whole[:third + 50], between=whole[:third - 8], in_header=whole[:150], first_bytes=whole[:11], empty=b"",
        text=b"no media file", packed=avi(frames, bits=8), still=avi(frames, rate=0), zeros=whole[:third - 8] + bytes(1000))
    got = {}
    for r in video.video_to_frames(spark, place).collect():
        got.setdefault(r.source_id, []).append((r.frame_number, r.reason, r.pixels))
    for name, reason in (("in_frame", "cut short"), ("between", "cut short"), ("zeros", "damaged")):
        want = [(i, None, frames[i].tobytes()) for i in range(2)] + [(2, reason, None)]
        assert sorted(got.pop(name), key=lambda r: r[0]) == want
    assert {k: v[0][1] for k, v in got.items()} == {
        "in_header": "cut short", "first_bytes": "no video", "text": "no video",
        "packed": "unknown format", "still": "unknown format"}
