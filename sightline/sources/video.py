"""Uncompressed AVI videos as frames; a long video is read by many tasks, each its own stretch of the file."""

from __future__ import annotations

import re
import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import source_basename
from sightline.session import settle, ship_package

#: Bytes of frames that a task reads and passes on at a time.
STRETCH_BYTES = 32 << 20
#: Bytes of frames that one task reads in all.
TASK_BYTES = 256 << 20
STRETCHES = ("path string, width int, height int, upside_down boolean, rate double, first int, "
             "starts array<long>, reason string")
VIDEO_FRAMES = ("source_type string, source_id string, frame_number int, timestamp_sec double, "
                "frame_width int, frame_height int, pixels binary, reason string")


def open_file(path: str):
    """A file that can be read from any place, by the path Spark lists it under."""
    from pyarrow import fs as pafs
    if "://" not in path or path.startswith("file:"):
        return pafs.LocalFileSystem().open_input_file(re.sub("^file:/+", "/", path))
    scheme, host, name = re.fullmatch("([^:]+)://([^/]*)/(.*)", path, re.S).groups()
    filesystem, root = pafs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem.open_input_file(f"{root.rstrip('/')}/{name}")


def row_bytes(width: int) -> int:
    """Bytes of a row of pixels in the file, which are a multiple of four."""
    return (3 * width + 3) // 4 * 4


def video_layout(file, size: int) -> tuple[dict, list[int], str | None]:
    """What the header says, where each complete frame starts, and what is wrong with the file (None: nothing).

    Lists are entered and other parts passed over, so only the header and eight bytes a frame are read.  Frames are
    those of the first video stream.
    """
    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    start = read(0, 12)
    if start[:4] != b"RIFF" or start[8:] != b"AVI ":
        return {}, [], "no video"
    at, streams, head, starts, cut = 0, 0, {}, [], False
    while at + 8 <= size:
        kind, length = struct.unpack("<4sI", read(at, 8))
        if not re.fullmatch(rb"[ -~]{4}", kind):
            return head, starts, "damaged"
        whole = at + 8 + length <= size
        cut |= not whole
        if kind in (b"RIFF", b"LIST"):
            at += 12
            continue
        if kind == b"strh" and whole:
            streams += 1
            body = read(at + 8, 28)
            if body[:4] == b"vids" and "frame" not in head:
                scale, rate = struct.unpack("<II", body[20:28])
                head = {"frame": b"%02d" % (streams - 1), "stream": streams, "rate": rate / scale if scale else 0.0}
        elif kind == b"strf" and whole and head.get("stream") == streams and "width" not in head:
            width, height, _, bits, packing = struct.unpack("<iiHHI", read(at + 12, 16))
            if bits != 24 or packing != 0 or width <= 0 or height == 0 or head["rate"] <= 0:
                return head, [], "unknown format"
            head |= {"width": width, "height": abs(height), "upside_down": height > 0}
        elif "width" in head and kind in (head["frame"] + b"db", head["frame"] + b"dc") and whole:
            if length < row_bytes(head["width"]) * head["height"]:
                return head, starts, "damaged"
            starts.append(at + 8)
        at += 8 + length + length % 2
    return head, starts, "cut short" if cut or at < size or "width" not in head else None


def _find_stretches(batches, stretch_bytes: int):
    for pdf in batches:
        for path, size in zip(pdf["path"], pdf["length"]):
            with open_file(path) as file:
                head, starts, reason = video_layout(file, int(size))
            rows = []
            if starts:
                n = max(1, stretch_bytes // (row_bytes(head["width"]) * head["height"]))
                known = [path, *(head[k] for k in ("width", "height", "upside_down", "rate"))]
                rows = [[*known, i, starts[i:i + n], None] for i in range(0, len(starts), n)]
            if reason:
                rows.append([path, None, None, None, None, len(starts), [], reason])
            yield pd.DataFrame(rows, columns=["path", "width", "height", "upside_down", "rate", "first", "starts", "reason"]
                               ).astype({"width": "Int32", "height": "Int32", "upside_down": "boolean"})


def _read_stretches(batches):
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.reason is not None:
                yield pd.DataFrame({"source_type": ["video"], "path": r.path, "frame_number": r.first, "timestamp_sec": None,
                                    "frame_width": None, "frame_height": None, "pixels": None, "reason": r.reason})
                continue
            width, height, pixels = int(r.width), int(r.height), []
            with open_file(r.path) as file:
                for start in r.starts:
                    file.seek(int(start))
                    rows = np.frombuffer(file.read(row_bytes(width) * height), np.uint8).reshape(height, -1)[:, :3 * width]
                    pixels.append((rows[::-1] if r.upside_down else rows).tobytes())
            number = np.arange(r.first, r.first + len(pixels))
            yield pd.DataFrame({"source_type": "video", "path": r.path, "frame_number": number, "timestamp_sec": number / r.rate,
                                "frame_width": width, "frame_height": height, "pixels": pixels, "reason": None})


def video_to_frames(spark: SparkSession, folder: str, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """The frames of each video file in a folder, numbered from 0, in blue, green, red order from the top row down.

    Videos are AVI files with uncompressed 24-bit frames.  ``source_id`` is the file's name and ``timestamp_sec`` the
    frame's number divided by the frame rate.  A file with something wrong also gives a row without pixels, whose
    ``reason`` is ``no video``, ``unknown format``, ``cut short`` or ``damaged``; the complete frames before that place
    are given all the same.  An empty file has no row.

    One pass finds where frames start; then stretches of frames are dealt out, so that a long video is read by many
    tasks and no task holds more than ``stretch_bytes`` of it (or one frame).  Rows come in the same order each
    time a task runs.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    stretches = settle(files.mapInPandas(lambda b: _find_stretches(b, stretch_bytes), STRETCHES), "video-stretches")
    size = stretches.agg(F.sum(F.size("starts") * F.col("width").cast("long") * F.col("height") * 3)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // TASK_BYTES))
    dealt = stretches.repartition(tasks, "path", "first").sortWithinPartitions("path", "first", "reason")
    frames = dealt.mapInPandas(_read_stretches, VIDEO_FRAMES.replace("source_id", "path"))
    return frames.withColumn("path", source_basename(F.col("path"))).withColumnRenamed("path", "source_id")
