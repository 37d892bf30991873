"""Image files as frames tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import source_basename
from sightline.session import ship_package

SCANNED_FRAME = ("source_type string, source_id string, frame_number int, timestamp_sec double, "
                 "frame_width int, frame_height int, pixels binary, reason string")


def _to_bgr(batches):
    for pdf in batches:
        px, reasons = [], []
        for data, w, h, ch in zip(pdf["data"], pdf["width"], pdf["height"], pdf["channels"]):
            if w is None or w < 0 or data is None or ch not in (1, 3, 4):
                px.append(None)
                reasons.append("corrupt")
                continue
            img = np.frombuffer(data, dtype=np.uint8).reshape(int(h), int(w), int(ch))
            if ch == 1:
                img = np.repeat(img, 3, axis=2)
            elif ch == 4:
                img = img[:, :, :3]
            px.append(img.tobytes())
            reasons.append(None)
        yield pd.DataFrame({
            "source_type": "image", "source_id": pdf["source_id"], "frame_number": np.int32(0),
            "timestamp_sec": 0.0, "frame_width": pdf["width"].astype("int32"),
            "frame_height": pdf["height"].astype("int32"), "pixels": px, "reason": reasons})


def scan_images(spark: SparkSession, folder: str) -> DataFrame:
    """Image files as frames: one BGR frame per file, type image, the file name as id, frame 0.

    Spark's image source decodes (BGR order, 1, 3 or 4 channels); frames are
    brought to 3 channels.  Files that do not decode keep a row with reason
    ``corrupt`` and no pixels; :func:`accepted` and :func:`rejected` split them.
    A file that ends within its pixels has no row.
    """
    ship_package(spark)
    img = spark.read.format("image").option("dropInvalid", False).option("ignoreCorruptFiles", True).load(folder)
    flat = img.select(source_basename(F.col("image.origin")).alias("source_id"),
                      F.col("image.width").alias("width"), F.col("image.height").alias("height"),
                      F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))
    return flat.mapInPandas(_to_bgr, SCANNED_FRAME)


def accepted(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("reason").isNull()).drop("reason")


def rejected(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("reason").isNotNull()).select("source_id", "reason")
