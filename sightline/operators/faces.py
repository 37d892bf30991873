"""Nested face detections: eyes and smiles placed in frame coordinates, flagged by score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Score a detection must reach to be shown, per cascade label.
LABEL_THRESHOLDS = {"face": 3.5, "eye": 1.5, "smile": 2.0}
PARENT_LABEL = "face"


def passes_threshold(label="label", score="score", thresholds=None):
    th = thresholds or LABEL_THRESHOLDS
    limit = F.try_element_at(F.create_map(*[x for k, v in th.items() for x in (F.lit(k), F.lit(float(v)))]),
                             F.col(label))
    return F.coalesce(F.col(score) >= limit, F.lit(False))


def detect_nested(parts: DataFrame, thresholds=None) -> DataFrame:
    """Faces keep their box; a child (eye, smile) is offset by its parent face's corner.

    A child whose parent face is absent in the frame is dropped.  ``passes``
    compares the score with the label's threshold (null score: false).
    """
    cols = ["frame_id", "pos", "parent_pos", "label", "x", "y", "w", "h", "score"]
    faces = parts.where(F.col("label") == PARENT_LABEL).select(*cols)
    parents = faces.select("frame_id", F.col("pos").alias("parent_pos"),
                           F.col("x").alias("px"), F.col("y").alias("py"))
    kids = (parts.where(F.col("label") != PARENT_LABEL).join(parents, ["frame_id", "parent_pos"])
            .select("frame_id", "pos", "parent_pos", "label", (F.col("x") + F.col("px")).alias("x"),
                    (F.col("y") + F.col("py")).alias("y"), "w", "h", "score"))
    return faces.unionByName(kids).withColumn("passes", passes_threshold(thresholds=thresholds))
