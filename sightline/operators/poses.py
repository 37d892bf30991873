"""Pose vectors to keypoints and skeleton edges (native array functions, no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYPOINTS = 17
VALUES_PER_KEYPOINT = 3  # (y, x, score)
VISIBLE_SCORE = 0.5

# Skeleton edges between the 17 body keypoints, as (a, b) keypoint pairs.
SKELETON_EDGES = [
    (0, 1), (0, 2), (1, 3), (2, 4), (0, 5), (0, 6), (5, 7), (7, 9), (6, 8),
    (8, 10), (5, 6), (5, 11), (6, 12), (11, 12), (11, 13), (13, 15), (12, 14), (14, 16),
]


def _usable(col: str = "keypoints"):
    return F.col(col).isNotNull() & (F.size(col) >= KEYPOINTS * VALUES_PER_KEYPOINT)


def _value(k, offset, col: str = "keypoints"):
    return F.element_at(F.col(col), k * VALUES_PER_KEYPOINT + offset + 1).cast("double")


def pose_keypoints(poses: DataFrame, threshold: float = VISIBLE_SCORE) -> DataFrame:
    """One row per (frame, person, keypoint) whose score is strictly above the threshold."""
    k = F.col("keypoint")
    return (poses.where(_usable())
            .select("frame_id", "person", "keypoints",
                    F.explode(F.sequence(F.lit(0), F.lit(KEYPOINTS - 1))).alias("keypoint"))
            .select("frame_id", "person", k.cast("int").alias("keypoint"),
                    _value(k, 0).alias("y"), _value(k, 1).alias("x"), _value(k, 2).alias("score"))
            .where(F.col("score") > threshold))


def pose_edges(poses: DataFrame, threshold: float = VISIBLE_SCORE) -> DataFrame:
    """One row per (frame, person, skeleton edge) whose two keypoints are both visible."""
    edges = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in SKELETON_EDGES])
    e = (poses.where(_usable()).select("frame_id", "person", "keypoints", F.explode(edges).alias("e")))
    a, b = F.col("e.a"), F.col("e.b")
    return (e.where((_value(a, 2) > threshold) & (_value(b, 2) > threshold))
            .select("frame_id", "person", a.cast("int").alias("kp_a"), b.cast("int").alias("kp_b"),
                    _value(a, 0).alias("ya"), _value(a, 1).alias("xa"),
                    _value(b, 0).alias("yb"), _value(b, 1).alias("xb")))
