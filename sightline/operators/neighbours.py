"""What lies around a detected object within its frame, and which kinds of objects meet there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import settle

# Camera feeds restart their frame numbers, so time and run date belong to a frame's identity.
FRAME_KEY = ["source_type", "source_id", "frame_number", "timestamp_sec", "ingestion_date"]
BOX = ["x_min", "y_min", "x_max", "y_max"]


def person_context(detections: DataFrame) -> DataFrame:
    """Per detected person: whether they carry a backpack or a phone, and how many objects are near.

    ``detections`` are cleaned rows (an object occurs once).  Something is
    carried when its box shares area with the person's; it is near when it is
    at most the person's width away sideways and their height up or down.
    Only near objects leave the join, and they are counted per task before
    anything moves again.
    """
    own = [*FRAME_KEY, "class_id", *BOX]
    people = detections.where("class_name = 'person'").select(*own)
    others = detections.select(*[F.col(c).alias(f"o_{c}") for c in own], F.col("class_name").alias("o_name"))

    def gap(axis: str):
        lo, hi = f"{axis}_min", f"{axis}_max"
        return F.greatest(F.col(f"o_{lo}") - F.col(hi), F.col(lo) - F.col(f"o_{hi}"))

    def same(columns):
        return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in columns])

    near = (gap("x") <= F.col("x_max") - F.col("x_min")) & (gap("y") <= F.col("y_max") - F.col("y_min"))
    pairs = people.join(others, same(FRAME_KEY) & near & ~same(["class_id", *BOX]), "left")
    touches = (gap("x") < 0) & (gap("y") < 0)

    def carries(name: str):
        return F.coalesce(F.bool_or(touches & (F.col("o_name") == name)), F.lit(False))

    return pairs.groupBy(*own).agg(
        carries("backpack").alias("has_backpack"), carries("cell phone").alias("has_cellphone"),
        F.count("o_x_min").alias("nearby_objects"))


def objects_together(detections: DataFrame) -> DataFrame:
    """Per pair of classes seen in one frame: frames with both and with each, and ``lift``.

    Lift is how many times more frames hold both than if the two were independent.  Frames are first reduced to the
    set of their classes and counted by set, so pairs are formed once for each set that occurs, not for each frame.
    """
    frames = detections.groupBy(*FRAME_KEY).agg(F.array_sort(F.collect_set("class_name")).alias("classes"))
    sets = settle(frames.groupBy("classes").agg(F.count("*").alias("n")), "class-sets")
    single = sets.select(F.explode("classes").alias("class"), "n").groupBy("class").agg(F.sum("n").alias("n"))
    a = sets.select(F.posexplode("classes").alias("at", "class_a"), "classes", "n")
    both = a.select("class_a", F.explode(F.expr("slice(classes, at + 2, size(classes))")).alias("class_b"), "n")
    both = both.groupBy("class_a", "class_b").agg(F.sum("n").alias("frames_both"))
    for side in "ab":
        both = both.join(single.select(F.col("class").alias(f"class_{side}"), F.col("n").alias(f"frames_{side}")), f"class_{side}")
    total = sets.agg(F.sum("n").cast("double")).scalar()
    lift = F.col("frames_both") * total / (F.col("frames_a").cast("double") * F.col("frames_b"))
    return both.select("class_a", "class_b", "frames_both", "frames_a", "frames_b", lift.alias("lift"))
