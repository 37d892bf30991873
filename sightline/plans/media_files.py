"""The detection job over image and video files: from a table of files to staged detections."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import detections as det
from sightline.operators.dimensions import small_side
from sightline.operators.frames import write_evidence_files
from sightline.operators.models import detect_by_filters
from sightline.schemas import STAGED_COLUMNS
from sightline.session import new_run_dir, read_table, settle
from sightline.sources.frame_store import store_frames
from sightline.sources.media import accepted, scan_images
from sightline.sources.staging import write_staging_run
from sightline.sources.video import VIDEO_FRAMES, video_to_frames


def scan_files(files: DataFrame, folder: str) -> DataFrame:
    """The frames of a table of files (``file_id``, ``content``), whose ``source_id`` is the ``file_id`` as text.

    The contents are written below ``folder``, videos apart from all others, because both readers work on files: so
    a long video can be read by many tasks.  Files with something wrong give a row with a ``reason`` or none at all;
    see the two readers.
    """
    starts = lambda at, word: F.substring("content", at, 4) == F.lit(word).cast("binary")
    kind = F.when(starts(1, "RIFF") & starts(9, "AVI "), "videos").otherwise("images")
    named = files.where(F.length("content") > 0).select(F.concat_ws("/", kind, "file_id").alias("imagen"), F.col("content").alias("image"))
    written = write_evidence_files(named, folder)
    kinds = {r[0] for r in written.groupBy(F.substring_index("imagen", "/", 1)).count().collect()}
    readers = {"images": scan_images, "videos": video_to_frames}
    found = [read(files.sparkSession, f"{folder}/{k}") for k, read in readers.items() if k in kinds]
    return reduce(DataFrame.unionByName, found, files.sparkSession.createDataFrame([], VIDEO_FRAMES))


def file_problems(files: DataFrame, frames: DataFrame) -> DataFrame:
    """The files that are unreadable or cut short, as ``file_id``, ``path`` and ``reason``.

    ``frames`` is the result of :func:`scan_files`.  An ``empty`` file has no content; a ``corrupt`` one gives no
    frame; for videos see :func:`sightline.sources.video.video_to_frames`.
    """
    named = files.select("file_id", "path", F.coalesce(F.length("content") == 0, F.lit(True)).alias("_empty"))
    unread = F.when(F.col("_empty"), "empty").otherwise("corrupt")
    seen = frames.groupBy(F.col("source_id").cast("long").alias("_file")).agg(F.max("reason").alias("_reason"))
    reason = F.when(F.col("_file").isNull(), unread).otherwise(F.col("_reason"))
    return (named.join(seen, F.col("file_id") == F.col("_file"), "left")
            .select("file_id", "path", reason.alias("reason")).where("reason IS NOT NULL"))


def detect_media_files(files: DataFrame, filters: DataFrame, classes: DataFrame, work_dir: str,
                       buckets: int | None = None) -> DataFrame:
    """Detect the objects in every frame of a table of files: ``file_id`` and the 28 staged columns.

    ``files`` has ``file_id`` (unique), ``source_type``, ``path`` and ``content``; an object's ``source_id`` is the name
    at the end of the path.  Below ``work_dir`` the job also leaves the run as a staging file in ``staging`` (none if
    nothing was found) and :func:`file_problems` in ``problems``.

    Frames are decoded once and kept in ``buckets`` (by default as many as a shuffle has partitions), where the
    detector and the colour measurement read them; after that only boxes move.
    """
    spark = files.sparkSession
    scanned = scan_files(files, f"{work_dir}/files").withColumn("frame_id", F.monotonically_increasing_id())
    table = f"default.frames_{hashlib.sha256(work_dir.encode()).hexdigest()[:16]}"
    frames = store_frames(scanned, table, f"{work_dir}/frames", buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    file_problems(files, frames).write.parquet(f"{work_dir}/problems")

    frames = accepted(frames)
    raw = settle(detect_by_filters(frames, filters), "media-boxes")
    found = det.detect_objects(frames, raw, classes, repeats=False).withColumn("file_id", F.col("source_id").cast("long"))
    names = files.select("file_id", "source_type", F.substring_index("path", "/", -1).alias("source_id"))
    found = found.drop("source_type", "source_id").join(small_side(names), "file_id").withColumn("captured_at", F.current_timestamp())
    rows = settle(det.stage_detections(frames, found, ["file_id", "pos"]), "media-detections")
    write_staging_run(rows.orderBy("file_id", "frame_number", "pos").select(*STAGED_COLUMNS), f"{work_dir}/staging")
    spark.sql(f"DROP TABLE {table}")  # its files stay
    return rows.drop("pos")


def run_detect_media_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects in every frame of the media files, staged like any detection run."""
    files, filters, classes = (read_table(spark, data_dir, t) for t in ("media_files", "detector_filters", "object_classes"))
    return detect_media_files(files, filters, classes, new_run_dir(spark, "detect_media_files"))


def run_file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media files that are unreadable or cut short, with the reason."""
    files = read_table(spark, data_dir, "media_files")
    return file_problems(files, scan_files(files, new_run_dir(spark, "file_problems")))


def run_video_to_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frame of the video files, numbered from 0; ``source_id`` is the file's ``file_id``."""
    files = read_table(spark, data_dir, "media_files").where("source_type = 'video'")
    return scan_files(files, new_run_dir(spark, "video_to_frames"))
